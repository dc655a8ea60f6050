"""Entity extraction behind one interface.

An extractor loads the raw rows of a named entity from a swappable source: files
for development and tests, or catalog tables in production. Both hand back the same
declared schema, so the conformance step that follows cannot tell them apart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja import tables
from forja.operators import conform
from forja.session import table_path

# Entity name -> (raw table name, declared raw schema, conformance function).
ENTITIES = {
    "contratos": ("contratos", tables.CONTRATOS, conform.conform_contracts),
    "participantes": ("participantes", tables.PARTICIPANTES, conform.conform_participants),
    "identificacao_pessoas": ("identificacao_pessoas", tables.IDENTIFICACAO_PESSOAS,
                              conform.conform_identifications),
    "dados_cadastrais": ("dados_cadastrais", tables.DADOS_CADASTRAIS, conform.conform_registry),
    "posicoes_diarias": ("posicoes_diarias", tables.POSICOES_DIARIAS, conform.conform_positions),
    "ipocs": ("ipocs", tables.IPOCS, conform.conform_codes),
}


class EntitySource(ABC):
    """Loads the raw rows of an entity; ``extract`` adds conformance on top."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def raw(self, entity: str) -> DataFrame:
        """Raw rows of ``entity`` with its declared schema."""

    def extract(self, entity: str) -> DataFrame:
        """Conformed rows of ``entity``."""
        _, _, conform_fn = ENTITIES[entity]
        return conform_fn(self.raw(entity))


class ParquetEntitySource(EntitySource):
    """Entities stored as ``<tables_dir>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        super().__init__(spark)
        self.tables_dir = tables_dir

    def raw(self, entity: str) -> DataFrame:
        table, schema, _ = ENTITIES[entity]
        return self.spark.read.schema(schema).parquet(table_path(self.tables_dir, table))


class JsonEntitySource(EntitySource):
    """Entities stored as multi-line JSON arrays below ``<root>/<table>/``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def raw(self, entity: str) -> DataFrame:
        table, schema, _ = ENTITIES[entity]
        return (self.spark.read.schema(schema).option("multiLine", True)
                .json(f"{self.root}/{table}"))


class CatalogEntitySource(EntitySource):
    """Entities stored as catalog tables ``<database>.<table>``.

    Columns are selected by name and cast to the declared schema, so a catalog table
    with extra columns or a different column order still conforms.
    """

    def __init__(self, spark: SparkSession, database: str, table_names: dict | None = None):
        super().__init__(spark)
        self.database = database
        self.table_names = table_names or {}

    def raw(self, entity: str) -> DataFrame:
        table, schema, _ = ENTITIES[entity]
        name = self.table_names.get(entity, table)
        frame = self.spark.table(f"{self.database}.{name}")
        fields = self.spark.createDataFrame([], schema).schema.fields
        return frame.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def extract_all(source: EntitySource) -> DataFrame:
    """The conformed rows of every entity in one table, named in ``entidade``; columns that an
    entity lacks are NULL."""
    frames = [source.extract(name).select(F.lit(name).alias("entidade"), "*") for name in ENTITIES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
