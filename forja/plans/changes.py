"""What changed between snapshots: contract data, parties and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forja.operators.conform import strict_int
from forja.plans.contracts import KEY, build_contract_dataset
from forja.tables import read_table

# Source tables of the contract dataset and the column that holds their snapshot day.
SNAPSHOT_DAYS = {"contratos": "anomesdia", "posicoes_diarias": "anomesdia", "ipocs": "anomesdia",
                 "participantes": "anomesdia", "identificacao_pessoas": "ano_mes_dia", "dados_cadastrais": None}


def contract_dataset_as_of(spark: SparkSession, tables_dir: str, day: int) -> DataFrame:
    """The contract dataset as it was on a snapshot day. The registry has no days and counts whole."""
    def known(table: str, column: str | None) -> DataFrame:
        rows = read_table(spark, tables_dir, table)
        return rows.where(F.col(column).cast("bigint") <= day) if column else rows

    return build_contract_dataset(*[known(table, column) for table, column in SNAPSHOT_DAYS.items()])


def dataset_changes(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """Rows to add ('incluido'), drop ('excluido') or replace ('alterado') to turn ``earlier``
    into ``later``. ``keys`` are unique in both; NULL equals NULL."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*df.columns).alias(name))

    before, after = F.col("before"), F.col("after")
    same = [before[k].eqNullSafe(after[k]) for k in keys]
    kind = (F.when(before.isNull(), "incluido").when(after.isNull(), "excluido")
            .when(~before.eqNullSafe(after), "alterado"))
    return (side(earlier, "before").join(side(later, "after"), same, "full")
            .select(kind.alias("mudanca"), F.coalesce("after", "before").alias("row"))
            .where("mudanca IS NOT NULL").select("mudanca", "row.*"))


def contract_dataset_changes(spark: SparkSession, tables_dir: str, earlier: int = 20260113,
                             later: int = 20260120) -> DataFrame:
    """Changes of the contract dataset between two snapshot days."""
    return dataset_changes(contract_dataset_as_of(spark, tables_dir, earlier),
                           contract_dataset_as_of(spark, tables_dir, later), ["numero_contrato", "data_posicao"])


def membership_spans(participantes: DataFrame) -> DataFrame:
    """The runs of neighbouring snapshots of a contract that list a person in a role.

    A contract's snapshots are numbered; within a run, that number and the person's own
    count of snapshots grow together, so their difference names the run. Clustering by
    contract serves every step with one shuffle.
    """
    contract = Window.partitionBy(KEY)
    member = Window.partitionBy(KEY, "identificador_pessoa", "tipo_participante").orderBy("anomesdia")
    rows = (participantes.select(KEY, "identificador_pessoa", "tipo_participante", "anomesdia")
            .repartition(KEY).distinct()
            .withColumn("_snapshot", F.dense_rank().over(contract.orderBy("anomesdia")))
            .withColumn("_last", F.max("anomesdia").over(contract))
            .withColumn("_run", F.col("_snapshot") - F.row_number().over(member)))
    return (rows.groupBy(KEY, "identificador_pessoa", "tipo_participante", "_run")
            .agg(F.min("anomesdia").alias("de"), F.max("anomesdia").alias("ate"),
                 F.count("*").cast("int").alias("n_snapshots"), F.max("_last").alias("_last"))
            .select(F.col(KEY).cast("string").alias("numero_contrato"), F.col("identificador_pessoa").alias("id_pessoa"),
                    strict_int(F.col("tipo_participante"), "tipo_participante").alias("tipo"), "de", "ate", "n_snapshots",
                    (F.col("ate") == F.col("_last")).alias("atual")))


def party_membership_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each person held each role in each contract."""
    return membership_spans(read_table(spark, tables_dir, "participantes"))


def code_changes(ipocs: DataFrame) -> DataFrame:
    """Snapshot days on which a contract's code, the smallest of its day, differs from the one before."""
    daily = ipocs.where("codigo_ipoc IS NOT NULL").groupBy(KEY, "anomesdia").agg(F.min("codigo_ipoc").alias("codigo_novo"))
    order = Window.partitionBy(KEY).orderBy("anomesdia")
    return (daily.withColumns({"anomesdia_anterior": F.lag("anomesdia").over(order),
                               "codigo_anterior": F.lag("codigo_novo").over(order)})
            .where("codigo_anterior <> codigo_novo")
            .select(F.col(KEY).cast("string").alias("numero_contrato"), "anomesdia_anterior", "anomesdia",
                    "codigo_anterior", "codigo_novo"))


def ipoc_code_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts whose code changed between snapshots."""
    return code_changes(read_table(spark, tables_dir, "ipocs"))
