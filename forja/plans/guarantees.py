"""Contracts whose risk hangs together because they share public guarantors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.operators.ties import KEY_ROWS, tied_groups
from forja.plans.contracts import GUARANTOR_CODES, KEY, public_entity_rows
from forja.tables import read_table


def contracts_by_guarantee_group(entities: DataFrame, most: int = KEY_ROWS) -> DataFrame:
    """Each contract guaranteed by one of ``entities``, with its group.

    Two contracts are in one group if a guarantor of one guarantees the other, directly or
    through further contracts. Returns ``numero_contrato`` and ``grupo``, the smallest contract
    number of the group.
    """
    guarantors = entities.where(F.col("tipo").isin(*GUARANTOR_CODES))
    groups = tied_groups(guarantors.select(F.col(KEY).alias("item"), F.col("id_pessoa").alias("tie")), most)
    return groups.select(F.col("item").cast("string").alias("numero_contrato"), F.col("group").cast("string").alias("grupo"))


def guarantee_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts with a public guarantor, grouped by shared guarantors."""
    return contracts_by_guarantee_group(public_entity_rows(
        read_table(spark, tables_dir, "participantes"), read_table(spark, tables_dir, "identificacao_pessoas"),
        read_table(spark, tables_dir, "dados_cadastrais")))
