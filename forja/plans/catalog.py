"""Daily positions kept in a catalog table that is partitioned by day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.operators.snapshots import current_positions
from forja.session import work_path
from forja.sources import readers, writers
from forja.tables import POSICOES_DIARIAS_COLUMNS, read_table

PARTITIONS = ["ano", "mes", "dia"]


def create_positions_table(positions: DataFrame, table: str) -> None:
    """Store ``positions`` as the catalog table ``table``, partitioned by the year, month and day of
    ``data_posicao``. The table must not exist."""
    parted = writers.with_day_partitions(positions, "data_posicao").hint("rebalance", *PARTITIONS)
    parted.write.partitionBy(*PARTITIONS).format("parquet").saveAsTable(table)


def replace_day(spark: SparkSession, table: str, day: str, corrected: DataFrame) -> None:
    """Make ``corrected`` the rows of one day (``YYYY-MM-DD``). All other days' files stay as they
    are. Without rows, nothing changes.

    The rows are written aside first, so that they may come from the table itself, and so that a
    task that fails while the day is replaced rereads them instead of a half-replaced day.
    """
    path = work_path(spark, "corrected_day")
    corrected.where(F.col("data_posicao") == day).write.parquet(path)
    rows = spark.read.schema(corrected.schema).parquet(path)
    if rows.isEmpty():
        return
    year, month, dom = day.split("-")
    columns = ", ".join(c for c in spark.table(table).columns if c not in PARTITIONS)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (ano = '{year}', mes = '{month}', dia = '{dom}') "
              f"SELECT {columns} FROM {{rows}}", rows=rows)


def correct_day(spark: SparkSession, table: str, day: str) -> None:
    """Reduce one day's positions to the current row of each contract. Only that day is read."""
    rows = readers.scan_catalog_partition(spark, table, *day.split("-")).select(*POSICOES_DIARIAS_COLUMNS)
    replace_day(spark, table, day, current_positions(rows))


def replace_catalog_day(spark: SparkSession, tables_dir: str, day: str = "2026-01-15") -> DataFrame:
    """Keep all daily positions in a catalog table, correct one day, and return the table."""
    name = f"forja_positions_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_path(spark, 'positions_catalog')}'")
    create_positions_table(read_table(spark, tables_dir, "posicoes_diarias"), f"{name}.posicoes")
    correct_day(spark, f"{name}.posicoes", day)
    return spark.table(f"{name}.posicoes").select(*POSICOES_DIARIAS_COLUMNS)


# The stored positions after the correction of 2026-01-15, in DuckDB SQL: current rows of that day, all rows of the others.
POSITIONS_WITH_CORRECTED_DAY_SQL = """
SELECT * FROM posicoes_diarias WHERE data_posicao <> '2026-01-15'
UNION ALL
(SELECT * FROM posicoes_diarias WHERE data_posicao = '2026-01-15'
 QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico
     ORDER BY anomesdia DESC, valor_saldo_devedor DESC NULLS LAST, valor_atraso DESC NULLS LAST) = 1)
"""
