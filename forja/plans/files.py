"""File jobs: CSV and JSON ingestion, Parquet round trips under each save mode,
format-and-options writes, and a day-partitioned store read with partition pruning.

Jobs never swallow errors: a failed read or write fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja import tables
from forja.sources import readers, writers
from forja.session import work_path
from forja.tables import read_table

# Contract snapshots as read from JSON: fields in alphabetical order, as JSON
# inference would give them, but declared so that no inference pass is needed.
CONTRACTS_JSON = ("anomesdia BIGINT, data_contratacao STRING, numero_contrato_servico BIGINT, "
                  "valor_contratacao DOUBLE")
# Day-partitioned positions: the five raw columns plus the zero-padded partition values.
POSITIONS_BY_DAY = tables.POSICOES_DIARIAS + ", ano STRING, mes STRING, dia STRING"
# Account holders read back from delimited text: every column as text.
HOLDERS_TEXT = "num_doc STRING, tipo_pessoa STRING, nome STRING"
# What the file jobs return, in DuckDB SQL over the raw tables.
# Every position row twice (written in overwrite, overwrite, append and ignore modes).
ROUND_TRIP_POSITIONS_SQL = """
SELECT * FROM posicoes_diarias UNION ALL SELECT * FROM posicoes_diarias
"""
# Account holders unchanged.
HOLDERS_ROUND_TRIP_SQL = """
SELECT num_doc, tipo_pessoa, nome FROM correntistas
"""
# Positions of 2026-01-15 with their zero-padded partition values.
POSITIONS_OF_2026_01_15_SQL = """
SELECT *, '2026' AS ano, '01' AS mes, '15' AS dia FROM posicoes_diarias WHERE data_posicao = '2026-01-15'
"""

# Options that keep values byte-for-byte when writing delimited text (Spark trims
# leading and trailing spaces on write by default).
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def older_than(people: DataFrame, threshold: int = 30) -> DataFrame:
    """People whose age is strictly above ``threshold``; NULL ages are dropped."""
    return people.where(F.col("idade") > threshold)


def csv_age_filter_to_parquet(spark: SparkSession, csv_path: str, target: str,
                              threshold: int = 30) -> DataFrame:
    """Read a headed CSV file (types inferred), keep people older than ``threshold``,
    replace ``target`` with them as Parquet and return what was written."""
    people = readers.scan_csv(spark, csv_path)
    writers.write_parquet(older_than(people, threshold), target, "overwrite")
    return spark.read.parquet(target)


def csv_folders_age_filter_to_parquet(spark: SparkSession, folders: Sequence[str], target: str,
                                      mode: str, threshold: int = 30,
                                      schema: str | None = tables.PESSOAS) -> DataFrame:
    """Read every CSV file below each folder (any depth), keep people older than
    ``threshold`` and write Parquet under an explicit save mode; return the target.

    With a declared schema the header is checked against it and no inference pass
    is made over the input.
    """
    people = readers.scan_csv(spark, list(folders), schema=schema, recursive=True,
                              enforceSchema=schema is None)
    writers.write_by_format(older_than(people, threshold), target, "parquet", mode)
    return spark.read.parquet(target)


def count_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Number of JSON Lines records at or below ``root``: every line that is not blank is one,
    whatever it holds."""
    lines = spark.read.option("recursiveFileLookup", True).text(root)
    return lines.where(F.trim("value") != "").agg(F.count(F.lit(1)).alias("n"))


def read_headed_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Typed rows of a headed CSV file; column names from the header, types inferred.

    Quoted fields may hold the separator and line breaks; see ``readers.scan_csv`` for
    ``multiline``.
    """
    return readers.scan_csv(spark, path, multiline=multiline)


def read_contract_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Contract snapshots stored as one multi-line JSON array per file below ``root``."""
    return readers.scan_json(spark, root, schema=CONTRACTS_JSON, recursive=True, multiline=True)


def parquet_round_trip(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to an empty ``target`` in overwrite, overwrite, append and ignore
    modes, check that error mode is refused and leaves the folder as it was, and
    return the folder read back (every row twice)."""
    for mode in ("overwrite", "overwrite", "append", "ignore"):
        writers.write_parquet(df, target, mode)
    before = sorted(spark.read.parquet(target).inputFiles())
    try:
        writers.write_parquet(df, target, "error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"writing to existing {target} in error mode succeeded")
    if sorted(spark.read.parquet(target).inputFiles()) != before:
        raise RuntimeError(f"a refused write changed {target}")
    return spark.read.parquet(target)


def write_and_read_back(spark: SparkSession, df: DataFrame, target: str, fmt: str,
                        options: dict, mode: str, read_schema: str) -> DataFrame:
    """Write by format, options and a required mode; read back with the same options."""
    writers.write_by_format(df, target, fmt, mode, options)
    return spark.read.format(fmt).options(**options).schema(read_schema).load(target)


def positions_day(spark: SparkSession, df: DataFrame, root: str, day: str) -> DataFrame:
    """Write positions partitioned by year, month and day, then read back one day
    (``YYYY-MM-DD``) through a partition filter."""
    writers.write_partitioned_by_day(df, root, "data_posicao", "overwrite")
    year, month, dom = day.split("-")
    return readers.scan_day_partition(spark, root, POSITIONS_BY_DAY, year, month, dom)


def count_in_day(spark: SparkSession, root: str, year: str, month: str, day: str,
                 column: str, value) -> DataFrame:
    """Rows of one day's partition whose ``column`` equals ``value``; only that
    partition is read, and the equality is pushed into the Parquet scan."""
    rows = readers.scan_day_partition(spark, root, POSITIONS_BY_DAY, year, month, day)
    return rows.where(F.col(column) == value).agg(F.count(F.lit(1)).alias("n"))


# --- jobs over a folder of tables ---------------------------------------------------

def parquet_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily positions through the four save modes and a refused error-mode write."""
    return parquet_round_trip(spark, read_table(spark, tables_dir, "posicoes_diarias"),
                              work_path(spark, "round_trip"))


def write_with_format_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account holders written as semicolon-separated CSV with a header, read back."""
    options = {"header": "true", "sep": ";", "escape": '"', "multiLine": "true", **KEEP_SPACES}
    return write_and_read_back(spark, read_table(spark, tables_dir, "correntistas"),
                               work_path(spark, "holders_csv"), "csv", options, "overwrite",
                               HOLDERS_TEXT)


def positions_by_day_partition(spark: SparkSession, tables_dir: str, day: str = "2026-01-15") -> DataFrame:
    """Daily positions stored by year, month and day; one day read back."""
    return positions_day(spark, read_table(spark, tables_dir, "posicoes_diarias"),
                         work_path(spark, "positions_by_day"), day)
