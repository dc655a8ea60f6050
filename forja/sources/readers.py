"""Readers for the formats the jobs consume.

Paths may be any URI the cluster's file systems understand (local, HDFS, object
stores). Each reader takes an optional schema: with one, no inference pass is made
over the data, which matters at scale because inference reads the input once more.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def records_to_frame(spark: SparkSession, rows: Iterable, schema=None) -> DataFrame:
    """Make a table from tuples (with a list of names or a schema) or from dicts."""
    return spark.createDataFrame(list(rows), schema)


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str | None = None,
             recursive: bool = False, header: bool = True, multiline: bool = True, **options) -> DataFrame:
    """Read headed CSV files; types are inferred when no schema is given. A quote inside a
    quoted field is doubled, as standard CSV writes it.

    Quoted fields may hold line breaks, so each file is read by one task. Switch ``multiline``
    off for large files without such fields: several tasks then share a file. In a file whose
    lines end in CR LF, a CR LF inside a field is read as a line feed.

    ``recursive`` reads every file below each listed folder, at any depth. Folder
    names then carry no partition columns into the result.
    """
    reader = spark.read.option("header", header).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(_paths(paths))


def scan_json(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str | None = None,
              recursive: bool = False, multiline: bool = False, **options) -> DataFrame:
    """Read JSON records: JSON Lines by default, one array or object per file with
    ``multiline``. Each array element becomes one row, nesting kept.

    Multi-line files cannot be split, so such inputs scale by file count.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if multiline:
        reader = reader.option("multiLine", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.json(_paths(paths))


def scan_parquet(spark: SparkSession, paths: str | Sequence[str],
                 schema: StructType | str | None = None) -> DataFrame:
    """Read a folder (or folders) of Parquet parts."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*_paths(paths))


def scan_day_partition(spark: SparkSession, root: str, schema: StructType | str,
                       year: str, month: str, day: str, fmt: str = "parquet") -> DataFrame:
    """Read only the partition ``ano=year/mes=month/dia=day`` of a day-partitioned store.

    The schema must declare ``ano``, ``mes`` and ``dia`` as strings so that zero-padded
    values such as ``'05'`` keep their text; the predicate on them becomes a partition
    filter, so other days' files are never listed for reading.
    """
    frame = spark.read.format(fmt).schema(schema).load(root)
    return frame.where((F.col("ano") == year) & (F.col("mes") == month) & (F.col("dia") == day))


def scan_catalog_partition(spark: SparkSession, table: str, year: str, month: str,
                           day: str) -> DataFrame:
    """Read one day of a catalog table partitioned by ``ano``, ``mes`` and ``dia``."""
    frame = spark.table(table)
    return frame.where((F.col("ano") == year) & (F.col("mes") == month) & (F.col("dia") == day))
