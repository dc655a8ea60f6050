"""Writers. Every writer takes an explicit save mode; there is no silent default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def _check_mode(mode: str | None) -> str:
    if mode is None or mode.lower() not in SAVE_MODES:
        raise ValueError(f"a save mode is required, one of {SAVE_MODES}; got {mode!r}")
    return mode.lower()


def write_parquet(df: DataFrame, path: str, mode: str) -> None:
    """Write Parquet parts (Snappy) to ``path`` under the given save mode."""
    df.write.mode(_check_mode(mode)).parquet(path)


def write_by_format(df: DataFrame, path: str, fmt: str, mode: str,
                    options: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Write by path, format and format options. ``mode`` is required."""
    writer = df.write.format(fmt).mode(_check_mode(mode)).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def with_day_partitions(df: DataFrame, date_col: str) -> DataFrame:
    """Add zero-padded ``ano``, ``mes``, ``dia`` strings taken from a ``YYYY-MM-DD`` column."""
    day = F.to_date(F.col(date_col), "yyyy-MM-dd")
    return df.withColumns({
        "ano": F.lpad(F.year(day).cast("string"), 4, "0"),
        "mes": F.lpad(F.month(day).cast("string"), 2, "0"),
        "dia": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    })


def write_partitioned_by_day(df: DataFrame, path: str, date_col: str, mode: str,
                             fmt: str = "parquet") -> None:
    """Write a table partitioned by year, month and day of ``date_col``.

    Rows are clustered by day with a rebalance hint, so each task writes few partition
    folders instead of one small file per (task, day) pair, while adaptive execution
    splits a day that holds a large share of the rows over several tasks.
    """
    parted = with_day_partitions(df, date_col).hint("rebalance", "ano", "mes", "dia")
    write_by_format(parted, path, fmt, mode, partition_by=["ano", "mes", "dia"])
