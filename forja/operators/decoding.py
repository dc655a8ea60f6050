"""Decoding byte payloads to text, with undecodable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.functions.codec import decode_utf8


def decode_rows(df: DataFrame, key: str, column: str) -> DataFrame:
    """``key``, ``text`` (strict UTF-8 decoding, NULL when invalid) and ``valid``.

    A string column passes through with ``valid`` true; NULL gives NULL for both.
    """
    text, valid = decode_utf8(F.col(column), df.schema[column].dataType)
    return df.select(key, text.alias("text"), valid.alias("valid"))


def split_decoded(df: DataFrame, key: str, column: str) -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantined rows whose bytes are not valid UTF-8)."""
    text, valid = decode_utf8(F.col(column), df.schema[column].dataType)
    checked = df.select(key, column, text.alias("text"), valid.alias("valid"))
    return (checked.where(~F.col("valid").eqNullSafe(F.lit(False))).select(key, "text", "valid"),
            checked.where(F.col("valid").eqNullSafe(F.lit(False))).select(key, column))
