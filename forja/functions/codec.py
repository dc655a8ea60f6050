"""Byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType


def decode_utf8(column: Column, data_type: DataType) -> tuple[Column, Column]:
    """Strict UTF-8 decoding: ``(text, valid)``.

    Strings pass through with ``valid`` true. Bytes that are not well-formed UTF-8
    (overlong forms, surrogates, truncated sequences, stray bytes) give NULL text and
    ``valid`` false. NULL input gives NULL for both.
    """
    if isinstance(data_type, StringType):
        return column, F.when(column.isNotNull(), F.lit(True))
    if isinstance(data_type, BinaryType):
        text = F.try_validate_utf8(column.cast("string"))
        return text, F.when(column.isNotNull(), text.isNotNull())
    raise TypeError(f"decode_utf8 takes string or binary input, not {data_type.simpleString()}")
