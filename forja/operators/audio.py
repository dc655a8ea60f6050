"""Joining audio segments (PCM WAV files) into one WAV file per document.

Only the RIFF header is read in Python, by a vectorised (Arrow-batched) pandas UDF
that receives each file's first bytes and its length and returns offsets and format
fields. The sample bytes never enter Python: they are cut with ``substring``, ordered
and concatenated by Spark, and the new header is assembled from binary expressions.
"""

from __future__ import annotations

import struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

# Ship this module's UDFs by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_SCHEMA = StructType([StructField("readable", BooleanType()), StructField("needs_more", BooleanType())] + [
    StructField(name, IntegerType())
    for name in ("channels", "sample_width", "frame_rate", "data_offset", "data_length")])


# Bytes of each file handed to the header parser: enough for the RIFF header, the
# format chunk and any metadata chunks that precede the data chunk.
HEADER_PREFIX = 65536
# Format tag of files that name their format in an extension.
EXTENSIBLE = 0xFFFE


def parse_wav_header(blob: bytes | None, total_length: int | None = None) -> dict:
    """Locate the format and data chunks of a RIFF/WAVE file.

    ``blob`` may be only the first bytes of the file when ``total_length`` gives the
    full size; ``needs_more`` is then true when the headers run past those bytes and
    the file must be parsed whole. A file is readable when it is PCM (format tag 1, given
    directly or in an extensible format chunk),
    names a positive channel count, sample width and rate, and holds its whole data
    chunk.
    """
    bad = {"readable": False, "needs_more": False, "channels": None, "sample_width": None,
           "frame_rate": None, "data_offset": None, "data_length": None}
    if blob is None:
        return bad
    size_total = len(blob) if total_length is None else total_length
    if len(blob) < 12 or blob[0:4] != b"RIFF" or blob[8:12] != b"WAVE":
        return bad
    pos, fmt = 12, None
    while pos + 8 <= len(blob):
        chunk_id = blob[pos:pos + 4]
        (size,) = struct.unpack_from("<I", blob, pos + 4)
        body = pos + 8
        if chunk_id == b"fmt ":
            if size < 16 or body + 16 > len(blob):
                return dict(bad, needs_more=len(blob) < size_total and body + 16 <= size_total)
            tag, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", blob, body)
            if tag == EXTENSIBLE and size >= 40:  # the format proper opens the subformat id
                tag = int.from_bytes(blob[body + 24:body + 26], "little")
            fmt = (tag, channels, rate, bits)
        elif chunk_id == b"data":
            if fmt is None or body + size > size_total:
                return bad
            tag, channels, rate, bits = fmt
            width = (bits + 7) // 8
            if tag != 1 or channels < 1 or rate < 1 or width < 1:
                return bad
            return {"readable": True, "needs_more": False, "channels": channels, "sample_width": width,
                    "frame_rate": rate, "data_offset": body, "data_length": size}
        pos = body + size + (size & 1)
    if len(blob) < size_total and pos + 8 > len(blob):
        return dict(bad, needs_more=True)
    return bad


@F.pandas_udf(HEADER_SCHEMA)
def wav_header(prefixes: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    """Header fields from each file's first bytes and its full length."""
    return pd.DataFrame([parse_wav_header(None if b is None else bytes(b), None if n is None or pd.isna(n) else int(n))
                         for b, n in zip(prefixes, lengths)])


def _le(value: Column, n_bytes: int) -> Column:
    """``value`` as an ``n_bytes`` little-endian unsigned integer."""
    hexed = F.lpad(F.hex(value.cast("bigint")), 2 * n_bytes, "0")
    pairs = [F.substring(hexed, 2 * i + 1, 2) for i in reversed(range(n_bytes))]
    return F.unhex(F.concat(*pairs))


def wav_file(channels: Column, sample_width: Column, frame_rate: Column, data: Column) -> Column:
    """A canonical 44-byte-header PCM WAV file around ``data``."""
    n = F.octet_length(data)
    block = channels * sample_width
    return F.concat(
        F.lit(bytearray(b"RIFF")), _le(n + 36, 4), F.lit(bytearray(b"WAVEfmt ")),
        _le(F.lit(16), 4), _le(F.lit(1), 2), _le(channels, 2), _le(frame_rate, 4),
        _le(frame_rate * block, 4), _le(block, 2), _le(sample_width * 8, 2),
        F.lit(bytearray(b"data")), _le(n, 4), data)


def inspect_segments(segments: DataFrame) -> DataFrame:
    """Distinct segments with their header fields and sample bytes.

    Headers are parsed from each file's first ``HEADER_PREFIX`` bytes; the rare files
    whose headers run past them are parsed again from all of their bytes.
    """
    length = F.octet_length(F.col("audio")).cast("long")
    distinct = segments.select("doc_id", "chunk_no", "audio").distinct()
    more = F.col("_first.needs_more")
    return (distinct.withColumn("_first", wav_header(F.substring(F.col("audio"), 1, HEADER_PREFIX), length))
            .withColumn("_whole", wav_header(F.when(more, F.col("audio")), length))
            .withColumn("h", F.when(more, F.col("_whole")).otherwise(F.col("_first"))).drop("_first", "_whole")
            .withColumn("readable", F.coalesce(F.col("h.readable"), F.lit(False)))
            .withColumn("samples", F.when(F.col("readable"), F.substring(
                F.col("audio"), F.col("h.data_offset") + 1, F.col("h.data_length")))))


def unreadable_segments(segments: DataFrame) -> DataFrame:
    """Side output: distinct segments that are NULL or not complete PCM WAV files."""
    return inspect_segments(segments).where(~F.col("readable")).select("doc_id", "chunk_no", "audio")


def join_audio_segments(segments: DataFrame) -> DataFrame:
    """One WAV per document: the readable segments' samples in chunk order (then by
    bytes), under the format of the readable segment with the lowest chunk number."""
    seg = inspect_segments(segments)
    fmt = F.struct(F.col("h.channels").alias("channels"), F.col("h.sample_width").alias("sample_width"),
                   F.col("h.frame_rate").alias("frame_rate"))
    readable = F.col("readable")
    per_doc = seg.groupBy("doc_id").agg(
        F.min(F.when(readable, F.struct(F.col("chunk_no"), F.col("samples"), fmt.alias("fmt"))))
        .alias("first"),
        F.min(F.when(readable, fmt)).alias("fmt_lo"),
        F.max(F.when(readable, fmt)).alias("fmt_hi"),
        F.count_if(readable).cast("int").alias("n_segments"),
        F.count_if(~readable).cast("int").alias("n_skipped"),
        F.expr("listagg(CASE WHEN readable THEN samples END) "
               "WITHIN GROUP (ORDER BY chunk_no, samples)").alias("data"),
    ).where(F.col("n_segments") > 0)
    first = F.col("first.fmt")
    block = first["channels"] * first["sample_width"]
    return per_doc.select(
        "doc_id",
        wav_file(first["channels"], first["sample_width"], first["frame_rate"], F.col("data")).alias("audio"),
        "n_segments",
        F.floor(F.octet_length("data") / block).cast("bigint").alias("n_frames"),
        "n_skipped",
        (~F.col("fmt_lo").eqNullSafe(F.col("fmt_hi"))).alias("mixed_params"),
    )
