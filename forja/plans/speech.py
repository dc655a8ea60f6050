"""Speech runs: which chunks still need audio, and when each chunk is heard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forja.operators import audio
from forja.plans.documents import prepare_chunks_full
from forja.tables import read_table

CHUNK = ["doc_id", "chunk_no"]


def unspoken_chunks(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Chunks without a readable segment, and why: none is there, or none can be read."""
    spoken = audio.inspect_segments(segments).groupBy(*CHUNK).agg(F.max("readable").alias("_readable"))
    return (chunks.join(spoken, CHUNK, "left").where("_readable IS NULL OR NOT _readable")
            .select(*CHUNK, "text", F.when(F.col("_readable").isNull(), "missing").otherwise("unreadable").alias("reason")))


def chunks_to_synthesize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text chunks that still lack readable audio."""
    return unspoken_chunks(prepare_chunks_full(spark, tables_dir), read_table(spark, tables_dir, "segmentos_audio"))


def segments_without_chunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of chunks_to_synthesize: numbers of segments that belong to no chunk."""
    chunks = prepare_chunks_full(spark, tables_dir).select(*CHUNK)
    return read_table(spark, tables_dir, "segmentos_audio").select(*CHUNK).distinct().join(chunks, CHUNK, "left_anti")


def transcript(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Start and end of every readable segment in its document's joined audio, with its text.

    The joined file has the first segment's format, so all times are counted in its bytes a second.
    """
    order = Window.partitionBy("doc_id").orderBy("chunk_no", "samples", "_format")
    length = F.col("h.data_length").cast("long")
    rate = F.col("h.frame_rate").cast("long") * F.col("h.channels") * F.col("h.sample_width")
    timed = (audio.inspect_segments(segments).where("readable")
             .withColumn("_format", F.struct("h.channels", "h.sample_width", "h.frame_rate"))
             .select(*CHUNK, (F.row_number().over(order) - 1).alias("segment_no"), length.alias("_length"),
                     F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
                     F.first(rate).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_rate")))
    return timed.join(chunks.select(*CHUNK, "text"), CHUNK, "left").select(
        "doc_id", "segment_no", "chunk_no", ((F.col("_end") - F.col("_length")) / F.col("_rate")).alias("start_s"),
        (F.col("_end") / F.col("_rate")).alias("end_s"), "text")


def timed_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each spoken chunk is heard in its document's joined audio, for captions and seeking."""
    return transcript(prepare_chunks_full(spark, tables_dir), read_table(spark, tables_dir, "segmentos_audio"))
