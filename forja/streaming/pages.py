"""Speech chunks prepared as document pages arrive on a stream.

A document's chunks depend on all of its pages, so each micro-batch appends its
pages to a page log and re-chunks only the documents it touched, from all of their
logged pages. The log is partitioned by a hash bucket of the document id (then by
batch id), so reading a batch's documents back touches only their buckets: the
semi join on the touched buckets prunes the other partitions at run time. Chunk
sets are written under the batch id; the current chunk table takes, for every
document, the chunk set of the latest batch that touched it. Once the stream is
drained the table equals the batch job over all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja import tables
from forja.plans.documents import full_chunks
from forja.session import checkpoint_root, stream_table_path, work_path

PAGE_LOG_SCHEMA = tables.PAGINAS + ", doc_bucket INT, batch_id BIGINT"
# Buckets of the page log; a batch reads back only the buckets of its documents.
DOC_BUCKETS = 64


def doc_bucket(doc_id):
    return F.pmod(F.xxhash64(doc_id), F.lit(DOC_BUCKETS)).cast("int")
CHUNK_LOG_SCHEMA = "doc_id BIGINT, chunk_no INT, text STRING, batch_id BIGINT"


def _process(spark: SparkSession, root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumns({"doc_bucket": doc_bucket(F.col("doc_id")), "batch_id": F.lit(batch_id).cast("bigint")})
         .hint("rebalance", "doc_bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("doc_bucket", "batch_id").parquet(f"{root}/pages"))
        touched = batch.select("doc_id").distinct()
        buckets = touched.select(doc_bucket(F.col("doc_id")).alias("doc_bucket")).distinct()
        log = spark.read.schema(PAGE_LOG_SCHEMA).parquet(f"{root}/pages").where(F.col("batch_id") <= batch_id)
        pages = (log.join(buckets, "doc_bucket", "left_semi").join(touched, "doc_id", "left_semi")
                 .drop("doc_bucket", "batch_id"))
        chunks = full_chunks(pages)
        chunks.write.mode("overwrite").parquet(f"{root}/chunks/batch_id={batch_id}")
        # Documents whose cleaned text is empty have no chunks; record that they were
        # touched so that older chunk sets of theirs are superseded.
        touched.write.mode("overwrite").parquet(f"{root}/touched/batch_id={batch_id}")
    return process


def run_prepare_chunks(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       schema: str = tables.PAGINAS):
    """Start (or resume) the chunking stream from Parquet page files at ``source``."""
    checkpoint_root(spark)
    spark.createDataFrame([], PAGE_LOG_SCHEMA).write.mode("ignore").partitionBy("doc_bucket", "batch_id") \
        .parquet(f"{root}/pages")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(_process(spark, root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_current_chunks(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the chunks written by the latest batch that touched it."""
    touched = spark.read.schema("doc_id BIGINT, batch_id BIGINT").parquet(f"{root}/touched")
    latest = touched.groupBy("doc_id").agg(F.max("batch_id").alias("batch_id"))
    chunks = spark.read.schema(CHUNK_LOG_SCHEMA).parquet(f"{root}/chunks")
    return chunks.join(latest, ["doc_id", "batch_id"], "left_semi").select("doc_id", "chunk_no", "text")


def streaming_prepare_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``paginas`` into a current chunk table and return it."""
    root = work_path(spark, "chunks_stream")
    run_prepare_chunks(spark, stream_table_path(tables_dir, "paginas"), f"{root}/state", f"{root}/checkpoint")
    return read_current_chunks(spark, f"{root}/state")


