"""Daily positions kept current as they arrive on a stream.

Each micro-batch is reduced to the best row per (contract, position day) under the
"greatest snapshot, then greatest balance, then greatest overdue amount" order and
appended to a change log partitioned by batch id. The current table is the same
reduction applied to the log. It is associative and idempotent, so neither late and
restated rows nor the way the input was split into batches matter, and the stream
keeps no state.

Every ``COMPACT_EVERY`` batches the log is folded into that batch's part, marked
``whole``. Readers start from the last whole part that a later batch has followed, so
they never depend on one still being written; parts before it may be archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja import tables
from forja.operators.snapshots import current_positions
from forja.session import checkpoint_root, stream_table_path, work_path

COMPACT_EVERY = 100
LOG_SCHEMA = tables.POSICOES_DIARIAS + ", batch_id BIGINT, whole INT"

# The drained target in DuckDB SQL: per (contract, day), the row of the greatest
# snapshot, then the greatest balance, then the greatest overdue amount (NULL lowest).
CURRENT_POSITIONS_SQL = """
SELECT * FROM posicoes_diarias
QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico, data_posicao
    ORDER BY anomesdia DESC, valor_saldo_devedor DESC NULLS LAST, valor_atraso DESC NULLS LAST) = 1
"""


def _change_log(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The parts of the log that hold every change, of the batches before ``before`` if given."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/changes")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    last = log.agg(F.max("batch_id")).first()[0]
    start = log.where((F.col("whole") == 1) & (F.col("batch_id") < last)).agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") >= (start or 0)).drop("batch_id", "whole")


def _write_changes(target: str, compact_every: int = COMPACT_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(*tables.POSICOES_DIARIAS_COLUMNS)
        whole = batch_id > 0 and batch_id % compact_every == 0
        if whole:
            changes = changes.unionByName(_change_log(batch.sparkSession, target, before=batch_id))
        current_positions(changes).write.mode("overwrite") \
            .parquet(f"{target}/changes/batch_id={batch_id}/whole={int(whole)}")
    return write


def read_current_positions(spark: SparkSession, target: str) -> DataFrame:
    """The current table: one row per (contract, position day) from the change log."""
    return current_positions(_change_log(spark, target)).select(*tables.POSICOES_DIARIAS_COLUMNS)


def run_positions_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         schema: str = tables.POSICOES_DIARIAS, compact_every: int = COMPACT_EVERY):
    """Start (or resume) the upsert stream from Parquet files at ``source``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query handle.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(_write_changes(target, compact_every))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_positions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``posicoes_diarias`` into a current-positions table and return it."""
    root = work_path(spark, "positions_stream")
    checkpoint_root(spark)
    run_positions_upsert(spark, stream_table_path(tables_dir, "posicoes_diarias"), f"{root}/target",
                         f"{root}/checkpoint")
    return read_current_positions(spark, f"{root}/target")
