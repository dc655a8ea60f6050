"""Streaming jobs: several files per source, restarts part-way, replayed batches."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from forja.operators import snapshots
from forja.plans import documents
from forja.streaming import pages as pages_stream
from forja.streaming import positions
from forja.tables import read_table
from helpers import diff, rows, same_multiset


def _split_into_files(df, order_col, path_prefix, n_parts):
    """Write ``df`` as ``n_parts`` folders of Parquet, in ``order_col`` ranges."""
    bucket = F.ntile(n_parts).over(Window.orderBy(order_col))
    staged = df.withColumn("_part", bucket).checkpoint()
    return [(staged.where(F.col("_part") == k + 1).drop("_part"), f"{path_prefix}/part{k}") for k in range(n_parts)]


def _drop(parts, source):
    for frame, name in parts:
        frame.coalesce(1).write.mode("overwrite").parquet(f"{source}/{name.rsplit('/', 1)[1]}")


def test_positions_upsert_survives_restarts(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "posicoes_diarias")
    parts = _split_into_files(raw, "anomesdia", "p", 4)
    source, target, ckpt = f"{scratch}/src", f"{scratch}/target", f"{scratch}/ckpt"
    _drop(parts[:2], source)
    positions.run_positions_upsert(spark, f"{source}/*", target, ckpt, max_files_per_trigger=1)
    positions.run_positions_upsert(spark, f"{source}/*", target, ckpt, max_files_per_trigger=1)
    _drop(parts[2:], source)
    positions.run_positions_upsert(spark, f"{source}/*", target, ckpt, max_files_per_trigger=1, compact_every=2)
    got = rows(positions.read_current_positions(spark, target))
    want = rows(snapshots.current_positions(raw))
    assert same_multiset(got, want), diff(got, want)


def test_positions_batch_replay_is_idempotent(spark, odd, scratch):
    batch = snapshots.current_positions(read_table(spark, odd, "posicoes_diarias"))
    write = positions._write_changes(f"{scratch}/t")
    write(batch, 0)
    write(batch, 0)
    assert same_multiset(rows(positions.read_current_positions(spark, f"{scratch}/t")), rows(batch))


def test_compacted_log_is_read_from_its_last_whole_part(spark, odd, scratch):
    raw = read_table(spark, odd, "posicoes_diarias")
    write = positions._write_changes(f"{scratch}/t", compact_every=2)
    for k in range(6):
        write(raw.where(F.pmod("numero_contrato_servico", F.lit(6)) == k), k)
        write(raw.where(F.pmod("numero_contrato_servico", F.lit(6)) == k), k)
    want = snapshots.current_positions(raw.where("numero_contrato_servico IS NOT NULL"))
    got = positions.read_current_positions(spark, f"{scratch}/t")
    assert same_multiset(rows(got), rows(want))
    assert {f.split("batch_id=")[1][0] for f in got.inputFiles()} >= {"4", "5"}
    read = positions._change_log(spark, f"{scratch}/t")
    assert read.count() == want.count()


def test_prepare_chunks_stream_matches_batch(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "paginas")
    parts = _split_into_files(raw.withColumn("_k", F.xxhash64("doc_id", "page_no", "text")), "_k", "g", 3)
    parts = [(frame.drop("_k"), name) for frame, name in parts]
    source, root, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    _drop(parts[:2], source)
    pages_stream.run_prepare_chunks(spark, f"{source}/*", root, ckpt, max_files_per_trigger=1)
    _drop(parts[2:], source)
    pages_stream.run_prepare_chunks(spark, f"{source}/*", root, ckpt, max_files_per_trigger=1)
    got = rows(pages_stream.read_current_chunks(spark, root))
    want = rows(documents.full_chunks(raw))
    assert same_multiset(got, want), diff(got, want)
