"""Chunks brought up to date by late pages against chunks cut from all pages at once."""

from __future__ import annotations

import random

from helpers import rows
from pyspark.sql import functions as F

from forja.plans.documents import full_chunks
from forja.plans.late_pages import ChunkStore
from forja.tables import PAGINAS


def made_up_pages() -> list[tuple]:
    rng = random.Random(5)
    words = ["casa", "rua", "IP:", "10.0.0.1", "a@b.c", "...", "  ", "ção"]
    pages = [(doc, page, " ".join(rng.choices(words, k=rng.randint(0, 900)))) for doc in range(12) for page in range(1, 6)]
    return pages + [(20, 1, None), (21, 1, ""), (22, 1, "only page"), pages[0]]


def test_changes_turn_old_chunks_into_new_ones(spark, scratch):
    pages = made_up_pages()
    parts = [[p for p in pages if p[0] % 4 or p[1] != 3], [p for p in pages if p[0] % 4 == 0 and p[1] == 3 and p[0] < 20],
             [(22, 0, "comes before"), (30, 1, "new document"), pages[0]]]
    store = ChunkStore(spark, scratch)
    chunks: dict = {}
    for number, part in enumerate(parts):
        store.deliver(number, spark.createDataFrame(part, PAGINAS))
        changed = {(r.doc_id, r.chunk_no): r for r in store.changes(number).collect()}
        assert {doc for doc, _ in changed} <= {p[0] for p in part}
        for key, row in changed.items():
            assert (key in chunks) == (row.mudanca != "incluido") and (row.text is None) == (row.mudanca == "excluido")
            assert chunks.get(key) != row.text
        chunks = {k: t for k, t in (chunks | {k: r.text for k, r in changed.items()}).items() if t is not None}
        everything = spark.createDataFrame([p for known in parts[:number + 1] for p in known], PAGINAS)
        assert sorted((*k, t) for k, t in chunks.items()) == sorted(rows(full_chunks(everything)))
        assert sorted(rows(store.chunks.current())) == sorted((*k, t) for k, t in chunks.items())
    # Documents without late pages are not written again.
    assert {r.doc_id for r in spark.read.parquet(f"{scratch}/chunks/rows/1").select(F.col("doc_id")).collect()} == {0, 4, 8}
