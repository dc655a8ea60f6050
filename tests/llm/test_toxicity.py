"""Toxicity scores on held-out documents, and without labels."""

from __future__ import annotations

import os
import random
import zlib

from corpora import by_id, frame, odd_rows, sentence

from forja.llm.toxicity import drop_toxic, score_toxicity

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_documents_of_the_test_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    found, toxic = sum(r.predicted for r in rows), sum(r.toxic for r in rows)
    print(f"precision {hits / found:.3f}, recall {hits / toxic:.3f} over {len(rows)} documents")
    assert hits / found > 0.9 and hits / toxic > 0.75


def test_learns_unknown_words_and_scores_odd_rows(spark):
    """The toxic word of this test is made up."""
    rng = random.Random(6)
    rows, labels = odd_rows(), []
    for i in range(1_000, 1_600):
        toxic = i % 5 == 0
        rows.append((i, sentence(rng, 30) + " zargflob" * toxic, None, None, None))
        labels.append((i, None, int(toxic)))
    labels += [(None, 1, 1), (5, None, None), (999_999, 0, 1)]
    docs = frame(spark, rows)
    got = by_id(score_toxicity(docs, spark.createDataFrame(labels, LABELS)))
    assert len(got) == len(rows)
    for i, row in got.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row["score"] <= 1
        assert row["predicted"] == int(i >= 1_000 and i % 5 == 0) == int(row["score"] >= 0.3)
    kept = drop_toxic(docs, spark.createDataFrame(labels, LABELS))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 120


def test_without_labels_the_general_lexicon_decides(spark):
    rows = [(1, "what a lovely day", None, None, None), (2, "you are an IDIOT", None, None, None), (3, None, None, None, None)]
    got = by_id(score_toxicity(frame(spark, rows), spark.createDataFrame([], LABELS)))
    assert {i: r["predicted"] for i, r in got.items()} == {1: 0, 2: 1, 3: 0}
    assert score_toxicity(frame(spark, []), spark.createDataFrame([], LABELS)).collect() == []


def test_a_toxic_row_takes_no_other_row_along(spark):
    """The texts are made up."""
    rows = [(i, t, None, None, None) for i in (None, 4) for t in ("what a lovely day", "you are an IDIOT")]
    kept = drop_toxic(frame(spark, rows), spark.createDataFrame([], LABELS)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == [(4, rows[0][1]), (None, rows[0][1])]
