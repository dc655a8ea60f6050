"""The mix plan: targets, caps, places in time and training order."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from corpora import by_id, frame, odd_rows

from forja.llm.mixing import area, fill_targets, flat, in_training_order, mix_sources, mixed_documents

SCHEDULES = [[(0.0, 4.0), (1.0, 6.0)], [(0.0, 0.0), (0.5, 4.0), (1.0, 0.0)], flat(1.0)]


def test_targets_share_out_the_excess():
    targets = fill_targets({"a": 10, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 1500, 2.0)
    assert targets == pytest.approx({"a": 20, "b": 1480 * 2 / 3, "c": 1480 / 3})


def test_taken_words_reach_each_target(spark):
    rows = odd_rows()
    got = by_id(mix_sources(frame(spark, rows), SCHEDULES))
    assert len(got) == len(rows)
    size = {i: len((t or "").encode().split()) for i, t, *_ in rows}
    source = {r[0]: r[2] for r in rows}
    totals, taken = Counter(), Counter()
    for doc_id, row in got.items():
        assert row["size"] == size[doc_id] and 0 <= row["taken"] <= 2 * row["size"]
        assert (row["position"] is None) == (row["passes"] == 0)
        totals[source[doc_id]] += row["size"]
        taken[source[doc_id]] += row["taken"]
    order = ["Z", "a", "b", None]
    targets = fill_targets(dict(totals), {s: area(SCHEDULES[i % 3]) for i, s in enumerate(order)},
                           1.5 * sum(totals.values()), 2.0)
    for doc_id, row in got.items():
        assert row["target"] == pytest.approx(targets[source[doc_id]])
        assert row["source_size"] == totals[source[doc_id]]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in totals)


def test_reruns_agree_whatever_the_partitions(spark):
    rows = odd_rows()
    a, b = (in_training_order(mix_sources(frame(spark, rows, n), SCHEDULES)).collect() for n in (1, 9))
    assert a == b
    placed = [r.position for r in a if r.position is not None]
    assert placed == sorted(placed) and 0 <= placed[0] <= placed[-1] <= 1


def test_schedules_decide_when_words_come(spark):
    rows = [(i, "w " * 10, "ab"[i % 2], None, None) for i in range(400)]
    rising = [[(0.0, 0.0), (1.0, 2.0)], flat(1.0)]
    early = defaultdict(int)
    for r in mix_sources(frame(spark, rows), rising, share=1.0).collect():
        early[r.source] += r.position < 0.5
    assert early["a"] == pytest.approx(50, abs=3) and early["b"] == pytest.approx(100, abs=3)


def test_mixed_documents_repeat_whole_rows(spark):
    rows = odd_rows() + [(500, "p q r", "b", None, None)] * 2
    docs = frame(spark, rows)
    passes = Counter()
    for r in mix_sources(docs, SCHEDULES).collect():
        passes[r.doc_id] += r.passes
    mixed = mixed_documents(docs, SCHEDULES)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +passes


def test_empty_and_wordless_tables(spark):
    assert mix_sources(frame(spark, []), SCHEDULES).collect() == []
    (row,) = mix_sources(frame(spark, [(1, None, None, None, None)]), SCHEDULES).collect()
    assert (row.size, row.taken, row.target, row.position) == (0, 0, 0.0, None)


def test_texts_are_in_one_shuffle_at_a_time(spark, capsys):
    docs = frame(spark, [(i, f"w{i} x", "a", None, None) for i in range(20)])
    mixed_documents(docs, SCHEDULES).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
