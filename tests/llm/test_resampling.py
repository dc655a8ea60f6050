"""Drawn documents against plain hashing of every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from corpora import SCHEMA, frame, odd_rows

from forja.llm import resampling
from forja.llm.resampling import resample, run_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, most: int) -> tuple[int, list[int]]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def brute_force(rows: list[tuple], target: list[str | None], most: int, buckets: int, percent: int) -> list[tuple]:
    found = {row[0]: runs(row[1], most) for row in rows}
    s = Counter(c % buckets for _, crcs in found.values() for c in crcs)
    t = Counter(c % buckets for text in target for c in runs(text, most)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    scored = {}
    for doc_id, (n_words, crcs) in found.items():
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[c % buckets] for c in crcs)
        scored[doc_id] = (len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((d for d in found if found[d][0] >= 20), key=lambda d: (-scored[d][2], d))
    ranks = {d: i for i, d in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((d, *scored[d], ranks.get(d)) for d in scored)


TARGET = ["alpha bravo, charlie DELTA", "東京 alpha", None, "", "zulu " * 30]


@pytest.mark.parametrize(("most", "buckets", "percent"), [(1, 10_000, 10), (3, 97, 60)])
def test_ranks_match_plain_hashing(spark, most, buckets, percent):
    rows = odd_rows()
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, doc_id int")
    got = resample(frame(spark, rows), target, most=most, buckets=buckets, percent=percent)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == brute_force(rows, TARGET, most, buckets, percent)


@pytest.mark.parametrize("most", [1, 2, 5])
def test_crcs_of_runs_across_blocks(monkeypatch, most):
    monkeypatch.setattr(resampling, "BLOCK", 40)
    for text in [row[1] for row in odd_rows()][:60] + ["one", " , ", "a-b-c " * 50, "x" * 100 + " y"]:
        got = [(n, crcs.tolist()) for n, crcs in run_crcs((text or "").encode(), most)]
        assert sum(n for n, _ in got) == runs(text, most)[0]
        assert Counter(c for _, crcs in got for c in crcs) == Counter(runs(text, most)[1])


def test_missing_ids_repeated_rows_and_ties(spark):
    text = "alpha " * 20
    rows = [(5, text, None, None, None)] * 3 + [(None, text, None, None, None)] * 3 + [(6, "short", None, None, None)]
    got = [tuple(r) for r in resample(frame(spark, rows), spark.createDataFrame([("alpha",)], "text string"), percent=100).collect()]
    assert len(got) == 7 and sorted(r[4] for r in got if r[4]) == [1, 2, 3, 4, 5, 6]
    assert [r[4] for r in got if r[0] == 6] == [None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).collect() == []
    assert len(resample(frame(spark, odd_rows()), none).collect()) == len(odd_rows())
