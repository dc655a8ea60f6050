"""Removed passages against a dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

import pytest
from corpora import by_id, frame, odd_rows, sentence

from forja.llm.repeats import COVER, LENGTH, PERIOD, remove_repeats


def plain_removal(rows: list[tuple]) -> dict:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - LENGTH + 1):
            string = body[at:at + LENGTH]
            if string in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = {"doc_id": doc_id, "n_bytes": len(body), "n_removed": sum(gone), "n_spans": spans,
                       "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept}
    return out


def passage_rows() -> list[tuple]:
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcdefgh é") for _ in range(n)) for n in (99, 100, 101, 130, 157, 400, 3_000)]
    rows = [(i, "".join(rng.choice([*passages, sentence(rng, 9), "z" * rng.randint(1, 250), "ab" * 80])[rng.choice([0, 0, 1, 7]):]
                        for _ in range(rng.randint(1, 12))), None, None, None) for i in range(200, 320)]
    return rows + odd_rows()


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("piece, chunk, block_bytes", [(1 << 20, 3 << 20, 1 << 40), (1_000, 5_000, 1 << 40), (1 << 20, 20_000, 150_000)])
def test_removal_matches_a_dictionary_of_strings(spark, piece, chunk, block_bytes):
    rows = passage_rows()
    assert by_id(remove_repeats(frame(spark, rows), block_bytes, (piece, chunk))) == plain_removal(rows)


def test_repeated_rows_and_empty_tables(spark):
    text = sentence(random.Random(1), 80)
    rows = [(1, text, None, None, None)] * 2 + [(None, text + "x", None, None, None), (2, text, None, None, None)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(frame(spark, rows)).collect())
    n = len(text.encode())
    assert got == [(0, 0), (1, n), (1, n), (2, n)]
    assert sorted(r.n_removed for r in remove_repeats(frame(spark, rows[:2])).collect()) == [0, 0]
    assert remove_repeats(frame(spark, [])).collect() == []


def test_texts_that_share_an_id_are_cut_apart(spark):
    rng = random.Random(3)
    own, other, shared = (sentence(rng, n) for n in (40, 60, 70))
    rows = [(1, shared, None, None, None), (5, f"{own} {shared}", None, None, None), (5, other, None, None, None),
            (None, own[:90], None, None, None), (None, other[:95], None, None, None)]
    got = {r.kept.decode(): r.n_spans for r in remove_repeats(frame(spark, rows)).collect()}
    assert got == {shared: 0, f"{own} ": 1, other: 0, own[:90]: 0, other[:95]: 0}
