"""Exact groups against a dictionary of white-space-free texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from corpora import by_id, frame, odd_rows

from forja.llm.exact import TextTree, drop_copies, exact_groups


def strip(text: str | None) -> str:
    return "".join(c for c in text or "" if c not in " \t\n\v\f\r")


def test_groups_match_a_dictionary(spark):
    rows = odd_rows()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[strip(text)].append((-len(text or ""), doc_id))
    got = by_id(exact_groups(frame(spark, rows)))
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        group = groups[strip(text)]
        assert got[doc_id] == {
            "doc_id": doc_id, "keep_id": min(group)[1], "group_size": len(group), "kept": min(group)[1] == doc_id,
            "text_sha256": hashlib.sha256(strip(text).encode()).hexdigest()}


def test_drop_copies_keeps_columns_and_one_row_per_group(spark):
    rows = odd_rows()
    kept = drop_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "lang", "size"]
    assert sorted(strip(r.text) for r in kept.collect()) == sorted({strip(r[1]) for r in rows})


def test_null_ids_and_repeated_ids(spark):
    rows = [(None, "a b", None, None, None), (7, "ab", None, None, None), (7, "ab", None, None, None),
            (None, "q", None, None, None)]
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_groups(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 3, True), (7, None, 3, False), (7, None, 3, False),
                                           (None, None, 1, True)], key=str)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = [(None, "a b"), (None, "ab"), (None, "other"), (7, "a b"), (7, "a b"), (7, "third"), (8, "q"), (8, "q"), (None, "q")]
    kept = drop_copies(frame(spark, [(i, t, None, None, None) for i, t in texts])).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == [(7, "a b"), (7, "third"), (8, "q"), (None, "other")]


def test_empty_table(spark):
    assert exact_groups(frame(spark, [])).collect() == []


def test_tree_spills_subtrees_and_loses_nothing():
    rng = random.Random(3)
    keys = [bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 12))) for _ in range(3_000)]
    tree, want = TextTree(limit=20_000), {}
    for i, key in enumerate(keys):
        tree.add(key, (-1, False, i, 1))
        old = want.get(key, (-1, False, i, 0))
        want[key] = (*old[:3], old[3] + 1)
    assert tree.held <= 2 * tree.limit
    items = list(tree.items())
    assert len(items) == len(want) and dict(items) == want


def test_a_later_spill_keeps_what_an_earlier_one_moved():
    rng = random.Random(4)
    head = b"<html><head>"
    keys = [head + b"<title>" + bytes(rng.choice(b"abc") for _ in range(40)) for _ in range(400)]
    keys += [b"", head + b"<meta>", b"{}"] + [bytes(rng.choice(b"xyz") for _ in range(40)) for _ in range(400)]
    tree = TextTree(limit=20_000)
    for i, key in enumerate(keys + keys):
        tree.add(key, (-1, False, i, 1))
    items = list(tree.items())
    assert len(items) == len(keys) and dict(items) == {key: (-1, False, i, 2) for i, key in enumerate(keys)}
