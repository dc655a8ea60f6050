"""Recurring lines against a dictionary of templates."""

from __future__ import annotations

import random
from collections import defaultdict

from corpora import by_id, frame, odd_rows, sentence

from forja.llm.line_templates import drop_recurring_lines


def words(line: str) -> tuple:
    return tuple(t for t in "".join(" " if c in "\t\n\v\f\r" else c for c in line).split(" ") if t)


def plain_template(line: str) -> tuple:
    return tuple("<*>" if any(c in "0123456789" for c in t) else t for t in words(line))


def test_lines_match_a_dictionary_of_templates(spark):
    rng = random.Random(8)
    rows = odd_rows()
    for i in range(300, 340):
        lines = [sentence(rng, 8) for _ in range(5)]
        lines.insert(rng.randrange(6), f"Printed on 2024-01-{i % 28 + 1:02} page {i} of\t{2 * i}")
        lines.insert(rng.randrange(6), "" if i % 2 else "All rights reserved.")
        rows.append((i, "\n".join(lines), None, None, None))
    seen, same = defaultdict(set), defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            seen[plain_template(line)].add(doc_id)
            same[words(line)].add(doc_id)

    def stays(line: str, doc_id: int) -> bool:
        docs = seen[plain_template(line)]
        loose = len([t for t in plain_template(line) if t != "<*>"]) < 3
        return not words(line) or min(same[words(line)]) == doc_id and (loose or len(docs) < 5 or min(docs) == doc_id)

    got = by_id(drop_recurring_lines(frame(spark, rows)))
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        lines = text.split("\n") if text is not None else []
        kept = [x for x in lines if stays(x, doc_id)]
        assert got[doc_id] == {"doc_id": doc_id, "text": "\n".join(kept) if text is not None else None,
                               "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}
    assert sum(got[i]["n_dropped"] for i in range(300, 340)) == 39 + 19


def test_a_line_in_two_documents_stays_in_the_first(spark):
    rows = [(i, f"Own words of {'abc'[i]}\nSame in two\n\nRoom 7", None, None, None) for i in range(2)]
    rows += [(2, "Room 8", None, None, None), (None, "No id\nRoom 9", None, None, None), (3, "No id", None, None, None)]
    got = by_id(drop_recurring_lines(frame(spark, rows)))
    assert {i: r["text"] for i, r in got.items()} == {
        0: rows[0][1], 1: "Own words of b\n", 2: "Room 8", None: "No id\nRoom 9", 3: ""}


def test_templates_that_vary_in_words(spark):
    names, topics = ["Alice", "Bob", "Carol", "Dave", "Eve", "Frank"], ["News", "Sport", "Music", "Food", "Art", "Law"]
    posts = [f"Posted by {a} in {b}" for a in names for b in topics]
    prose = [f"Posted by {w} {v} {u}" for w, v, u in zip("abcdefgh", "ijklmnop", "qrstuvwx")]
    few = [f"Written for {w} at home" for w in names[:4]]
    rows = [(i, f"{line}\nend {'x' * i}", None, None, None) for i, line in enumerate(posts + prose + few)]
    got = by_id(drop_recurring_lines(frame(spark, rows)))
    assert [i for i in sorted(got) if got[i]["n_dropped"]] == list(range(1, len(posts)))
    assert got[1]["text"] == "end x"


def test_ordinary_text_stays(spark):
    # Made-up documents: short sentences that begin alike, a year, a row of numbers, and one notice.
    foods = ["pizza", "trains", "rain", "chess", "tea", "maps", "owls", "salt"]
    rows = [(i, f"I love {w}\n{1980 + i}\n{i} {i * i} {7 * i}\nIn {1990 + i}\nCopyright {2000 + i} by the {w} press", None, None, None)
            for i, w in enumerate(foods)]
    got = by_id(drop_recurring_lines(frame(spark, rows)))
    assert got[0]["text"] == rows[0][1]
    assert all(got[i]["text"] == rows[i][1].rsplit("\n", 1)[0] for i in range(1, len(foods)))


def test_very_long_tokens_and_empty_tables(spark):
    rows = [(i, "x" * 300_000 + "\n" + "1" * 300_000, None, None, None) for i in range(6)]
    got = by_id(drop_recurring_lines(frame(spark, rows)))
    assert [got[i]["n_dropped"] for i in range(6)] == [0, 2, 2, 2, 2, 2]
    assert drop_recurring_lines(frame(spark, [])).collect() == []
