"""Source distances and typical terms against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from corpora import SCHEMA, WORDS, frame, odd_rows

from forja.llm import divergence
from forja.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows: list[tuple], min_docs: int = 3, top: int = 200) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, source, lang, _ in rows:
        terms = TERM.findall(lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang, n_docs in docs.items():
        kept = [t for t, n in n_docs.items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(c) for s, c in sources.items()}

        def value(p: int, q: int) -> int:
            return (p - q) ** 2 // q

        for s, own in share.items():
            pairs = [(-sum(value(own[t], other[t]) for t in kept), name.encode()) for name, other in share.items() if name != s]
            terms = [(-value(own[t], whole[t]), t.encode()) for t in kept if sources[s][t] and own[t] > whole[t]]
            found |= {(lang, s, "pair", i.decode(), -v, r) for r, (v, i) in enumerate(sorted(pairs), 1)}
            found |= {(lang, s, "term", i.decode(), -v, r) for r, (v, i) in enumerate(sorted(terms)[:top], 1)}
    return found


def several_languages() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, text, source, rng.choice(["en", "en", "pt", None]), None) for i, text, source, *_ in odd_rows()]
    for i in range(1000, 1120):
        words = rng.choices(WORDS + ["It's", "ALPHA-bravo", "a1b2a", "É", "no break", "x,x,x"], k=rng.randint(0, 50))
        words += [f"rare{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(6))}", f"({rng.choice('xyzw')}q)"]
        rows.append((i, rng.choice([" ", "\t\n"]).join(words), f"s{rng.randint(0, 6)}", rng.choice(["en", "pt"]), None))
    return rows + [(2000, "solo words only here", "s1", "xx", None), (2001, None, "s2", "xx", None)]


def test_distances_match_plain_counting(spark):
    rows = several_languages()
    got = [tuple(r) for r in source_divergence(frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_small_blocks_and_few_ranks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 300)
    rows = several_languages()
    got = [tuple(r) for r in source_divergence(frame(spark, rows, parts=2), min_docs=2, top=3).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, min_docs=2, top=3)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
