"""Small made-up corpora with odd rows, and reading results back."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, lang string, size string"
WORDS = ("alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november "
         "oscar papa quebec romeo sierra tango uniform victor whiskey xray yankee zulu ação naïve 東京 ß").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_rows(seed: int = 1) -> list[tuple]:
    """Copies, copies but for white space, repeated rows, empty, NULL and very long texts."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += texts[:10] + [t.replace(" ", "\n\t ") for t in texts[5:12]]
    texts += [None, None, "", " \t\n", "x", " ", "\x00a", sentence(rng, 20_000), "é" * 9_000]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", "Z", None]), None, "clash") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows: list[tuple], parts: int = 5):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found
