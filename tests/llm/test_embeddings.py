"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from forja.llm import embeddings
from forja.llm.embeddings import embedding_links

SCHEMA = "vec_id long, embedding array<{}>, label int"


def plain_links(rows: list[tuple], cosine: float) -> list[tuple]:
    """``(vec_id, n_links, component_id)`` of each row, from the cosines of all pairs of rows."""
    good = [k for k, (_, v, _) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    near = {k: {k} for k in range(len(rows))}
    for length in {len(rows[k][1]) for k in good}:
        same = [k for k in good if len(rows[k][1]) == length]
        x = np.array([rows[k][1] for k in same], float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for a, b in zip(*np.nonzero(x @ x.T >= cosine)):
            near[same[a]].add(same[b])
    out = []
    for k, (vec_id, *_) in enumerate(rows):
        group, open_ = {k}, [k]
        while open_:
            fresh = near[open_.pop()] - group
            group |= fresh
            open_ += fresh
        out.append((vec_id, len(near[k]) - 1, min((rows[j][0] for j in group if rows[j][0] is not None), default=None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("part", [4_000, 20])
def test_links_match_all_pairs(spark, monkeypatch, kind, part):
    monkeypatch.setattr(embeddings, "LIST_PART", part)
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=16) for _ in range(250)]
    for i in range(350):  # near copies at all distances around the threshold, some in chains
        base = vectors[int(rng.integers(len(vectors)))]
        vectors.append(base + rng.normal(size=16) * rng.choice([0.02, 0.15, 0.25, 0.35]) * np.linalg.norm(base) / 4)
    vectors += [vectors[3]] * 30 + [5 * vectors[4]]
    rows = [(i, np.float32(v).tolist(), None) for i, v in enumerate(vectors)]
    rows += [(9_000 + i, v, None) for i, v in enumerate([None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16,
                                                         [float("inf")] + [1.0] * 15, [1.0] * 4, [1.0] * 4])]
    rows += [(9_100 + i, rng.normal(size=3).astype(np.float32).tolist(), None) for i in range(60)]  # another length
    # Without an id, alone and between others, and with ids that other vectors have.
    rows += [(None, rng.normal(size=16).tolist(), None), (None, rows[7][1], None), (None, rows[7][1], None)]
    rows += [(i, np.float32(vectors[i + 1] + 0.01).tolist(), None) for i in range(20)]
    want = plain_links(rows, 0.95)
    got = embedding_links(spark.createDataFrame(rows, SCHEMA.format(kind)).repartition(5)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_tables_without_usable_vectors(spark):
    assert embedding_links(spark.createDataFrame([], SCHEMA.format("float"))).collect() == []
    (row,) = embedding_links(spark.createDataFrame([(4, None, 1)], SCHEMA.format("float"))).collect()
    assert (row.vec_id, row.n_links, row.component_id, row.kept) == (4, 0, 4, True)
