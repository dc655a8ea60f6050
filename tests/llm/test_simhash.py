"""SimHash fingerprints and groups against a direct statement of both."""

from __future__ import annotations

import random

import xxhash
from corpora import by_id, frame, odd_rows, sentence

from forja.llm.simhash import drop_near_copies, near_links, segments, simhash_groups


def plain_print(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, distance: int) -> dict:
    """Smallest key reachable over links, by search over all pairs."""
    group = {}
    for start in sorted(prints):
        todo = [start] if start not in group else []
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = start
                todo += [o for o in prints if o not in group and (prints[o] ^ prints[at]).bit_count() <= distance]
    return group


def near_rows() -> list[tuple]:
    rng, rows = random.Random(2), []
    for i in range(12):
        words = sentence(rng, 400).split()
        for j in range(4):
            changed = list(words)
            for _ in range(3 * j):
                changed[rng.randrange(400)] = "changed"
            rows.append((1_000 + 10 * i + j, " ".join(changed), None, None, None))
    return rows


def test_groups_match_a_search_over_all_pairs(spark):
    rows = odd_rows() + near_rows()
    prints = {r[0]: plain_print(r[1]) for r in rows}
    want = plain_groups(prints, 4)
    got = by_id(simhash_groups(frame(spark, rows)))
    assert got == {i: {"doc_id": i, "fingerprint": f"{prints[i]:016x}", "component_id": want[i]} for i in prints}
    assert len(set(want.values())) < len(set(prints.values()))
    kept = drop_near_copies(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_one_near_copy_stays_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b = sentence(rng, 80), sentence(rng, 80)
    rows = [(i, t, None, None, None) for i, t in [(None, a), (None, a.replace(" ", "\n")), (None, b), (3, a), (3, a), (3, b)]]
    assert sorted((r.doc_id, r.text) for r in drop_near_copies(frame(spark, rows)).collect()) == sorted([(3, a), (3, b)])


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(4)
    prints = {}
    for i in range(600):  # a cloud of fingerprints around two centres, and strangers
        centre = [0x0123456789ABCDEF, 0xF0F0F0F012345678, rng.getrandbits(64)][i % 3]
        prints[i] = centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
    df = spark.createDataFrame([((p ^ 1 << 63) - (1 << 63),) for p in prints.values()], "print long")
    for distance in (0, 1, 4, 7):
        edges = near_links(df, distance, group=40).collect()
        nodes = {v % (1 << 64): v % (1 << 64) for e in edges for v in (e.a, e.b)} | {p: p for p in prints.values()}
        linked = {v: {v} for v in nodes}
        for e in edges:
            a, b = e.a % (1 << 64), e.b % (1 << 64)
            assert (a ^ b).bit_count() <= distance or distance
            both = linked[a] | linked[b]
            for v in both:
                linked[v] = both
        assert {v: min(g) for v, g in linked.items()} == plain_groups(nodes, distance)


def test_segments_cover_all_bits():
    for distance in range(12):
        cut = segments(distance)
        assert sum(n for _, n in cut) == 64 and distance // len(cut) <= 1


def test_empty_table(spark):
    assert simhash_groups(frame(spark, [])).collect() == []
