"""Groups of tied items against a plain search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from forja.operators.ties import split_by_key, tied_groups
from forja.plans.contracts import public_entities
from forja.plans.guarantees import guarantee_groups


def plain_groups(members: list[tuple]) -> dict:
    ties, items = defaultdict(set), defaultdict(set)
    for item, tie in members:
        if item is not None:
            items[item] |= {tie} - {None}
            ties[tie].add(item)
    group: dict = {}
    for start in sorted(items):
        open_ = [] if start in group else [start]
        while open_:
            item = open_.pop()
            if item not in group:
                group[item] = start
                for tie in items[item]:
                    open_ += ties.pop(tie, ())
    return group


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_groups_match_a_plain_search(spark, most):
    rng = random.Random(5)
    rows = [(i, f"chain {i // 2 + k}") for i in range(0, 120, 2) for k in (0, 1)]          # one long chain
    rows += [(i, "hub") for i in range(1_000, 1_300)] + [(1_299, "chain 500"), (7_000, "chain 500")]
    rows += [(rng.randrange(2_000, 2_200), f"pair {rng.randrange(150)}") for _ in range(220)]
    rows += [(3_000, None), (3_001, None), (3_001, "alone"), (None, "hub"), (None, None), (1_000, "hub")]
    got = tied_groups(spark.createDataFrame(rows, "item long, tie string").repartition(4), most).collect()
    assert len(got) == len({r.item for r in got})
    assert {r.item: r.group for r in got} == plain_groups(rows)


def test_a_hub_is_dealt_over_parts(spark):
    rows = spark.createDataFrame([(i, "hub" if i % 3 else f"tie {i}") for i in range(3_000)], "node long, tie string")
    table = rows.select("tie").distinct()
    dealt, copied = split_by_key(rows, table, "tie", most=100)
    sizes = [r["count"] for r in dealt.groupBy("tie", "part").count().collect()]
    assert max(sizes) < 200 and sum(sizes) == 3_000
    assert dealt.join(copied, ["tie", "part"]).count() == 3_000


def test_no_members(spark):
    assert tied_groups(spark.createDataFrame([], "item long, tie string")).collect() == []


def test_contracts_of_the_tables(spark, tables_dir):
    members = [(int(r.numero_contrato), r.id_pessoa) for r in public_entities(spark, tables_dir).where("tipo = 2").collect()]
    got = {int(r.numero_contrato): int(r.grupo) for r in guarantee_groups(spark, tables_dir).collect()}
    assert got == plain_groups(members) and got
