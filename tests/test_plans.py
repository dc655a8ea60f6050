"""Plan shape: how many shuffles each job needs, and that no Python runs in them.

Broadcast joins are disabled here so that the counts do not depend on table sizes.
"""

from __future__ import annotations

import pytest

from forja.plans import contracts, users
from forja.tables import read_table

SHUFFLES = {
    # contracts and positions, each shuffled once by contract number
    "contract_positions": (contracts.contract_positions, 2),
    # contracts and codes by contract number
    "add_contract_codes": (contracts.add_contract_codes, 2),
    # participants by contract (latest snapshot), then by person; people by person
    "public_entities": (contracts.public_entities, 3),
    # the above, then party lists, contracts, codes and positions by contract number
    "contract_dataset": (contracts.contract_dataset_frame, 7),
    # one de-duplication of arrivals; the rules are a projection
    "validate_users_typed_rules": (users.validate_users_typed_rules, 1),
    "validate_users_first_error": (users.validate_users_first_error, 1),
}


def _shuffles(plan: str) -> int:
    return sum(plan.count(f"Exchange {kind}") for kind in ("hashpartitioning", "rangepartitioning", "SinglePartition"))


@pytest.mark.parametrize("name", sorted(SHUFFLES))
def test_shuffle_count(spark, sf001, name):
    job, expected = SHUFFLES[name]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert _shuffles(plan) == expected, plan
    assert "Python" not in plan


def test_snapshot_reduction_is_partially_aggregated(spark, sf001):
    from forja.operators import snapshots
    plan = snapshots.current_contracts(read_table(spark, sf001, "contratos"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Aggregate") >= 2 and _shuffles(plan) == 1
