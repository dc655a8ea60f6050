"""The contract dataset brought up to date by day against full builds as of each day."""

from __future__ import annotations

import pytest
from helpers import read_pylist, rows
from pyspark.sql import functions as F

from forja.plans import refresh
from forja.plans.changes import SNAPSHOT_DAYS
from forja.plans.contracts import build_contract_dataset
from forja.plans.refresh import ContractDataset, parties_of_positions, snapshot_days
from forja.tables import SCHEMAS, read_table

DAYS = (20260102, 20260109, 20260116, 20260130)


@pytest.fixture(scope="module")
def few_days(spark, odd) -> dict:
    """The sources, with only a few snapshot days, so that changes meet."""
    return {table: read_table(spark, odd, table).where(F.col(day).cast("bigint").isin(*DAYS) if day else F.lit(True))
            for table, day in SNAPSHOT_DAYS.items()}


def as_of(sources: dict, day: int) -> list[tuple]:
    known = [df.where(F.col(SNAPSHOT_DAYS[t]).cast("bigint") <= day) if SNAPSHOT_DAYS[t] else df for t, df in sources.items()]
    return rows(build_contract_dataset(*known))


def test_each_day_equals_a_full_build(few_days, scratch):
    dataset = ContractDataset(few_days, scratch)
    since: dict = {}
    assert snapshot_days(few_days) == list(DAYS)
    for day in DAYS:
        dataset.apply(day)
        since = {row: since.get(row, day) for row in as_of(few_days, day)}
        assert sorted(rows(dataset.stored.current()), key=str) == sorted(((*row, first) for row, first in since.items()), key=str)
    assert len(set(since.values())) > 1

    before = sorted(rows(dataset.stored.current()), key=str)
    dataset.apply(DAYS[-1])
    assert sorted(rows(dataset.stored.current()), key=str) == before
    dataset.stored.fold()
    assert len(dataset.stored.parts) == 1 and sorted(rows(dataset.stored.current()), key=str) == before


def test_only_affected_contracts_are_written(few_days, odd, scratch, spark):
    dataset = ContractDataset(few_days, scratch)
    for day in DAYS[:2]:
        dataset.apply(day)
    day = DAYS[1]
    direct = {str(r["numero_contrato_servico"]) for t in ("contratos", "posicoes_diarias", "ipocs", "participantes")
              for r in read_pylist(odd, t) if r["anomesdia"] == day}
    people = {r["cod_ident_pess"] for r in read_pylist(odd, "identificacao_pessoas") if int(r["ano_mes_dia"] or 0) == day}
    through = {str(r["numero_contrato_servico"]) for r in read_pylist(odd, "participantes")
               if r["identificador_pessoa"] in people and r["anomesdia"] in DAYS[:2]}
    written = {r[0] for r in spark.read.parquet(f"{scratch}/rows/{day}").select("numero_contrato").collect()}
    assert written <= direct | through and written


def test_a_day_reads_its_own_files_and_no_others(few_days, scratch):
    dataset = ContractDataset(few_days, scratch)
    public = {r[0] for r in dataset.registry.select("id_pessoa").collect()}
    named = {r.numero_contrato_servico for r in few_days["participantes"].collect() if r.identificador_pessoa in public}
    for table, column in SNAPSHOT_DAYS.items():
        if column:
            found = dataset.sources[table].select("*", F.input_file_name().alias("file")).collect()
            assert found and all(f"/{column}={r[column]}/" in r.file for r in found)
            assert table == "identificacao_pessoas" or {r.numero_contrato_servico for r in found} <= named


def test_days_look_through_few_versions(few_days, scratch, monkeypatch):
    monkeypatch.setattr(refresh, "FOLD_AFTER", 2)
    folding = ContractDataset(few_days, f"{scratch}/folding")
    for day in (*DAYS, DAYS[-1]):
        folding.apply(day)
        assert len(folding.stored.parts) <= 2
    monkeypatch.setattr(refresh, "FOLD_AFTER", 99)
    whole = ContractDataset(few_days, f"{scratch}/whole")
    for day in DAYS:
        whole.apply(day)
    assert sorted(rows(folding.stored.current()), key=str) == sorted(rows(whole.stored.current()), key=str)


def test_parties_of_hand_made_positions(spark):
    # Made-up positions: before the first snapshot, between two, without a day, and of an unknown contract.
    positions = spark.createDataFrame([(1, "2026-01-01", 1.0, 0.0, 20260105), (1, "2026-01-04", 2.0, 0.0, 20260105),
                                       (1, "2026-1-9", 3.0, 0.0, 20260105), (2, "2026-01-04", 4.0, 0.0, 20260105)],
                                      SCHEMAS["posicoes_diarias"])
    parties = spark.createDataFrame([("a", 1, 1, 20260102), ("a", 1, 1, 20260102), ("b", None, 1, 20260102), ("c", 2, 1, 20260105)],
                                    SCHEMAS["participantes"])
    assert sorted(rows(parties_of_positions(positions, parties)), key=str) == [
        ("1", "2026-01-01", 1.0, None, None, None), ("1", "2026-01-04", 2.0, 20260102, "a", 1),
        ("1", "2026-01-04", 2.0, 20260102, "b", None), ("1", "2026-1-9", 3.0, None, None, None),
        ("2", "2026-01-04", 4.0, None, None, None)]
