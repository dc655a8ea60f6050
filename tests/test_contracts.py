"""The contract dataset against a plain-Python version of its rules."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forja.operators import conform, snapshots
from forja.plans import contracts
from forja.sources.entities import ParquetEntitySource
from forja.tables import read_table
from helpers import diff, read_pylist, rows, same_multiset

SECTORS = {1000, 2000, 2001}


def py_amount(x):
    """A double as text: shortest round-trip digits, plain in [0.001, 1e7), else
    mantissa 'E' exponent."""
    if x is None:
        return None
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e10 = len("".join(map(str, digits))) - 1 + exp
    return f"{'-' if sign else ''}{ds[0]}.{ds[1:] or '0'}E{e10}"


def nl(v, default):
    return (v is not None, v if v is not None else default)


def py_current_contracts(tables_dir):
    best = {}
    for r in read_pylist(tables_dir, "contratos"):
        key = (r["anomesdia"], nl(r["valor_contratacao"], 0.0), nl(r["data_contratacao"], ""))
        n = r["numero_contrato_servico"]
        if n not in best or key > best[n][0]:
            best[n] = (key, r)
    return {n: v[1] for n, v in best.items()}


def py_current_positions(tables_dir):
    best = {}
    for r in read_pylist(tables_dir, "posicoes_diarias"):
        key = (r["anomesdia"], nl(r["valor_saldo_devedor"], 0.0), nl(r["valor_atraso"], 0.0))
        k = (r["numero_contrato_servico"], r["data_posicao"])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    by_contract = defaultdict(list)
    for (n, _), (_, r) in best.items():
        by_contract[n].append(r)
    return by_contract


def py_codes(tables_dir):
    best = {}
    for r in read_pylist(tables_dir, "ipocs"):
        if r["codigo_ipoc"] is None:
            continue
        key = (-r["anomesdia"], r["codigo_ipoc"])
        n = r["numero_contrato_servico"]
        if n not in best or key < best[n]:
            best[n] = key
    return {n: k[1] for n, k in best.items()}


def py_public_rows(tables_dir):
    parts = read_pylist(tables_dir, "participantes")
    latest = defaultdict(int)
    for r in parts:
        latest[r["numero_contrato_servico"]] = max(latest[r["numero_contrato_servico"]], r["anomesdia"])
    current = {(r["numero_contrato_servico"], r["identificador_pessoa"], r["tipo_participante"])
               for r in parts if r["anomesdia"] == latest[r["numero_contrato_servico"]]}
    ids = defaultdict(list)
    for r in read_pylist(tables_dir, "identificacao_pessoas"):
        ids[r["cod_ident_pess"]].append((int(r["ano_mes_dia"]), r["num_doc"]))
    tax = {}
    for p, vals in ids.items():
        top = max(d for d, _ in vals)
        docs = [n for d, n in vals if d == top and n is not None]
        tax[p] = min(docs) if docs else None
    reg = defaultdict(set)
    raw_reg = {}
    for r in read_pylist(tables_dir, "dados_cadastrais"):
        frozen = repr((r["setor_empresa"], r["enderecos"]))
        reg[r["identificacao_pessoa"]].add(frozen)
        raw_reg[(r["identificacao_pessoa"], frozen)] = r
    out = []
    for n, p, role in current:
        if p not in tax or len(reg.get(p, ())) != 1:
            continue
        r = raw_reg[(p, next(iter(reg[p])))]
        if r["setor_empresa"] not in SECTORS:
            continue
        city = state = None
        for purpose in (1, 2):
            hits = [a for a in (r["enderecos"] or []) if a is not None and a["proposito"] is not None
                    and purpose in a["proposito"]]
            if hits:
                city, state = hits[0]["cidade"], hits[0]["estado"]
                break
        out.append((n, p, role, tax[p], str(r["setor_empresa"]), city, state))
    return out


def _contract_cols(n, r):
    return (str(n), py_amount(r["valor_contratacao"]), r["data_contratacao"])


def test_amount_text_matches_rule(spark, tables_dir):
    values = [r["valor_contratacao"] for r in read_pylist(tables_dir, "contratos")]
    values += [100.0, 12345.67, 12345678.9, 1e7, 9999999.99, 0.001, 0.0009, 1e-5, 123456789012.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(conform.amount_text(F.col("v"))).collect()]
    assert got == [py_amount(v) for v in values]


def test_conformed_entities(spark, tables_dir):
    source = ParquetEntitySource(spark, tables_dir)
    got = rows(source.extract("contratos"))
    want = [(str(r["numero_contrato_servico"]), py_amount(r["valor_contratacao"]), r["data_contratacao"])
            for r in read_pylist(tables_dir, "contratos")]
    assert same_multiset(got, want)
    got = rows(source.extract("participantes"))
    want = [(r["identificador_pessoa"], r["tipo_participante"], str(r["numero_contrato_servico"]))
            for r in read_pylist(tables_dir, "participantes")]
    assert same_multiset(got, want)
    got = rows(source.extract("identificacao_pessoas"))
    want = [(r["cod_ident_pess"], r["num_doc"]) for r in read_pylist(tables_dir, "identificacao_pessoas")]
    assert same_multiset(got, want)
    registry = source.extract("dados_cadastrais")
    assert registry.schema.simpleString() == (
        "struct<id_pessoa:string,setor_empresa:string,"
        "enderecos:array<struct<cidade:string,estado:string,proposito:array<bigint>>>>")
    assert registry.count() == len(read_pylist(tables_dir, "dados_cadastrais"))


def test_role_outside_int_range_fails(spark):
    raw = spark.createDataFrame(
        [("p", 2 ** 31, 1, 20260101)],
        "identificador_pessoa string, tipo_participante bigint, numero_contrato_servico bigint, anomesdia bigint")
    with pytest.raises(PySparkException):
        conform.conform_participants(raw).collect()


def test_current_contracts_and_upsert(spark, tables_dir, scratch):
    got = rows(contracts.upsert_contract_snapshots(spark, tables_dir, target=f"{scratch}/current"))
    want = [(n, r["data_contratacao"], r["valor_contratacao"], r["anomesdia"])
            for n, r in py_current_contracts(tables_dir).items()]
    assert same_multiset(got, want), diff(got, want)


def test_merging_days_in_any_order_is_the_same(spark, odd):
    raw = read_table(spark, odd, "contratos")
    days = [r[0] for r in raw.select("anomesdia").distinct().collect()]
    random.Random(5).shuffle(days)
    current = None
    for day in days + days[:3]:
        current = snapshots.merge_contract_snapshot(current, raw.where(F.col("anomesdia") == day))
        current = current.checkpoint()
    assert same_multiset(rows(current), rows(snapshots.current_contracts(raw)))


def test_public_entities(spark, tables_dir):
    got = rows(contracts.public_entities(spark, tables_dir))
    want = [(str(n), p, role, cnpj, setor) for n, p, role, cnpj, setor, _, _ in py_public_rows(tables_dir)]
    assert same_multiset(got, want), diff(got, want)


def test_parties_by_role(spark, tables_dir):
    got = rows(contracts.parties_by_role(spark, tables_dir))
    label = {1: "tomador", 2: "garantidor"}
    want = [(str(n), p, label[role], cnpj, setor) for n, p, role, cnpj, setor, _, _ in py_public_rows(tables_dir)
            if role in label]
    assert same_multiset(got, want), diff(got, want)


def test_prioritized_entities(spark, tables_dir):
    got = rows(contracts.prioritized_entities(spark, tables_dir))
    want = [(str(n), p, role, city, uf) for n, p, role, _, _, city, uf in py_public_rows(tables_dir)]
    assert same_multiset(got, want), diff(got, want)


def test_contract_positions(spark, tables_dir):
    got = rows(contracts.contract_positions(spark, tables_dir))
    positions = py_current_positions(tables_dir)
    want = []
    for n, r in py_current_contracts(tables_dir).items():
        ps = positions.get(n) or [None]
        for p in ps:
            extra = (None, None, None) if p is None else (p["data_posicao"], p["valor_saldo_devedor"], p["valor_atraso"])
            want.append(_contract_cols(n, r) + extra)
    assert same_multiset(got, want), diff(got, want)


def test_add_contract_codes(spark, tables_dir):
    got = rows(contracts.add_contract_codes(spark, tables_dir))
    codes = py_codes(tables_dir)
    want = [_contract_cols(n, r) + (codes.get(n),) for n, r in py_current_contracts(tables_dir).items()]
    assert same_multiset(got, want), diff(got, want)


def test_contracts_with_public_entity(spark, tables_dir):
    got = rows(contracts.contracts_with_public_entity(spark, tables_dir))
    with_entity = {n for n, *_ in py_public_rows(tables_dir)}
    want = [_contract_cols(n, r) for n, r in py_current_contracts(tables_dir).items() if n in with_entity]
    assert same_multiset(got, want), diff(got, want)


def test_contract_dataset(spark, tables_dir, scratch):
    got = rows(contracts.contract_dataset(spark, tables_dir, target=f"{scratch}/dataset"))
    public = py_public_rows(tables_dir)
    parties = defaultdict(lambda: {1: [], 2: []})
    for n, p, role, cnpj, _, city, uf in public:
        if role in (1, 2):
            parties[n][role].append((("id_pessoa", p), ("cnpj", cnpj), ("municipio", city), ("uf", uf)))
    with_entity = {n for n, *_ in public}
    positions, codes = py_current_positions(tables_dir), py_codes(tables_dir)
    want = []
    for n, r in py_current_contracts(tables_dir).items():
        if n not in with_entity:
            continue
        lists = tuple(tuple(sorted(parties[n][k], key=lambda e: (e[0][1], e[1][1] or "", e[2][1] or "", e[3][1] or "")))
                      for k in (1, 2))
        for p in positions.get(n) or [None]:
            extra = (None, None, None) if p is None else (p["data_posicao"], p["valor_saldo_devedor"], p["valor_atraso"])
            want.append(_contract_cols(n, r) + extra + (codes.get(n),) + lists)
    assert same_multiset(got, want), diff(got, want)


def test_hot_guarantor_and_ambiguous_registry(spark):
    # Made-up entity rows: one guarantor on every contract, a person with two
    # differing registry rows, ties in the address purposes.
    n = 400
    parts = [(f"hot", 2, 10 ** 9 + i, 20260105) for i in range(n)]
    parts += [(f"b{i}", 1, 10 ** 9 + i, 20260105) for i in range(n)]
    parts += [("amb", 1, 10 ** 9, 20260105), ("old", 1, 10 ** 9, 20260101)]
    participantes = spark.createDataFrame(parts, "identificador_pessoa string, tipo_participante bigint, "
                                                 "numero_contrato_servico bigint, anomesdia bigint")
    people = ["hot", "amb", "old"] + [f"b{i}" for i in range(n)]
    ids = spark.createDataFrame([(p, f"{i:014d}", "20260101") for i, p in enumerate(people)] +
                                [("hot", None, "20260102"), ("hot", "00000000000009", "20260102")],
                                "cod_ident_pess string, num_doc string, ano_mes_dia string")
    addr = "array<struct<cidade:string,estado:string,proposito:array<bigint>>>"
    reg_rows = [("hot", 1000, [("A", "SP", [5, 2]), None, ("B", "rj", [2, 1]), ("C", "MG", [1])]),
                ("amb", 2000, [("X", "BA", [1])]), ("amb", 2001, [("X", "BA", [1])]),
                ("old", 2000, [])] + [(f"b{i}", 2001, None) for i in range(n)]
    registry = spark.createDataFrame(reg_rows, f"identificacao_pessoa string, setor_empresa bigint, enderecos {addr}")
    result = contracts.public_entity_rows(participantes, ids, registry)
    got = {(r["id_pessoa"]) for r in result.collect()}
    assert "amb" not in got and "old" not in got and "hot" in got
    hot = result.where("id_pessoa = 'hot'").select("cnpj", "municipio", "uf").distinct().collect()
    assert [tuple(r) for r in hot] == [("00000000000009", "B", "rj")]
    assert result.count() == 2 * n
    assert [r[0] for r in snapshots.ambiguous_registry_persons(registry).collect()] == ["amb"]


def test_hot_person_join_is_split(spark):
    # Made-up participants where one person holds 90% of the rows.
    n = 20000
    parts = [("hot" if i % 10 else f"p{i}", 2, 10 ** 9 + i, 20260105) for i in range(n)]
    participantes = spark.createDataFrame(parts, "identificador_pessoa string, tipo_participante bigint, "
                                                 "numero_contrato_servico bigint, anomesdia bigint")
    people = ["hot"] + [f"p{i}" for i in range(0, n, 10)]
    ids = spark.createDataFrame([(p, "1", "20260101") for p in people],
                                "cod_ident_pess string, num_doc string, ano_mes_dia string")
    registry = spark.createDataFrame([(p, 1000, None) for p in people],
                                     "identificacao_pessoa string, setor_empresa bigint, "
                                     "enderecos array<struct<cidade:string,estado:string,proposito:array<bigint>>>")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        result = contracts.public_entity_rows(participantes, ids, registry)
        assert result.count() == n
        collected = result.collect()
        assert len(collected) == n
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_contract_snapshot_history(spark, tables_dir):
    got = rows(contracts.contract_snapshot_history(spark, tables_dir))
    best = {}
    for r in read_pylist(tables_dir, "contratos"):
        k = (r["numero_contrato_servico"], r["anomesdia"])
        key = (nl(r["valor_contratacao"], 0.0), nl(r["data_contratacao"], ""))
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    by_contract = defaultdict(list)
    for (n, day), (_, r) in best.items():
        by_contract[n].append((day, r["valor_contratacao"], r["data_contratacao"]))
    want = []
    for n, days in by_contract.items():
        days.sort()
        for (_, v0, d0), (day, v1, d1) in zip(days, days[1:]):
            if v0 != v1 or d0 != d1:
                want.append((str(n), day, py_amount(v0), py_amount(v1), d0, d1))
    assert same_multiset(got, want), diff(got, want)
    assert want


def test_late_positions(spark, tables_dir):
    from datetime import date, datetime
    got = rows(contracts.late_positions(spark, tables_dir))
    per_day = defaultdict(list)
    for r in {tuple(sorted(r.items())) for r in read_pylist(tables_dir, "posicoes_diarias")}:
        r = dict(r)
        arrival = datetime.strptime(str(r["anomesdia"]), "%Y%m%d").date()
        day = date.fromisoformat(r["data_posicao"])
        if arrival > day:
            per_day[r["anomesdia"]].append((r["numero_contrato_servico"], (arrival - day).days))
    want = [(d, len(v), len({c for c, _ in v}), max(x for _, x in v)) for d, v in sorted(per_day.items())]
    assert got == want and want
