"""Nested rules over typed tables and JSON, and the report of how often they are broken."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import validation_rules as R
from helpers import read_pylist, rows
from forja.plans.quality import validation_report


def registry_errors(row: dict) -> list[tuple[str, str]]:
    """Paths and rules that a registry row breaks."""
    found = []

    def given(value, path) -> bool:
        if value is None:
            found.append((path, "required"))
        return value is not None

    given(row["setor_empresa"], "setor_empresa")
    if given(row["enderecos"], "enderecos"):
        for i, address in enumerate(row["enderecos"]):
            at = f"enderecos[{i}]"
            if given(address, at):
                given(address["cidade"], f"{at}.cidade")
                if given(address["estado"], f"{at}.estado") and not re.fullmatch("[A-Z]{2}", address["estado"]):
                    found.append((f"{at}.estado", "pattern"))
                if given(address["proposito"], f"{at}.proposito"):
                    for k, code in enumerate(address["proposito"]):
                        given(code, f"{at}.proposito[{k}]")
    return found


def test_report_counts_what_plain_rules_find(spark, tables_dir, scratch):
    records, violations = defaultdict(Counter), defaultdict(Counter)

    def add(name: str, errors: list) -> None:
        fields = [(re.sub(r"\[\d+\]", "[]", path), rule) for path, rule, *_ in errors]
        violations[name].update(fields)
        records[name].update(set(fields))

    for _, payload in {((r["record_id"], r["recebido_em"]), r["payload"]) for r in read_pylist(tables_dir, "registros_usuarios")}:
        record = R.parse(payload)
        first = None if record is None else R.first(record)
        for name, rules in (("tipado", R.typed), ("cadastro", R.signup), ("obrigatorio", R.required)):
            add(name, [("", "parse")] if record is None else rules(record))
        add("documento", [("", "parse")] if record is None else [first] if first else [])
    registry = read_pylist(tables_dir, "dados_cadastrais")
    broken = [(row["identificacao_pessoa"], registry_errors(row)) for row in registry]
    for _, errors in broken:
        add("pessoas", errors)

    got = rows(validation_report(spark, tables_dir, target=scratch))
    assert sorted(got) == sorted((name, *key, records[name][key], n) for name, found in violations.items() for key, n in found.items())
    written = spark.read.parquet(scratch).select("identificacao_pessoa", "errors").collect()
    assert sorted((r[0], sorted((e.path, e.rule) for e in r[1])) for r in written) == sorted((i, sorted(e)) for i, e in broken if e)
