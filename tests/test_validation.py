"""Record validation against the plain-Python rules in ``validation_rules``."""

from __future__ import annotations

import pytest

import validation_rules as R
from forja.operators import validation as V
from forja.plans import users
from helpers import read_pylist, rows

# Payloads made up for the tests: absent, null and wrongly typed values, odd numbers,
# unknown and repeated keys, malformed JSON, nested faults.
EDGE_PAYLOADS = [
    '{"nome": "Ana Maria", "email": "ana@ex.com", "idade": 30, "enderecos": [{"rua": "A", "numero": 1}]}',
    '  {"nome": "J", "email": "j@x", "idade": 17}\n', '{"nome": "", "email": "a@b.c", "idade": 18, "enderecos": []}',
    '{"nome": null, "email": null, "idade": null, "enderecos": null}',
    '{"nome": 12, "email": ["a@b.c"], "idade": "30", "enderecos": {"rua": "x"}}',
    '{"idade": 30.0}', '{"idade": 30.5}', '{"idade": true}', '{"idade": 1000000000000}',
    '{"idade": 100000000000000000000}', '{"idade": 1e2}', '{"idade": -0}', '{"idade": 0}', '{"idade": "007"}',
    '{"idade": "-5"}', '{"idade": " 30"}', '{"nome": "a", "nome": "b"}', '{"nome": "x"', '[1, 2]', '"texto"', '',
    '{"enderecos": [null, 3, {"rua": 5, "numero": -2, "cep": "1"}, {"numero": "7"}, {"rua": "b", "numero": 2.0}]}',
    '{"enderecos": [{"rua": "a", "numero": 1, "Rua": 2}], "Nome": "x", "telefone": 1}',
    '{"nome": "Ana  ", "email": " a@b.c", "idade": 20}', '{"nome": "jOÃO da silva2x", "email": "a@-b.c"}',
    '{"nome": "João 3º", "email": "a@b-.c"}', '{"nome": "Ana\\u00a0Bia", "email": "a b@c.d"}',
    '{"email": "user.name-x_1@sub.domínio.com.br\\n"}', '{"email": "a@b.c\\n\\n"}', '{"email": "ab@c"}',
    '{"email": "x@y..z"}', '{"email": "a²@b½.c"}', '{"email": "@b.c"}', '{"email": "a@@b.c"}', '{"email": "A@B.CO"}',
    '{"nome": "ÉDER o\'neil"}', '{"nome": "  "}', '{"nome": " a b "}', '{"idade": -1, "email": "semarroba"}',
]

COLUMNS = {
    V.missing_fields: ["parsed", "missing"],
    V.type_errors: ["parsed", "bad_types"],
    V.age_bounds: ["idade", "ge_0", "ge_18", "gt_0"],
    V.name_lengths: ["len", "len_ge_1", "len_ge_2"],
    V.email_pattern: ["matches"],
    V.email_syntax: ["is_email"],
    V.nested_address_errors: ["errors"],
    V.custom_checks: ["errors"],
    V.unknown_fields: ["parsed", "unknown"],
    V.person_name_checks: ["has_space", "alnum", "nome_title"],
    V.typed_rules: ["valid", "errors"],
    V.signup_rules: ["valid", "errors"],
    V.required_rules: ["valid", "errors"],
    V.first_error: ["valid", "error"],
}


def _strip_messages(errors, keep):
    """Compare (path, rule) always, and the message only where the rule fixes it."""
    out = []
    for e in errors:
        e = tuple(v for _, v in e)
        out.append(e if len(e) == 2 or (e[0], e[1]) in keep else e[:2])
    return sorted(out)


def expected(fn, payload):
    rec = R.parse(payload)
    if fn is V.missing_fields:
        return (rec is not None, None if rec is None else R.missing(rec))
    if fn is V.type_errors:
        return (rec is not None, None if rec is None else R.bad_types(rec))
    if fn is V.unknown_fields:
        return (rec is not None, None if rec is None else R.unknown(rec))
    if rec is None:
        return {V.age_bounds: (None,) * 4, V.name_lengths: (None,) * 3, V.email_pattern: (None,),
                V.email_syntax: (None,), V.nested_address_errors: (None,), V.custom_checks: (None,),
                V.person_name_checks: (None,) * 3, V.typed_rules: (False, [("", "parse")]),
                V.signup_rules: (False, [("", "parse")]), V.required_rules: (False, [("", "parse")]),
                V.first_error: (False, ("", "parse"))}[fn]
    if fn is V.age_bounds:
        a = rec.get("idade", R.ABSENT)
        if R.kind(a) != "integer":
            return (None,) * 4
        return (a, a >= 0, a >= 18, a > 0)
    if fn is V.name_lengths:
        n = rec.get("nome", R.ABSENT)
        return (None,) * 3 if R.kind(n) != "string" else (len(n), len(n) >= 1, len(n) >= 2)
    if fn in (V.email_pattern, V.email_syntax):
        e = rec.get("email", R.ABSENT)
        check = R.matches_pattern if fn is V.email_pattern else R.is_email
        return (check(e) if R.kind(e) == "string" else None,)
    if fn is V.nested_address_errors:
        return (R.nested(rec),)
    if fn is V.custom_checks:
        return (R.custom(rec),)
    if fn is V.person_name_checks:
        return R.person_name(rec)
    if fn is V.typed_rules:
        errs = R.typed(rec)
        return (not errs, errs)
    if fn is V.signup_rules:
        errs = R.signup(rec)
        return (not errs, errs)
    if fn is V.required_rules:
        errs = R.required(rec)
        return (not errs, errs)
    err = R.first(rec)
    return (err is None, err)


def _normalise(fn, got):
    if fn in (V.custom_checks,):
        keep = {("email", "custom"), ("idade", "custom")}
        return (None if got[0] is None else _strip_messages(got[0], keep),)
    if fn in (V.signup_rules, V.required_rules):
        keep = {("nome", "required"), ("nome", "min_length"), ("idade", "minimum"), ("email", "email")} \
            if fn is V.signup_rules else {(p, r) for p in ("email", "idade") for r in ("required", "type", "email", "minimum")}
        errors = _strip_messages(got[1], keep)
        if got[1] and got[1][0][0][1] == "":
            errors = [e[:2] for e in errors]
        return (got[0], errors)
    if fn in (V.nested_address_errors, V.typed_rules, V.first_error):
        value = got[-1]
        if value is None:
            return got
        value = tuple(v for _, v in value) if fn is V.first_error else sorted(tuple(v for _, v in e) for e in value)
        return (*got[:-1], value)
    if fn in (V.missing_fields, V.type_errors, V.unknown_fields):
        return (got[0], None if got[1] is None else list(got[1]))
    return got


def _compare(spark, fn, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, payload string")
    got = {r[0]: _normalise(fn, tuple(r[1:])) for r in rows(fn(df).select("id", *COLUMNS[fn]))}
    bad = []
    for i, p in enumerate(payloads):
        want = expected(fn, p)
        want = tuple(sorted(w) if isinstance(w, list) else w for w in want)
        if got[i] != want:
            bad.append((p[:160], got[i], want))
    assert not bad, "\n".join(map(str, bad[:8]))


@pytest.mark.parametrize("fn", list(COLUMNS), ids=lambda f: f.__name__)
def test_edge_payloads(spark, fn):
    _compare(spark, fn, EDGE_PAYLOADS)


@pytest.mark.parametrize("fn", list(COLUMNS), ids=lambda f: f.__name__)
def test_table_payloads(spark, tables_dir, fn):
    payloads = sorted({r["payload"] for r in read_pylist(tables_dir, "registros_usuarios")})
    _compare(spark, fn, payloads)


def test_load_valid_users(spark, tables_dir, scratch):
    valid = rows(users.load_valid_users(spark, tables_dir, target=scratch))
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    earliest = {}
    for r in read_pylist(tables_dir, "registros_usuarios"):
        if r["record_id"] not in earliest or r["recebido_em"] < earliest[r["record_id"]]["recebido_em"]:
            earliest[r["record_id"]] = r
    want_valid, want_bad = [], set()
    for rid, r in earliest.items():
        rec = R.parse(r["payload"])
        if rec is not None and not R.required(rec):
            nome, email, idade = R.required_value(rec)
            want_valid.append((rid, r["recebido_em"], r["origem"], nome, email, idade))
        else:
            want_bad.add(rid)
    assert sorted(valid) == sorted(want_valid)
    assert {r[0] for r in quarantine.select("record_id").collect()} == want_bad


def test_validation_is_projection_only(spark, sf001):
    plan = users.validate_users_typed_rules(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1
