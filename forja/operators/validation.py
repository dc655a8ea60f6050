"""Table-level validation of JSON user records.

One row per record goes in; columns describing its violations come out. Rules are
Column expressions over the parsed payload (see ``forja.functions.json_values``), so
validation is a pair of projections: no shuffle and no Python. The rule sets are trees for
the general validator of ``forja.operators.rule_trees``.

Error paths read ``nome``, ``enderecos[1].numero`` (indexes from 0); a payload that is
not one JSON object reports the single error ``('', 'parse')``.

Rule sets:

* typed rules: nothing required; strict types; e-mail pattern; age >= 0; nested
  address rules; undeclared keys rejected; all errors.
* sign-up rules: name (>= 2 code points) and e-mail (syntax) required; age optional,
  coerced, >= 18; undeclared keys rejected; custom messages; all errors.
* required rules: name, e-mail, age required; age coerced and > 0; at most one error
  per field; messages translated per field.
* document schema: all four keys and both address keys required; types only; the
  first violation only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forja.functions import json_values as J
from forja.functions.text import NOT_WS
from forja.operators.rule_trees import Check, Node, at_least, json_facts, json_violations, not_null, of_kind

FIELDS = ("nome", "email", "idade", "enderecos")
ADDRESS_FIELDS = ("rua", "numero")
PATH_RULE_MESSAGE = "struct<path:string,rule:string,message:string>"

# Word characters of the typed rule set's e-mail pattern: Unicode letters, Unicode
# numbers of any kind and underscore.
WORD = "\\p{L}\\p{N}_"
# Whole string: word characters, dots or hyphens; '@'; the same; a dot; word
# characters; optionally one final line feed.
EMAIL_PATTERN = f"\\A[{WORD}.\\-]+@[{WORD}.\\-]+\\.[{WORD}]+\\n?\\z"
# E-mail syntax: LOCAL@DOMAIN. LOCAL has no white space and no '@'; DOMAIN is two or
# more dot-separated labels of letters, digits or hyphens, never starting or ending
# with a hyphen. Each part is checked on its own by one character class, so that text of
# any length gets a verdict.
EMAIL_LOCAL = f"\\A{NOT_WS}++\\z"
EMAIL_LABEL = "\\A[\\p{L}\\p{Nd}\\-]++\\z"

# Messages of the two caller-given checks.
CUSTOM_EMAIL_MESSAGE = "Por favor, forneça um email válido contendo '@'."
CUSTOM_AGE_MESSAGE = "A idade deve ser maior que zero."


# --- shared columns ---------------------------------------------------------------

def prepare(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed payload and each declared field's variant and JSON type.

    Parsing happens once per row; the later projections only read these columns.
    """
    parsed = records.withColumn("_v", J.parse_object(F.col(payload)))
    fields = {f"_f_{k}": J.field(F.col("_v"), k) for k in FIELDS}
    fields["_parsed"] = F.col("_v").isNotNull()
    fields["_keys"] = J.payload_keys(F.col(payload), F.col("_v"))
    with_fields = parsed.withColumns(fields)
    kinds = {f"_k_{k}": J.kind(F.col(f"_f_{k}")) for k in FIELDS}
    kinds["_addrs"] = J.elements(F.col("_f_enderecos"))
    with_kinds = with_fields.withColumns(kinds)
    return with_kinds.withColumn("_afacts", F.transform(F.col("_addrs"), _address_facts))


def _address_facts(x: Column, i: Column) -> Column:
    """What the rules need to know about one address element, computed once: its
    index, its JSON type, the JSON types of rua and numero, and numero as a double.

    Expressions inside ``transform`` are evaluated without common-subexpression
    elimination, so the rules read these fields instead of re-deriving types.
    """
    numero = J.field(x, "numero")
    return F.struct(i.alias("i"), J.kind(x).alias("k"), J.kind(J.field(x, "rua")).alias("rk"),
                    J.kind(numero).alias("nk"), F.try_variant_get(numero, "$", "double").alias("nd"))


def _f(name: str) -> Column:
    return F.col(f"_f_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _err(path: str, rule: str, message: str) -> Column:
    return F.struct(F.lit(path).alias("path"), F.lit(rule).alias("rule"), F.lit(message).alias("message"))


def _errors(items: list[Column], element_type: str) -> Column:
    """Non-NULL items as an array (never NULL)."""
    if not items:
        return F.array().cast(f"array<{element_type}>")
    return F.array_compact(F.array(*items)).cast(f"array<{element_type}>")


def _flat(nested: Column, element_type: str) -> Column:
    return F.coalesce(F.flatten(nested), F.array().cast(f"array<{element_type}>"))


def _addr_path(i: Column, suffix: str = "") -> Column:
    return F.concat(F.lit("enderecos["), i.cast("string"), F.lit("]" + suffix))


def _cleanup(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def _unknown_paths() -> tuple[Column, Column]:
    """(top-level undeclared keys, undeclared keys of address objects as paths)."""
    top = F.coalesce(F.array_except(F.col("_keys"), F.array(*[F.lit(k) for k in FIELDS])),
                     F.array().cast("array<string>"))

    def per_address(x, i):
        extra = F.array_except(J.object_keys(x), F.array(*[F.lit(k) for k in ADDRESS_FIELDS]))
        return F.when(J.kind(x) == J.OBJECT,
                      F.transform(extra, lambda key: F.concat(_addr_path(i, "."), key))) \
            .otherwise(F.array().cast("array<string>"))

    return top, _flat(F.transform(F.col("_addrs"), per_address), "string")


# --- single-rule reports ----------------------------------------------------------

def missing_fields(records: DataFrame) -> DataFrame:
    """``parsed`` and ``missing``: sorted paths of absent required keys (top level, and
    rua/numero in every address object). JSON null counts as present."""
    df = prepare(records)
    top = [F.when(_k(k) == J.ABSENT, F.lit(k)) for k in FIELDS]

    def per_address(a):
        checks = [F.when(a["rk"] == J.ABSENT, _addr_path(a["i"], ".rua")),
                  F.when(a["nk"] == J.ABSENT, _addr_path(a["i"], ".numero"))]
        return F.when(a["k"] == J.OBJECT, _errors(checks, "string")) \
            .otherwise(F.array().cast("array<string>"))

    nested = _flat(F.transform(F.col("_afacts"), per_address), "string")
    missing = F.when(F.col("_parsed"), F.array_sort(F.concat(_errors(top, "string"), nested)))
    return _cleanup(df.withColumns({"parsed": F.col("_parsed"), "missing": missing}))


def _strict_type_paths() -> Column:
    """Paths whose value has the wrong JSON type under the strict declaration."""
    top = [
        F.when(~_k("nome").isin(J.ABSENT, J.STRING), F.lit("nome")),
        F.when(~_k("email").isin(J.ABSENT, J.STRING), F.lit("email")),
        F.when(~_k("idade").isin(J.ABSENT, J.INTEGER), F.lit("idade")),
        F.when(~_k("enderecos").isin(J.ABSENT, J.ARRAY), F.lit("enderecos")),
    ]

    def per_address(a):
        inner = _errors([F.when(~a["rk"].isin(J.ABSENT, J.STRING), _addr_path(a["i"], ".rua")),
                         F.when(~a["nk"].isin(J.ABSENT, J.INTEGER), _addr_path(a["i"], ".numero"))], "string")
        return F.when(a["k"] == J.OBJECT, inner).otherwise(F.array(_addr_path(a["i"])))

    nested = _flat(F.transform(F.col("_afacts"), per_address), "string")
    return F.concat(_errors(top, "string"), nested)


def type_errors(records: DataFrame) -> DataFrame:
    """``parsed`` and ``bad_types``: sorted paths whose JSON type differs from the
    declaration (strings, a strict integer, a list of address objects)."""
    df = prepare(records)
    bad = F.when(F.col("_parsed"), F.array_sort(_strict_type_paths()))
    return _cleanup(df.withColumns({"parsed": F.col("_parsed"), "bad_types": bad}))


def age_bounds(records: DataFrame) -> DataFrame:
    """``idade`` (when a strict integer) and the three lower-bound checks."""
    df = prepare(records)
    age = F.when(_k("idade") == J.INTEGER, F.variant_get(_f("idade"), "$", "bigint"))
    return _cleanup(df.withColumns({"idade": age, "ge_0": age >= 0, "ge_18": age >= 18,
                                    "gt_0": age > 0}))


def name_lengths(records: DataFrame) -> DataFrame:
    """``len`` of a string name in code points, untrimmed, and ``len >= 1``, ``len >= 2``."""
    df = prepare(records)
    length = F.length(J.as_string(_f("nome")))
    return _cleanup(df.withColumns({"len": length.cast("int"), "len_ge_1": length >= 1,
                                    "len_ge_2": length >= 2}))


def email_matches_pattern(email: Column) -> Column:
    return email.rlike(EMAIL_PATTERN)


def email_has_syntax(email: Column) -> Column:
    sides = F.split(email, "@", -1)
    labels = F.split(F.get(sides, F.lit(1)), "\\.", -1)

    def is_label(label: Column) -> Column:
        return label.rlike(EMAIL_LABEL) & ~label.startswith("-") & ~label.endswith("-")

    return (F.size(sides) == 2) & F.get(sides, F.lit(0)).rlike(EMAIL_LOCAL) & (F.size(labels) >= 2) \
        & F.forall(labels, is_label)


def email_pattern(records: DataFrame) -> DataFrame:
    """``matches``: a string e-mail against the typed rule set's anchored pattern."""
    df = prepare(records)
    return _cleanup(df.withColumn("matches", email_matches_pattern(J.as_string(_f("email")))))


def email_syntax(records: DataFrame) -> DataFrame:
    """``is_email``: a string e-mail has LOCAL@DOMAIN syntax."""
    df = prepare(records)
    return _cleanup(df.withColumn("is_email", email_has_syntax(J.as_string(_f("email")))))


def nested_address_errors(records: DataFrame) -> DataFrame:
    """``errors``: (path, rule) of every failing address field, sorted by path and rule."""
    facts = records.withColumn("_facts", json_facts(F.col("payload"), ADDRESS_RULES))
    errors = F.array_sort(json_violations(F.col("_facts"), ADDRESS_RULES, ("path", "rule")))
    return _cleanup(facts.withColumn("errors", F.when(F.col("_facts").isNotNull(), errors)))


def custom_checks(records: DataFrame) -> DataFrame:
    """``errors`` of two caller-given checks: e-mail contains '@'; the raw age is a
    JSON number above zero (checked before any conversion)."""
    df = prepare(records)
    email = J.as_string(_f("email"))
    age = J.as_double(_f("idade"))
    checks = [
        F.when(~email.contains("@"), _err("email", "custom", CUSTOM_EMAIL_MESSAGE)),
        F.when(age.isNull(), _err("idade", "type", "A idade deve ser um número."))
        .when(age <= 0, _err("idade", "custom", CUSTOM_AGE_MESSAGE)),
    ]
    errors = F.when(F.col("_parsed"), F.array_sort(_errors(checks, PATH_RULE_MESSAGE)))
    return _cleanup(df.withColumn("errors", errors))


def unknown_fields(records: DataFrame) -> DataFrame:
    """``parsed`` and ``unknown``: sorted paths of undeclared keys (exact names)."""
    df = prepare(records)
    top, nested = _unknown_paths()
    unknown = F.when(F.col("_parsed"), F.array_sort(F.concat(top, nested)))
    return _cleanup(df.withColumns({"parsed": F.col("_parsed"), "unknown": unknown}))


def title_case_letter_runs(text: Column) -> Column:
    """Each run of letters starts upper case and continues lower case; other
    characters are kept."""
    runs = F.regexp_extract_all(text, F.lit("\\p{L}+|\\P{L}+"), 0)
    cased = F.transform(runs, lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))))
    return F.array_join(cased, "")


def person_name_checks(records: DataFrame) -> DataFrame:
    """``has_space``, ``alnum`` (letters and digits apart from spaces, non-empty) and
    ``nome_title`` (given only when both hold)."""
    df = prepare(records)
    name = J.as_string(_f("nome"))
    has_space = name.contains(" ")
    alnum = F.regexp_replace(name, " ", "").rlike("\\A[\\p{L}\\p{Nd}]+\\z")
    title = F.when(has_space & alnum, title_case_letter_runs(name))
    return _cleanup(df.withColumns({"has_space": has_space, "alnum": alnum, "nome_title": title}))


# --- rule sets --------------------------------------------------------------------

_ADDRESS = {"rua": Node([of_kind(J.STRING)]), "numero": Node([of_kind(J.INTEGER), at_least(0)])}
ADDRESS_RULES = Node(fields={"enderecos": Node(each=Node([of_kind(J.OBJECT)], fields=_ADDRESS))})

TYPED_RULES = Node(closed=True, fields={
    "nome": Node([of_kind(J.STRING)]),
    "email": Node([of_kind(J.STRING), Check("pattern", lambda v: email_matches_pattern(v.text))]),
    "idade": Node([of_kind(J.INTEGER), at_least(0)]),
    "enderecos": Node([of_kind(J.ARRAY)], each=Node([of_kind(J.OBJECT)], closed=True, fields=_ADDRESS))})

SIGNUP_RULES = Node(closed="Campo não declarado", fields={
    "nome": Node([not_null("Valor nulo"), of_kind(J.STRING, message="Não é um texto"),
                  Check("min_length", lambda v: F.length(v.text) >= 2, "Pelo menos um")], required="Campo obrigatório"),
    "idade": Node([not_null("Valor nulo"), Check("type", lambda v: J.lax_integer(v.raw), "Não é um número inteiro"),
                   Check("minimum", lambda v: J.lax_integer_double(v.raw) >= 18, "Tem que ser maior que 18")]),
    "email": Node([not_null("Valor nulo"), of_kind(J.STRING, message="Não é um texto"),
                   Check("email", lambda v: email_has_syntax(v.text), "Email não é valido")], required="Campo ausente"),
    "enderecos": Node()})

# Messages by field, whichever rule failed.
_BAD_EMAIL, _BAD_AGE = "O campo 'email' deve conter um '@'.", "A idade deve ser maior que zero."
REQUIRED_RULES = Node(fields={
    "nome": Node([of_kind(J.STRING, message="Não é um texto")], required="Campo ausente"),
    "email": Node([of_kind(J.STRING, message=_BAD_EMAIL), Check("email", lambda v: email_has_syntax(v.text), _BAD_EMAIL)],
                  required=_BAD_EMAIL),
    "idade": Node([Check("type", lambda v: J.lax_integer(v.raw) & J.lax_integer_long(v.raw).isNotNull(), _BAD_AGE),
                   Check("minimum", lambda v: J.lax_integer_double(v.raw) > 0, _BAD_AGE)], required=_BAD_AGE)})

_INTEGRAL = Check("type", lambda v: v.integral)
DOCUMENT_RULES = Node(fields={
    "nome": Node([of_kind(J.STRING), Check("min_length", lambda v: F.length(v.text) >= 1)], required=True),
    "email": Node([of_kind(J.STRING)], required=True),
    "idade": Node([_INTEGRAL], required=True),
    "enderecos": Node([of_kind(J.ARRAY)], required=True, each=Node([of_kind(J.OBJECT)], fields={
        "rua": Node([of_kind(J.STRING)], required=True),
        "numero": Node([_INTEGRAL], required=True)}))})


def _checked(records: DataFrame, rules: Node, *parts: str) -> DataFrame:
    """Add ``errors``, sorted, and ``valid``; the parsed payload stays in ``_facts``."""
    facts = records.withColumn("_facts", json_facts(F.col("payload"), rules))
    errors = F.array_sort(json_violations(F.col("_facts"), rules, parts))
    return facts.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def typed_rules(records: DataFrame) -> DataFrame:
    """All (path, rule) violations under the typed rule set; ``valid`` when none."""
    return _cleanup(_checked(records, TYPED_RULES, "path", "rule"))


def signup_rules(records: DataFrame) -> DataFrame:
    """All (path, rule, message) violations under the sign-up rule set."""
    return _cleanup(_checked(records, SIGNUP_RULES, "path", "rule", "message"))


def required_rules(records: DataFrame) -> DataFrame:
    """At most one error per required field (name, e-mail, age), messages translated
    by field path."""
    return _cleanup(_checked(records, REQUIRED_RULES, "path", "rule", "message"))


def required_rules_with_values(records: DataFrame) -> DataFrame:
    """``required_rules`` plus the typed values of a valid record: nome, email and
    idade converted to a 64-bit integer ('30' becomes 30)."""
    checked = _checked(records, REQUIRED_RULES, "path", "rule", "message")

    def raw(name: str) -> Column:
        return F.col("_facts")[f"in {name}"]["raw"]

    return _cleanup(checked.withColumns({"nome": J.as_string(raw("nome")), "email": J.as_string(raw("email")),
                                         "idade": J.lax_integer_long(raw("idade"))}))


def first_error(records: DataFrame) -> DataFrame:
    """The first violation under the document schema, checks taken in a fixed order;
    ``valid`` when there is none."""
    facts = records.withColumn("_facts", json_facts(F.col("payload"), DOCUMENT_RULES))
    error = F.try_element_at(json_violations(F.col("_facts"), DOCUMENT_RULES, ("path", "rule")), F.lit(1))
    return _cleanup(facts.withColumn("error", error).withColumn("valid", F.col("error").isNull()))
