"""Quality reports over the contract sources: broken rules and dangling references."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.operators import rules as R
from forja.operators.rule_trees import Check, Node, json_facts, json_violations, table_violations
from forja.operators.validation import DOCUMENT_RULES, REQUIRED_RULES, SIGNUP_RULES, TYPED_RULES
from forja.plans.users import arrivals
from forja.session import work_path
from forja.sources.entities import EntitySource
from forja.tables import read_table

# Per source: the column that names a row, its snapshot day, and its rules.
CONTRACT_SOURCE_RULES = {
    "contratos": ("numero_contrato_servico", "anomesdia", [
        R.required("valor_contratacao"),
        R.minimum("valor_contratacao", 0, exclusive=True),
        R.pattern("data_contratacao", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ]),
    "participantes": ("identificador_pessoa", "anomesdia", [
        R.required("tipo_participante"),
        R.check("tipo_participante", "known_role", lambda role: role.isin(1, 2, 3)),
    ]),
    "identificacao_pessoas": ("cod_ident_pess", "ano_mes_dia", [
        R.required("num_doc"),
        R.check("num_doc", "bare_tax_id", lambda doc: doc.rlike(r"\A(?:[0-9A-Za-z]{11}|[0-9A-Za-z]{14})\z")),
    ]),
    "posicoes_diarias": ("numero_contrato_servico", "anomesdia", [R.required("valor_saldo_devedor")]),
}
CONTRACT_SOURCE_MESSAGES = {"num_doc": "Documento inválido"}


def violations(df: DataFrame, table: str, key: str, day: str, rules: Sequence[R.Rule],
               messages: Mapping | None = None) -> DataFrame:
    """One row per key, snapshot day, column and rule that some row of ``df`` breaks, with the
    number of such rows."""
    broken = R.validate(df, rules, messages, errors="_errors").select(
        F.col(key).cast("string").alias("chave"), F.col(day).cast("string").alias("dia"), F.explode("_errors").alias("e"))
    return (broken.groupBy("chave", "dia", F.col("e.path").alias("campo"), F.col("e.rule").alias("regra"),
                           F.col("e.message").alias("mensagem"))
            .agg(F.count("*").alias("n_linhas"))
            .select(F.lit(table).alias("tabela"), "chave", "dia", "campo", "regra", "mensagem", "n_linhas"))


def validate_contract_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the contract sources' rules."""
    return reduce(DataFrame.unionByName, [
        violations(read_table(spark, tables_dir, table), table, key, day, rules, CONTRACT_SOURCE_MESSAGES)
        for table, (key, day, rules) in CONTRACT_SOURCE_RULES.items()])


def _named(source: EntitySource, tables: Sequence[str], column: str) -> DataFrame:
    """How many rows of each table name each value of ``column``."""
    rows = reduce(DataFrame.unionByName, [
        source.raw(table).select(F.lit(table).alias("origem"), F.col(column).alias("_key")) for table in tables])
    return rows.where("_key IS NOT NULL").groupBy("origem", "_key").agg(F.count("*").alias("n_linhas"))


def unresolved_references(source: EntitySource) -> DataFrame:
    """Contracts and persons that one source names but another lacks.

    One row per naming table (``origem``), lacking table (``destino``) and value (``chave``),
    with the number of rows that name it. ``so_caixa`` marks person ids that the lacking table
    holds in other upper or lower case. References are counted before any join, so a person
    named by a large share of all rows is one row there.
    """
    contract = "numero_contrato_servico"
    known = source.raw("contratos").select(F.col(contract).alias("_key")).distinct()
    found = [_named(source, ["participantes", "posicoes_diarias", "ipocs"], contract).join(known, "_key", "left_anti")
             .select("origem", F.lit("contratos").alias("destino"), F.col("_key").cast("string").alias("chave"),
                     "n_linhas", F.lit(False).alias("so_caixa"))]
    people = _named(source, ["participantes"], "identificador_pessoa")
    for table, column in (("identificacao_pessoas", "cod_ident_pess"), ("dados_cadastrais", "identificacao_pessoa")):
        known = source.raw(table).select(F.col(column).alias("_key")).distinct()
        folded = known.select(F.lower("_key").alias("_folded"), F.lit(True).alias("_other_case")).distinct()
        missing = people.join(known, "_key", "left_anti").withColumn("_folded", F.lower("_key"))
        found.append(missing.join(folded, "_folded", "left").select(
            "origem", F.lit(table).alias("destino"), F.col("_key").alias("chave"), "n_linhas",
            F.coalesce("_other_case", F.lit(False)).alias("so_caixa")))
    return reduce(DataFrame.unionByName, found)


# Rules of the registry's nested addresses: all values are there, and states are two capital letters.
_GIVEN = Node(required=True)
REGISTRY_RULES = {
    "setor_empresa": _GIVEN,
    "enderecos": Node(required=True, each=Node(required=True, fields={
        "cidade": _GIVEN,
        "estado": Node([Check("pattern", lambda state: state.rlike(r"\A[A-Z]{2}\z"))], required=True),
        "proposito": Node(required=True, each=_GIVEN)})),
}
USER_RULE_SETS = {"tipado": TYPED_RULES, "cadastro": SIGNUP_RULES, "obrigatorio": REQUIRED_RULES, "documento": DOCUMENT_RULES}


def count_violations(df: DataFrame, errors: dict[str, Column]) -> DataFrame:
    """How often each field breaks each rule, by rule set.

    ``errors`` has, by rule set, a column of ``array<struct<field, rule>>``. Returns ``conjunto``,
    ``campo``, ``regra``, ``n_registros`` (rows with such a violation) and ``n_violacoes``.
    """
    def counted(name: str, found: Column, rows: int, times: int) -> Column:
        return F.transform(found, lambda e: F.struct(F.lit(name).alias("conjunto"), e["field"].alias("campo"), e["rule"].alias("regra"),
                                                     F.lit(rows).alias("rows"), F.lit(times).alias("times")))

    stored = df.select(*[column.alias(name) for name, column in errors.items()])
    # Each kind of violation once per row, and every violation.
    found = F.concat(*[part for name in errors for part in (counted(name, F.array_distinct(name), 1, 0), counted(name, F.col(name), 0, 1))])
    return (stored.select(F.explode(found).alias("e")).groupBy("e.conjunto", "e.campo", "e.regra")
            .agg(F.sum("e.rows").alias("n_registros"), F.sum("e.times").alias("n_violacoes")))


def user_violations(records: DataFrame, rule_sets: Mapping[str, Node] = USER_RULE_SETS,
                    first_only: Sequence[str] = ("documento",)) -> DataFrame:
    """Violation counts of JSON user records under several rule sets, read in one pass."""
    facts = records.select(*[json_facts(F.col("payload"), rules).alias(name) for name, rules in rule_sets.items()])
    errors = {name: json_violations(F.col(name), rules, ("field", "rule")) for name, rules in rule_sets.items()}
    return count_violations(facts, {name: F.slice(e, 1, 1) if name in first_only else e for name, e in errors.items()})


def registry_violations(registry: DataFrame, target: str) -> DataFrame:
    """The registry rows that break ``REGISTRY_RULES``, each with ``errors``, an array of (path,
    field, rule), written to ``target`` and read back."""
    checked = registry.withColumn("errors", table_violations(registry, REGISTRY_RULES, ("path", "field", "rule")))
    checked.where(F.size("errors") > 0).write.mode("overwrite").parquet(target)
    return registry.sparkSession.read.parquet(target)


def validation_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """How often each field of the user records and the registry breaks each rule.

    The violating registry rows are written to ``target`` with their full paths.
    """
    users = user_violations(arrivals(read_table(spark, tables_dir, "registros_usuarios")))
    registry = registry_violations(read_table(spark, tables_dir, "dados_cadastrais"), target or work_path(spark, "registry_violations"))
    pairs = F.transform("errors", lambda e: F.struct(e["field"].alias("field"), e["rule"].alias("rule")))
    return users.unionByName(count_violations(registry, {"pessoas": pairs}))
