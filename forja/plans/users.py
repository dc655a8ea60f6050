"""Validation jobs over user records (``registros_usuarios``).

Most jobs report on one row per distinct (record_id, recebido_em): rows equal in
both are copies of one arrival. ``load_valid_users`` instead keeps each record id
once, from its earliest arrival, because resends carry the same payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.operators import validation as V
from forja.session import work_path
from forja.tables import read_table

ARRIVAL = ["record_id", "recebido_em"]
VALID_COLUMNS = ["record_id", "recebido_em", "origem", "nome", "email", "idade"]
QUARANTINE_COLUMNS = ["record_id", "recebido_em", "payload", "errors"]


def arrivals(records: DataFrame) -> DataFrame:
    """One row per distinct (record_id, recebido_em).

    Rows equal in both columns are copies of one arrival, so a plain ``distinct``
    gives the same rows and runs as a hash aggregation with no per-group buffers.
    """
    return records.distinct()


def earliest_arrivals(records: DataFrame) -> DataFrame:
    """One row per record id, from its earliest arrival (a partially aggregated min)."""
    best = F.min(F.struct("recebido_em", "origem", "payload")).alias("_b")
    return records.groupBy("record_id").agg(best).select(
        "record_id", "_b.recebido_em", "_b.origem", "_b.payload")


def _report(spark: SparkSession, tables_dir: str, fn, columns: list[str]) -> DataFrame:
    frame = arrivals(read_table(spark, tables_dir, "registros_usuarios"))
    return fn(frame).select(*ARRIVAL, *columns)


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent required keys per record, top level and inside each address."""
    return _report(spark, tables_dir, V.missing_fields, ["parsed", "missing"])


def validate_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields whose JSON type differs from the declared one."""
    return _report(spark, tables_dir, V.type_errors, ["parsed", "bad_types"])


def validate_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age against the lower bounds 0 (inclusive), 18 (inclusive) and 0 (exclusive)."""
    return _report(spark, tables_dir, V.age_bounds, ["idade", "ge_0", "ge_18", "gt_0"])


def validate_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name length in code points against minimums 1 and 2."""
    return _report(spark, tables_dir, V.name_lengths, ["len", "len_ge_1", "len_ge_2"])


def validate_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail against the typed rule set's anchored pattern."""
    return _report(spark, tables_dir, V.email_pattern, ["matches"])


def validate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail syntax: local part, '@', dotted domain."""
    return _report(spark, tables_dir, V.email_syntax, ["is_email"])


def validate_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rules applied to every element of the address list."""
    return _report(spark, tables_dir, V.nested_address_errors, ["errors"])


def validate_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two caller-given checks with their own messages."""
    return _report(spark, tables_dir, V.custom_checks, ["errors"])


def validate_unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the schema does not declare, top level and in each address."""
    return _report(spark, tables_dir, V.unknown_fields, ["parsed", "unknown"])


def validate_person_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name has a space, is alphanumeric apart from spaces, and its title-cased form."""
    return _report(spark, tables_dir, V.person_name_checks, ["has_space", "alnum", "nome_title"])


def validate_users_typed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation under the typed rule set."""
    return _report(spark, tables_dir, V.typed_rules, ["valid", "errors"])


def validate_users_signup_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation under the sign-up rule set, with its messages."""
    return _report(spark, tables_dir, V.signup_rules, ["valid", "errors"])


def validate_users_required_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one violation per required field, messages translated by field."""
    return _report(spark, tables_dir, V.required_rules, ["valid", "errors"])


def validate_users_first_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the first violation of each record under the document schema."""
    return _report(spark, tables_dir, V.first_error, ["valid", "error"])


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined rows with their errors) under the required rule
    set. Both come from one validated projection."""
    checked = V.required_rules_with_values(records)
    valid = checked.where(F.col("valid")).select(*VALID_COLUMNS)
    quarantine = checked.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)
    return valid, quarantine


def load_users(spark: SparkSession, records: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid records as a typed table and the rest to a quarantine table, then
    check that together they hold every distinct record id exactly once.

    The validated rows are checkpointed once, so both writes and the check read
    the same materialised rows instead of re-running the validation three times.
    """
    checked = V.required_rules_with_values(earliest_arrivals(records)).checkpoint(eager=True)
    checked.where(F.col("valid")).select(*VALID_COLUMNS).write.mode("overwrite").parquet(valid_path)
    checked.where(~F.col("valid")).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    valid = spark.read.parquet(valid_path)
    quarantine = spark.read.parquet(quarantine_path)
    check_partition(valid, quarantine, records)
    return valid


def check_partition(valid: DataFrame, quarantine: DataFrame, records: DataFrame) -> None:
    """Raise unless valid and quarantined ids are disjoint and cover every distinct id."""
    ids = (valid.select("record_id", F.lit(1).alias("v"), F.lit(0).alias("q"))
           .unionByName(quarantine.select("record_id", F.lit(0).alias("v"), F.lit(1).alias("q"))))
    per_id = ids.groupBy("record_id").agg(F.sum("v").alias("v"), F.sum("q").alias("q"))
    stats = per_id.agg(F.count(F.lit(1)).alias("ids"),
                       F.count_if((F.col("v") + F.col("q")) != 1).alias("bad")).first()
    expected = records.select("record_id").distinct().count()
    if stats["bad"] or stats["ids"] != expected:
        raise RuntimeError(f"valid + quarantined ids do not match the input: {stats['ids']} ids, "
                           f"{stats['bad']} repeated, {expected} expected")


def load_valid_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Valid user records as typed rows; the rest go to a quarantine table."""
    root = target or work_path(spark, "users")
    records = read_table(spark, tables_dir, "registros_usuarios")
    return load_users(spark, records, f"{root}/valid", f"{root}/quarantine")


def quarantined_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The quarantine side of ``load_valid_users``: records that fail the required rule
    set, with their payload and errors."""
    root = target or work_path(spark, "users")
    load_users(spark, read_table(spark, tables_dir, "registros_usuarios"), f"{root}/valid", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")
