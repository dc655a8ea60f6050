"""Downstream formats of the contract dataset.

* ``registro1_records``: one fixed-width text record per contract and position day
  (the "first record" layout below), for file delivery.
* ``snp_notifications``: one JSON message per contract, summarising its latest
  position and its public-entity parties, for a notification system.

Both are projections or one aggregation by contract over the dataset, so they add at
most one shuffle to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.plans.contracts import BORROWER, GUARANTOR, contract_dataset, contract_dataset_frame
from forja.session import work_path

# First-record layout: (field, width). Numbers are right-aligned and zero-filled.
#
# Amounts are in cents. One that is no number, or has 16 digits or more before the point, is written
# as the number's own text after spaces ('NaN', '1.0E30').
#
# Text fields start with the text's length in 9 digits. The text follows, filled with spaces up to
# the width given here; a longer one takes the room it needs and moves the fields after it.
REGISTRO1_LAYOUT = (
    ("tipo_registro", 1),
    ("numero_contrato", 20),
    ("data_posicao", 8),
    ("data_contratacao", 8),
    ("valor_contratacao", 26),
    ("saldo_devedor", 26),
    ("valor_atraso", 26),
    ("codigo_ipoc", 24),
    ("qtd_tomadores", 9),
    ("qtd_garantidores", 9),
)
# One detail record per borrower ("T") and guarantor ("G") follows each first record.
DETAIL_LAYOUT = (
    ("tipo_registro", 1),
    ("numero_contrato", 20),
    ("data_posicao", 8),
    ("papel", 1),
    ("documento", 20),
    ("id_pessoa", 36),
)


TEXT_FIELDS = ("codigo_ipoc", "documento", "id_pessoa")
LENGTH_WIDTH = 9


def _digits(text: Column, width: int) -> Column:
    """Only the digits of ``text``, zero-filled to ``width`` (zeros when NULL)."""
    return F.lpad(F.coalesce(F.regexp_replace(text, "[^0-9]", ""), F.lit("")), width, "0")


def _cents(amount: Column, width: int) -> Column:
    """An amount in cents, zero-filled; a negative amount starts with '-'. NULL is zero."""
    amount = F.coalesce(amount, F.lit(0.0))
    cents = (amount.cast("decimal(24,2)") * 100).cast("bigint")
    body = F.concat(F.when(cents < 0, F.lit("-")).otherwise(F.lit("0")), F.lpad(F.abs(cents).cast("string"), width - 1, "0"))
    return F.when(F.abs(amount) < 1e15, body).otherwise(F.lpad(amount.cast("string"), width, " "))


def _yyyymmdd(text: Column) -> Column:
    """An ISO (YYYY-MM-DD) or DD/MM/YYYY date as YYYYMMDD; zeros otherwise."""
    day = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "dd/MM/yyyy"))
    return F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit("00000000"))


def _text(value: Column, width: int) -> Column:
    text = F.coalesce(value, F.lit(""))
    fill = F.repeat(F.lit(" "), F.greatest(F.lit(width) - F.length(text), F.lit(0)))
    return F.concat(F.lpad(F.length(text).cast("string"), LENGTH_WIDTH, "0"), text, fill)


def format_registro1(dataset: DataFrame) -> DataFrame:
    """Fixed-width records: one first record per contract-dataset row, and one detail record
    for each of its borrowers and guarantors. Tax ids keep their letters and leading zeros.
    ``parte`` names the party of a detail record, as the dataset gives it."""
    contract, day = _digits(F.col("numero_contrato"), 20), _yyyymmdd(F.col("data_posicao"))
    first = F.concat(
        F.lit("1"), contract, day,
        _yyyymmdd(F.col("data")),
        _cents(F.col("valor").cast("double"), 26),
        _cents(F.col("valor_saldo_devedor"), 26),
        _cents(F.col("valor_atraso"), 26),
        _text(F.col("codigo_ipoc"), 24),
        *[F.lpad(F.size(parties).cast("string"), 9, "0") for parties in ("tomadores", "garantidores")])

    def details(parties: str, role: str, code: str) -> Column:
        return F.transform(F.col(parties), lambda p: F.struct(
            F.concat(F.lit("2"), contract, day, F.lit(code),
                     _text(F.regexp_replace(p["cnpj"], "[^0-9A-Za-z]", ""), 20),
                     _text(p["id_pessoa"], 36)).alias("registro"),
            F.struct(F.lit(role).alias("papel"), p["id_pessoa"].alias("id_pessoa"), p["cnpj"].alias("cnpj")).alias("parte")))

    head = F.struct(first.alias("registro"), F.lit(None).cast("struct<papel:string,id_pessoa:string,cnpj:string>").alias("parte"))
    records = F.concat(F.array(head), details("tomadores", BORROWER, "T"), details("garantidores", GUARANTOR, "G"))
    return dataset.select("numero_contrato", "data_posicao", F.explode(records).alias("r")).select(
        "numero_contrato", "data_posicao", "r.registro", "r.parte")


def registro1_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract dataset in the first-record fixed-width layout."""
    return format_registro1(contract_dataset_frame(spark, tables_dir)).drop("parte")


def format_notifications(dataset: DataFrame) -> DataFrame:
    """One JSON message per contract: its code, amount, latest position, number of
    days with an overdue amount, and its borrowers and guarantors."""
    position = F.struct(F.col("data_posicao").alias("data"), F.col("valor_saldo_devedor").alias("saldo_devedor"),
                        F.col("valor_atraso").alias("atraso"))
    per_contract = dataset.groupBy("numero_contrato").agg(
        F.first("valor").alias("valor"), F.first("data").alias("data"),
        F.first("codigo_ipoc").alias("codigo_ipoc"),
        F.max_by(position, F.col("data_posicao")).alias("posicao_mais_recente"),
        F.count_if(F.col("valor_atraso") > 0).alias("dias_com_atraso"),
        F.first("tomadores").alias("tomadores"), F.first("garantidores").alias("garantidores"))
    message = F.to_json(F.struct(
        F.lit("contrato_com_ente_publico").alias("tipo"), "numero_contrato", "codigo_ipoc", "valor", "data",
        "posicao_mais_recente", "dias_com_atraso", "tomadores", "garantidores"),
        {"ignoreNullFields": "false"})
    return per_contract.select("numero_contrato", message.alias("mensagem"))


def snp_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract dataset as one notification message per contract."""
    return format_notifications(contract_dataset_frame(spark, tables_dir))


PARTY = "struct<id_pessoa:string,cnpj:string>"


def _registro1_parties(written: DataFrame) -> DataFrame:
    """Contracts and parties of written first-record output. Each party has a detail record per
    position day; contracts without parties have first records only."""
    return written.groupBy("numero_contrato").agg(F.collect_set("parte").alias("partes"))


def _snp_parties(written: DataFrame) -> DataFrame:
    """Contracts and parties of written notifications, read from their messages."""
    message = F.from_json("mensagem", f"tomadores array<{PARTY}>, garantidores array<{PARTY}>")

    def parties(field: str, role: str) -> Column:
        return F.transform(F.col(f"_m.{field}"), lambda p: F.struct(F.lit(role).alias("papel"), p["id_pessoa"].alias("id_pessoa"),
                                                                    p["cnpj"].alias("cnpj")))

    return written.withColumn("_m", message).select("numero_contrato", F.array_distinct(F.concat(
        parties("tomadores", BORROWER), parties("garantidores", GUARANTOR))).alias("partes"))


# Event name -> (formats the dataset, lists the contracts and parties of what was written).
EVENTS = {"Registro1": (format_registro1, _registro1_parties), "SNP": (format_notifications, _snp_parties)}


def deliver(dataset: DataFrame, events: Sequence[str], target: str) -> DataFrame:
    """Write each event's output of one dataset below ``target`` and account for every party in
    it: one row per event, contract and party, read back from the outputs."""
    spark, accounts = dataset.sparkSession, []
    for event in events:
        layout, parties = EVENTS[event]
        layout(dataset).write.parquet(f"{target}/{event}")
        accounts.append(parties(spark.read.parquet(f"{target}/{event}"))
                        .select(F.lit(event).alias("evento"), "numero_contrato", F.explode_outer("partes").alias("p"))
                        .select("evento", "numero_contrato", "p.papel", "p.id_pessoa", "p.cnpj"))
    return reduce(DataFrame.unionByName, accounts)


def deliver_contract_events(spark: SparkSession, tables_dir: str, events: Sequence[str] = ("Registro1", "SNP"),
                            target: str | None = None) -> DataFrame:
    """Build the contract dataset once, deliver every event from it and list the parties delivered."""
    return deliver(contract_dataset(spark, tables_dir), events, target or work_path(spark, "deliveries"))
