"""Conformance of raw entity rows to the entity model.

Each function is a single projection: Catalyst prunes the scan to the columns used
and the casts run inside whole-stage code generation. Casts are strict: a value that
does not fit the target type fails the job instead of turning into NULL or wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def strict_int(column: Column, label: str) -> Column:
    """Cast a 64-bit value to a 32-bit integer, failing the job when it does not fit.

    The check is explicit so the job fails even where ANSI mode is switched off.
    """
    fits = column.isNull() | column.between(INT_MIN, INT_MAX)
    message = F.concat(F.lit(f"{label} out of 32-bit range: "), column.cast("string"))
    return F.when(fits, column.cast("int")).otherwise(F.raise_error(message).cast("int"))


def amount_text(column: Column) -> Column:
    """A double as text: the shortest decimal that reads back as the same double,
    plain between 0.001 and 10^7 ('100.0'), otherwise with an exponent ('1.23456789E7')."""
    return column.cast("string")


def conform_contracts(raw: DataFrame) -> DataFrame:
    """numero_contrato and valor as text, data as given; the snapshot day is dropped."""
    return raw.select(
        F.col("numero_contrato_servico").cast("string").alias("numero_contrato"),
        amount_text(F.col("valor_contratacao")).alias("valor"),
        F.col("data_contratacao").alias("data"),
    )


def conform_participants(raw: DataFrame) -> DataFrame:
    """id_pessoa as given, tipo as a 32-bit integer, numero_contrato as text."""
    return raw.select(
        F.col("identificador_pessoa").cast("string").alias("id_pessoa"),
        strict_int(F.col("tipo_participante"), "tipo_participante").alias("tipo"),
        F.col("numero_contrato_servico").cast("string").alias("numero_contrato"),
    )


def conform_identifications(raw: DataFrame) -> DataFrame:
    """id_pessoa and cnpj as given: leading zeros, punctuation and spaces kept."""
    return raw.select(
        F.col("cod_ident_pess").cast("string").alias("id_pessoa"),
        F.col("num_doc").cast("string").alias("cnpj"),
    )


def conform_registry(raw: DataFrame) -> DataFrame:
    """id_pessoa and setor_empresa as text; the address list passes through unchanged."""
    return raw.select(
        F.col("identificacao_pessoa").cast("string").alias("id_pessoa"),
        F.col("setor_empresa").cast("string").alias("setor_empresa"),
        F.col("enderecos"),
    )


def conform_positions(raw: DataFrame) -> DataFrame:
    """numero_contrato as text, the position day and amounts as given; the snapshot day is dropped."""
    return raw.select(F.col("numero_contrato_servico").cast("string").alias("numero_contrato"),
                      "data_posicao", "valor_saldo_devedor", "valor_atraso")


def conform_codes(raw: DataFrame) -> DataFrame:
    """numero_contrato as text and the code as given."""
    return raw.select(F.col("numero_contrato_servico").cast("string").alias("numero_contrato"), "codigo_ipoc")
