"""Entity conformance jobs: raw rows read with their declared schema and conformed to
the entity model (see ``forja.operators.conform``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forja.sources.entities import ParquetEntitySource


def amount_text_sql(x: str) -> str:
    """DuckDB expression for a double as Spark writes it as text, for amounts of at
    least 0.001 and below 10^16: plain below 10^7, else mantissa 'E' exponent."""
    plain = f"CAST(abs({x}) AS VARCHAR)"
    whole = f"split_part({plain}, '.', 1)"
    digits = f"rtrim({whole} || split_part({plain}, '.', 2), '0')"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
           f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST(length({whole}) - 1 AS VARCHAR)")
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) < 1e7 THEN CAST({x} AS VARCHAR) ELSE {sci} END)"


# Conformed contracts in DuckDB SQL: number and amount as text, signing date as given.
CONFORMED_CONTRACTS_SQL = f"""
SELECT CAST(numero_contrato_servico AS VARCHAR) AS numero_contrato,
       {amount_text_sql("valor_contratacao")} AS valor, data_contratacao AS data
FROM contratos
"""

# Conformed participants: person id as given, role as a 32-bit integer, number as text.
CONFORMED_PARTICIPANTS_SQL = """
SELECT identificador_pessoa AS id_pessoa, CAST(tipo_participante AS INTEGER) AS tipo,
       CAST(numero_contrato_servico AS VARCHAR) AS numero_contrato
FROM participantes
"""

# Conformed identifications: person id and tax id, unchanged.
CONFORMED_IDENTIFICATIONS_SQL = """
SELECT cod_ident_pess AS id_pessoa, num_doc AS cnpj FROM identificacao_pessoas
"""

# Conformed registry rows: person id and sector as text, addresses unchanged.
CONFORMED_REGISTRY_SQL = """
SELECT identificacao_pessoa AS id_pessoa, CAST(setor_empresa AS VARCHAR) AS setor_empresa, enderecos
FROM dados_cadastrais
"""


def conform_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract rows conformed: number and amount as text, signing date as given."""
    return ParquetEntitySource(spark, tables_dir).extract("contratos")


def conform_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows conformed: role as a 32-bit integer (out of range fails)."""
    return ParquetEntitySource(spark, tables_dir).extract("participantes")


def conform_identifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identification rows conformed to person id and tax id."""
    return ParquetEntitySource(spark, tables_dir).extract("identificacao_pessoas")


def conform_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows conformed: sector as text, address list passed through."""
    return ParquetEntitySource(spark, tables_dir).extract("dados_cadastrais")
