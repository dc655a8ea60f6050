"""Reductions of daily snapshots to the current state.

All "latest row per key" rules here are expressed as ``max``/``min`` of a struct whose
fields are the ordering keys followed by the payload. Struct comparison is
lexicographic with NULL lowest, so one aggregate encodes "greatest snapshot, then
greatest value, NULL lowest". Such aggregates are associative, commutative and
idempotent, which gives three properties at once:

* Spark computes them with a partial (map-side) aggregation before the shuffle;
* merging snapshot days one at a time, in any order and any number of times, gives
  the same table as reducing all days at once;
* exact copies never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` (NULL lowest), then
    by the remaining columns, so the pick is deterministic."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def current_contracts(contratos: DataFrame) -> DataFrame:
    """One row per contract number from its greatest snapshot; among differing rows of
    that snapshot the greatest amount wins, then the greatest signing date."""
    return latest_by_key(contratos, ["numero_contrato_servico"],
                         ["anomesdia", "valor_contratacao", "data_contratacao"])


def merge_contract_snapshot(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Merge one or more snapshot days into a current-contracts table.

    Re-applying a day, or applying days in another order, gives the same table.
    """
    combined = snapshot if current is None else current.unionByName(snapshot)
    return current_contracts(combined)


def current_positions(positions: DataFrame) -> DataFrame:
    """One row per (contract, position day) from its greatest snapshot; ties go to the
    greatest balance (NULL lowest), then the greatest overdue amount."""
    return latest_by_key(positions, ["numero_contrato_servico", "data_posicao"],
                         ["anomesdia", "valor_saldo_devedor", "valor_atraso"])


def current_codes(ipocs: DataFrame) -> DataFrame:
    """Per contract, its non-NULL code with the greatest snapshot day, ties to the
    smallest code. Codes are kept exactly as stored."""
    best = F.min(F.struct((-F.col("anomesdia")).alias("k"), F.col("codigo_ipoc").alias("c")))
    return (ipocs.where(F.col("codigo_ipoc").isNotNull())
            .groupBy("numero_contrato_servico").agg(best.alias("_b"))
            .select("numero_contrato_servico", F.col("_b.c").alias("codigo_ipoc")))


def current_participants(participantes: DataFrame) -> DataFrame:
    """For each contract, the distinct (person, role) pairs of its greatest snapshot.

    The window partitions by contract; the distinct that follows reuses that
    partitioning, so participants are shuffled once.
    """
    latest = F.max("anomesdia").over(Window.partitionBy("numero_contrato_servico"))
    return (participantes.select("numero_contrato_servico", "identificador_pessoa",
                                 "tipo_participante", "anomesdia")
            .withColumn("_latest", latest)
            .where(F.col("anomesdia") == F.col("_latest"))
            .select("numero_contrato_servico", "identificador_pessoa", "tipo_participante")
            .distinct())


def current_tax_ids(identificacoes: DataFrame) -> DataFrame:
    """Per person, num_doc of the greatest snapshot day (read as a number); within that
    day the smallest non-NULL num_doc, or NULL when all are NULL."""
    best = F.min(F.struct(
        (-F.col("ano_mes_dia").cast("bigint")).alias("k"),
        F.col("num_doc").isNull().alias("n"),
        F.col("num_doc").alias("d")))
    return (identificacoes.groupBy(F.col("cod_ident_pess").alias("id_pessoa"))
            .agg(best.alias("_b"))
            .select("id_pessoa", F.col("_b.d").alias("cnpj")))


def registry_by_person(registry: DataFrame) -> DataFrame:
    """Per person, the smallest and greatest registry row and whether they differ.

    A person whose distinct registry rows differ is ambiguous. One aggregate finds it:
    min and max of the row are equal exactly when all rows are copies of one row.
    """
    row = F.struct(F.col("setor_empresa"), F.col("enderecos"))
    return (registry.groupBy(F.col("identificacao_pessoa").alias("id_pessoa"))
            .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .select("id_pessoa",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("ambiguous"),
                    F.col("_lo.setor_empresa").alias("setor_empresa"),
                    F.col("_lo.enderecos").alias("enderecos")))


def ambiguous_registry_persons(registry: DataFrame) -> DataFrame:
    """Side output: persons with two or more distinct registry rows."""
    return registry_by_person(registry).where("ambiguous").select("id_pessoa")
