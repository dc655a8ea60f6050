"""Join-and-sort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.tables import read_table

# Customers holding orders above a threshold (here 300,000), in DuckDB SQL over the
# raw tables; a check for high_value_orders_report.
HIGH_VALUE_ORDERS_SQL = """
SELECT c_name AS document, o_orderkey AS contract_id, o_orderstatus AS status,
       c_mktsegment AS segment, o_totalprice AS amount
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_totalprice > 300000
ORDER BY document NULLS FIRST, contract_id
"""

# Ratings joined to account holders on the exact tax id text.
TAX_ID_RATING_SQL = """
SELECT cpfcnpj AS documento, nome, tipo_pessoa, segmento, classificacao
FROM classificacoes JOIN correntistas ON cpfcnpj = num_doc
ORDER BY documento
"""

# The first 20 rows of the rating report under a total order.
PREVIEW_RATING_SQL = """
SELECT cpfcnpj AS documento, nome, tipo_pessoa, segmento, classificacao
FROM classificacoes JOIN correntistas ON cpfcnpj = num_doc
ORDER BY documento NULLS FIRST, nome NULLS FIRST, tipo_pessoa NULLS FIRST,
         segmento NULLS FIRST, classificacao NULLS FIRST
LIMIT 20
"""


def high_value_orders(orders: DataFrame, customer: DataFrame, threshold: float = 300000) -> DataFrame:
    """Orders strictly above ``threshold`` with their customer; orders without a
    customer are dropped. The filter is pushed into the orders scan."""
    big = orders.where(F.col("o_totalprice") > threshold)
    return (big.join(customer, big["o_custkey"] == customer["c_custkey"], "inner")
            .select(F.col("c_name").alias("document"), F.col("o_orderkey").alias("contract_id"),
                    F.col("o_orderstatus").alias("status"), F.col("c_mktsegment").alias("segment"),
                    F.col("o_totalprice").alias("amount"))
            .orderBy("document", "contract_id"))


def high_value_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding orders above 300,000, ordered by customer name and order."""
    return high_value_orders(read_table(spark, tables_dir, "orders"),
                             read_table(spark, tables_dir, "customer"))


def rating_report(ratings: DataFrame, holders: DataFrame) -> DataFrame:
    """Ratings joined to account holders on the exact tax id text, five columns,
    ordered by document. Repeated tax ids multiply; adaptive execution splits a tax
    id that holds a large share of either side."""
    joined = ratings.join(holders, ratings["cpfcnpj"] == holders["num_doc"], "inner")
    return joined.select(F.col("cpfcnpj").alias("documento"), "nome", "tipo_pessoa",
                         "segmento", "classificacao")


def tax_id_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings joined to account holders on the tax id, ordered by document.

    Rows of one document are further ordered by the other columns. The global sort
    range-partitions its input on the sort key, and equal keys cannot be split across
    partitions; with the extra columns a tax id holding a large share of the rows is
    spread over several tasks.
    """
    report = rating_report(read_table(spark, tables_dir, "classificacoes"),
                           read_table(spark, tables_dir, "correntistas"))
    return report.orderBy("documento", "nome", "tipo_pessoa", "segmento", "classificacao")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows under a total order on all columns, ascending, NULL first.

    Sort-with-limit runs as a per-partition top-n followed by a merge of n rows per
    partition, never as a global sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the rating report, repeatably."""
    return preview(rating_report(read_table(spark, tables_dir, "classificacoes"),
                                 read_table(spark, tables_dir, "correntistas")), 20)


def merge_tax_ids(ratings: DataFrame, holders: DataFrame) -> DataFrame:
    """One master record per tax id, however its rows punctuate it, with the distinct values
    of both tables as sorted lists. Rows without a letter or digit in the tax id are dropped."""
    def rows(df: DataFrame, tax_id: str, **values: str) -> DataFrame:
        return df.select(F.upper(F.regexp_replace(tax_id, "[^0-9A-Za-z]", "")).alias("documento"), *[
            F.expr(values.get(name, "CAST(NULL AS STRING)")).alias(name)
            for name in ("nomes", "tipos_pessoa", "segmentos", "classificacoes")])

    both = rows(ratings, "cpfcnpj", segmentos="segmento", classificacoes="upper(classificacao)").unionByName(
        rows(holders, "num_doc", nomes="nome", tipos_pessoa="lower(tipo_pessoa)"))
    return both.where("documento <> ''").groupBy("documento").agg(*[
        F.sort_array(F.collect_set(name)).alias(name) for name in both.columns[1:]])


def tax_id_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and account holders merged into one record per tax id."""
    return merge_tax_ids(read_table(spark, tables_dir, "classificacoes"), read_table(spark, tables_dir, "correntistas"))
