"""Reports against their DuckDB SQL, plus ordering and plan checks."""

from __future__ import annotations

from forja.plans import reports
from helpers import diff, duckdb_rows, rows, same_multiset


def test_high_value_orders_matches_sql(spark, tables_dir):
    got = rows(reports.high_value_orders_report(spark, tables_dir))
    want = duckdb_rows(tables_dir, reports.HIGH_VALUE_ORDERS_SQL, ["orders", "customer"])
    assert got == want, diff(got, want)


def test_high_value_orders_threshold_is_strict(spark):
    # Orders and customers made up for the test.
    orders = spark.createDataFrame(
        [(1, 10, "O", 300000.0), (2, 10, "F", 300000.01), (3, None, "O", 900000.0), (4, 99, "O", 500000.0)],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double")
    customer = spark.createDataFrame([(10, "Ana", "BUILDING"), (None, "Nulo", "X")],
                                     "c_custkey bigint, c_name string, c_mktsegment string")
    got = rows(reports.high_value_orders(orders, customer))
    assert got == [("Ana", 2, "F", "BUILDING", 300000.01)]


def test_high_value_orders_pushes_filter_to_scan(spark, sf001):
    plan = reports.high_value_orders_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_totalprice), GreaterThan(o_totalprice,300000.0)" in plan


def test_tax_id_rating_matches_sql(spark, tables_dir):
    result = reports.tax_id_rating_report(spark, tables_dir)
    got = rows(result)
    want = duckdb_rows(tables_dir, reports.TAX_ID_RATING_SQL, ["classificacoes", "correntistas"])
    assert same_multiset(got, want), diff(got, want)
    documents = [r[0] for r in got]
    assert documents == sorted(documents, key=lambda d: d.encode("utf-8"))


def test_tax_ids_match_exactly_and_multiply(spark):
    # Tax ids and names made up for the test.
    ratings = spark.createDataFrame(
        [("12.345.678/0001-90", "Varejo", "A"), ("12.345.678/0001-90", None, "b"),
         ("12345678000190", "Saúde", "C"), (None, "X", "D")],
        "cpfcnpj string, segmento string, classificacao string")
    holders = spark.createDataFrame(
        [("12.345.678/0001-90", "j", "ABC Ltda"), ("12.345.678/0001-90", "J", "ABC Ltda"),
         ("12.345.678/0001-90", "j", "ABC Ltda"), (None, "f", "Nulo")],
        "num_doc string, tipo_pessoa string, nome string")
    got = rows(reports.rating_report(ratings, holders))
    assert len(got) == 6
    assert {r[0] for r in got} == {"12.345.678/0001-90"}


def test_preview_matches_sql(spark, tables_dir):
    got = rows(reports.preview_rows(spark, tables_dir))
    want = duckdb_rows(tables_dir, reports.PREVIEW_RATING_SQL, ["classificacoes", "correntistas"])
    assert same_multiset(got, want), diff(got, want)


def test_preview_uses_top_n_not_global_sort(spark, sf001):
    plan = reports.preview_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_hot_tax_id_spreads_over_sort_partitions(spark, scratch):
    # Ratings and holders made up for the test: one tax id holds most of the report.
    from pyspark.sql import functions as F
    ratings = spark.createDataFrame([("11.111.111/0001-11", f"seg{i % 50}", "A") for i in range(60)] +
                                    [(f"{i:011d}", "x", "B") for i in range(200)],
                                    "cpfcnpj string, segmento string, classificacao string")
    holders = spark.createDataFrame([("11.111.111/0001-11", "j", f"Nome {i}") for i in range(60)] +
                                    [(f"{i:011d}", "f", "Outro") for i in range(200)],
                                    "num_doc string, tipo_pessoa string, nome string")
    for name, df in (("classificacoes", ratings), ("correntistas", holders)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = reports.tax_id_rating_report(spark, scratch)
        hot = report.withColumn("p", F.spark_partition_id()).where(F.col("documento") == "11.111.111/0001-11")
        assert hot.select("p").distinct().count() > 1
        assert report.count() == 60 * 60 + 200
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
