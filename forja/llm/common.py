"""Pieces several corpus operators share: work tables, running totals, linked groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forja.session import table_path, work_path

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialise(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet work table in the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor costs a reread and not a recomputation,
    and lets the shuffle files of the finished step go. Tables that hold whole texts are a
    quarter smaller with the codec ``zstd``.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=codec)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def doc_key(column: str = "doc_id") -> Column:
    """A join key under which NULL equals NULL, without a NULL-safe join's extra shuffle."""
    return F.struct(F.col(column).cast("long").alias("id"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, written so that it stays the same."""
    return materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows", "zstd")


def first_of_groups(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """One row of each group, with the columns given to ``numbered``.

    ``groups`` has ``row`` and ``group`` for every row. The row that stays is the first by
    ``order``, then by ``doc_id`` with NULL last; of repeated rows it is any one.
    """
    rank = F.struct(*order, F.col("doc_id").isNull(), F.col("doc_id").cast("long"), F.col("_row").alias("row"))
    stays = (groups.join(rows.select(F.col("_row").alias("_own"), rank.alias("rank")), F.col("row") == F.col("_own"))
             .groupBy("group").agg(F.min("rank").alias("first")).select(F.col("first.row").alias("_stays")))
    return rows.join(stays, F.col("_row") == F.col("_stays"), "left_semi").drop("_row")


def running_totals(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                   buckets: int = 4096) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by a hash bucket of ``order`` and then by ``order``. A group
    may hold most of the table, so totals are taken in two steps: within each bucket, and
    over the bucket totals, of which a group has at most ``buckets``.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*group, "_bucket"]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    over_buckets = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(*keys).agg(F.sum(value).alias("_total"))
              .select(*[F.col(k).alias(f"_start_{k}") for k in keys],
                      F.coalesce(F.sum("_total").over(over_buckets), F.lit(0)).alias("_start")))
    same = [F.col(k).eqNullSafe(F.col(f"_start_{k}")) for k in keys]
    return (bucketed.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, same)
            .withColumn(out, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_within", "_start", *[f"_start_{k}" for k in keys]))


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: one row ``(node, component)``
    per linked node, where ``component`` is the smallest node of its group.

    Each pass hangs every node's larger neighbours, and then the node itself, under its
    smallest neighbour. Chains shrink geometrically, and the links never multiply. Passes
    end when the links no longer change.
    """
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = materialise(links, "links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = (both.join(low, both.a == low.n).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        small = large.join(low, large.a == low.n)
        links = materialise(
            small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.a", "l.b").where("a <> b").distinct(), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free digest: two link tables are equal when these are."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                    F.bit_xor(F.xxhash64("b", "a"))).first()
    return row[0], row[1], row[2]


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it is linked with, through any chain of links."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def thin_links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what ``pairs`` connect."""
    a, b = (np.concatenate(side) for side in zip(*pairs))
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = forest(len(nodes), index[:len(a)], index[len(a):])
    hung = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[hung], nodes[root[hung]]
