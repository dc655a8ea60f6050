"""Groups of items that are tied by what they share, such as contracts by their guarantors.

The ties are contracted in passes. In each pass every tie names the first of its items, in an
order drawn anew, and every item merges into the first one named by any of its ties. A constant
share of the items goes in each pass, whatever the shape of the groups, and a tie is never
turned into pairs of items. One tie may hold a large share of all rows, and so may one group, so
joins by either are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.session import checkpoint_root

KEY_ROWS = 1_000_000  # rows of one key that a task joins


def split_by_key(rows: DataFrame, table: DataFrame, key: str, most: int = KEY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by ``key``, with a ``part`` to join by as well.

    Keys with over ``most`` rows are dealt over parts of about that size by a hash of the whole
    row, and their row of ``table`` is copied to each part. There are at most ``1 / most`` as many
    such keys as rows, so their list is broadcast.
    """
    crowded = F.broadcast(rows.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > most)
                          .select("_key", F.ceil(F.col("count") / most).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = (rows.join(crowded, F.col(key) == F.col("_key"), "left")
             .select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), parts).alias("part")))
    copied = (table.join(crowded, F.col(key) == F.col("_key"), "left")
              .select(*table.columns, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")))
    return dealt, copied


def _look_up(rows: DataFrame, table: DataFrame, key: str, most: int, how: str = "inner") -> DataFrame:
    dealt, copied = split_by_key(rows, table, key, most)
    return dealt.join(copied, [key, "part"], how).drop("part")


def tied_groups(members: DataFrame, most: int = KEY_ROWS) -> DataFrame:
    """Group the items of ``members`` (``item``, ``tie``) that are linked through shared ties.

    Returns ``item`` and ``group``, the smallest item of its group, once for each item. Items
    whose ties are all NULL are groups of their own; a NULL item is left out. Repeated rows
    change nothing. ``most`` is the number of rows of one key that are joined together.
    """
    checkpoint_root(members.sparkSession)
    rows = members.where("item IS NOT NULL").distinct().checkpoint()
    edges, moves = rows.where("tie IS NOT NULL").select(F.col("item").alias("node"), "tie"), []
    while True:
        place = F.struct(F.xxhash64("node", F.lit(len(moves))).alias("drawn"), "node")
        shared = (edges.groupBy("tie").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first <> last").select("tie", "first"))
        live = _look_up(edges, shared, "tie", most).checkpoint()
        if live.isEmpty():
            break
        moves.append(live.groupBy("node").agg(F.min("first").alias("first"))
                     .select("node", F.col("first.node").alias("into")).checkpoint())
        edges = (_look_up(live.select("node", "tie"), moves[-1], "node", most)
                 .select(F.col("into").alias("node"), "tie").distinct().checkpoint())
    items = rows.select("item").distinct()
    if not moves:
        return items.select("item", F.col("item").alias("group"))
    ends = moves.pop()
    while moves:  # where each pass's items end up, from the last pass to the first
        later = ends.select(F.col("node").alias("into"), F.col("into").alias("end"))
        ends = (_look_up(moves.pop(), later, "into", most, "left")
                .select("node", F.coalesce("end", "into").alias("into")).checkpoint())
    ended = (items.join(ends, F.col("item") == F.col("node"), "left")
             .select("item", F.coalesce("into", "item").alias("end")).checkpoint())
    return _look_up(ended, ended.groupBy("end").agg(F.min("item").alias("group")), "end", most).select("item", "group")
