"""Mixing sources to target weights that change over training.

Each source has a weight schedule over training time 0 to 1, linear between its points.
The integral of a schedule gives the source's share of the mix; its running integral,
inverted at the share of the source already taken, gives each document's place in time.
Sorting by that place gives the training order, with every source spread as its schedule asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forja.llm.common import WORD, doc_key, materialise, running_totals

# A schedule: (time, weight) points from time 0 to time 1, in order.
Schedule = list[tuple[float, float]]


def flat(weight: float) -> Schedule:
    """The same weight throughout."""
    return [(0.0, weight), (1.0, weight)]


def area(schedule: Schedule) -> float:
    """Integral of the weight over training."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def fill_targets(sizes: dict, areas: dict, total: float, most: float) -> dict:
    """Split ``total`` words by weight; no source gets over ``most`` times its size.

    The excess of capped sources is shared again by weight among the others until none is above.
    """
    targets, open_, left = {}, {s for s in sizes if areas[s] > 0}, total
    while open_:
        unit = left / sum(areas[s] for s in open_)
        full = {s for s in open_ if unit * areas[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * areas[s]
            left -= targets[s]
        open_ = open_ - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def time_at(share: Column, schedule: Schedule) -> Column:
    """Training time at which ``share`` (0 to 1) of the schedule's integral is reached."""
    whole, done, time = area(schedule) or 1.0, 0.0, F.lit(1.0)
    steps = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        step = (t1 - t0) * (w0 + w1) / 2
        if step > 0:
            need = F.greatest(share * whole - F.lit(done), F.lit(0.0))
            slope = (w1 - w0) / (t1 - t0)
            # w0 * x + slope / 2 * x^2 = need, in the form that also holds for slope 0
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * need, F.lit(0.0)))
            steps.append((done + step, F.lit(t0) + F.when(need > 0, 2 * need / (F.lit(w0) + root)).otherwise(0.0)))
        done += step
    for end, at in reversed(steps):
        time = F.when(share * whole <= end, F.least(at, F.lit(1.0))).otherwise(time)
    return time


def _words() -> Column:
    return F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, schedules: list[Schedule], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Plan how many words the mix takes from each document and when.

    The mix holds ``share`` times the words of ``docs``. Sources, in code-point order with
    NULL last, use ``schedules`` in turn, repeating. Each source's documents are read in a
    fixed shuffled order, again from the start when they run out, until its target is
    reached; the last document is cut there. No source exceeds ``most`` times its size.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted), ``passes``
    (how often the document is started) and ``position`` (time of its first use, NULL if
    unused). Empty and NULL texts have size 0 and are never taken; an empty table gives an
    empty plan. Repeated rows are separate documents.
    """
    sized = materialise(docs.select("doc_id", F.col("source").cast("string").alias("source"), _words().alias("size")),
                        "document-sizes")
    return _plan(sized, schedules, share, most)


def _plan(sized: DataFrame, schedules: list[Schedule], share: float, most: float) -> DataFrame:
    spark = sized.sparkSession
    # One row per source: the list of sources is part of the mix's definition.
    found = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(found, key=lambda s: (s is None, s or ""))
    of = {s: i % len(schedules) for i, s in enumerate(order)}
    targets = fill_targets(found, {s: area(schedules[of[s]]) for s in order}, share * sum(found.values()), most)
    plan = spark.createDataFrame([(s, found[s], targets[s], of[s]) for s in order],
                                 "_source string, source_size long, target double, _schedule int")
    placed = running_totals(sized, ["source"], ["doc_id", "size"], "size", "_before")
    planned = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    wanted = F.floor("target")
    whole = F.floor(wanted / F.greatest("source_size", F.lit(1)))
    rest = wanted - whole * F.col("source_size")
    last = F.greatest(F.least(rest - F.col("_before"), F.col("size")), F.lit(0))
    used = F.col("size") > 0
    passes = F.when(used, whole + (last > 0).cast("long")).otherwise(0)
    return planned.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(used, whole * F.col("size") + last).otherwise(0).cast("long").alias("taken"),
        passes.cast("int").alias("passes"), "_before", "_schedule",
        F.when(passes > 0, _time(F.col("_before"), schedules)).alias("position"))


def _time(words: Column, schedules: list[Schedule]) -> Column:
    """Training time at which a source has given ``words`` words."""
    share = F.least(words / F.greatest("target", F.lit(1.0)), F.lit(1.0))
    time = F.lit(None).cast("double")
    for i, schedule in enumerate(schedules):
        time = F.when(F.col("_schedule") == i, time_at(share, schedule)).otherwise(time)
    return time


def in_training_order(plan: DataFrame) -> DataFrame:
    """The plan range-sorted by position, unused documents last."""
    return plan.drop("_before", "_schedule").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, schedules: list[Schedule], share: float = 1.5, most: float = 2.0,
                    time_col: str | None = None) -> DataFrame:
    """The documents of the mix in training order, with their columns as given.

    ``time_col`` names a column to add: the training time, 0 to 1, of each use.

    A document that the mix starts twice appears twice. Documents are not cut, so a source
    may exceed its target by the rest of one document.
    """
    plan = mix_sources(docs, schedules, share, most).where("passes > 0")
    again = F.transform(F.sequence(F.lit(0), F.col("passes") - 1),
                        lambda k: _time(F.col("_before") + k * F.col("source_size"), schedules))
    # Rows that repeat an id share out the uses planned for that id, one list each.
    uses = plan.groupBy(doc_key().alias("_used")).agg(F.collect_list(again).alias("_uses"))
    same_id = Window.partitionBy("_doc").orderBy("_size")
    rows = (docs.select(F.struct(*docs.columns).alias("_row"), doc_key().alias("_doc"), _words().alias("_size"))
            .where("_size > 0").withColumn("_nth", F.row_number().over(same_id)))
    # Stored before they are repeated and sorted, so that the texts are never in two shuffles at once.
    timed = materialise(rows.join(uses, F.col("_doc") == F.col("_used"))
                        .select("_row", F.get("_uses", F.col("_nth") - 1).alias("_times")), "timed-documents", "zstd")
    mixed = timed.select("_row", F.explode("_times").alias("_time")).orderBy("_time", "_row.doc_id")
    return mixed.select("_row.*", *([F.col("_time").alias(time_col)] if time_col else []))
