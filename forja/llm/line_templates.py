"""Recurring lines, and boilerplate lines found as log-like templates.

A line whose words occur in a second document is a repeat. Beyond that, tokens that carry a
digit are variable fields and count as one wildcard, so lines that differ only in dates,
numbers or addresses share a template. Fields of other words are found in a tree of fixed
depth: lines with the same number of tokens and the same leading tokens share a branch, and
there each line keeps the tokens that most lines of the branch have in their places, while
the others become wildcards. A template that recurs across enough documents is boilerplate,
provided that it has several fixed words: short sentences that begin alike, years and rows of
numbers are ordinary text. In each case the lines stay in the first document that has them and are dropped from the
others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forja.llm.common import WHITE, doc_key, materialise

# A whole token with a digit in it, between single spaces; possessive, so that long tokens are read once.
VARIABLE = r"(?<![^ ])[^0-9 ]*+[0-9][^ ]*+"
# Least share of a line's tokens that its template keeps.
FIXED = 0.6
# Fewest fixed words of a template.
WORDS = 3
WILD = "<*>"


def _key(text: str) -> Column:
    """96 bits that stand for a text."""
    return F.struct(F.hash(text).alias("a"), F.xxhash64(text).alias("b"))


def _beyond_first(lines: DataFrame, key: str, least: int) -> DataFrame:
    """``doc`` and ``line`` of the lines whose ``key`` is in ``least`` documents, but for the first.

    A missing id comes before all others.
    """
    no_id = F.max(F.col("doc").isNull())
    n_docs = F.count_distinct("doc") + no_id.cast("int")
    # Two documents differ at the ends, which needs no list of them.
    enough = (F.min("doc") < F.max("doc")) | (no_id & F.min("doc").isNotNull()) if least == 2 else n_docs >= least
    known = (lines.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_known"))
             .agg(F.when(~no_id, F.min("doc")).alias("_first"), enough.alias("_enough")).where("_enough"))
    return (lines.join(known, F.col(key) == F.col("_known")).where(~F.col("doc").eqNullSafe(F.col("_first")))
            .select("doc", "line"))


def _wildcards(text: str) -> Column:
    return ((F.length(text) - F.length(F.replace(F.col(text), F.lit(WILD)))) / len(WILD)).cast("int")


def _fixed_share(tokens: Column, wildcards: Column) -> Column:
    """How many words a line's template must keep."""
    return F.greatest(F.ceil(tokens * FIXED) - wildcards, F.lit(WORDS)).cast("int")


def word_templates(lines: DataFrame, least: int) -> DataFrame:
    """Templates ``(leaf, general)`` of the lines that vary in whole words.

    ``lines`` has ``branch``, ``leaf`` and ``masked``, the line with its numbers as wildcards.
    For each distinct line, tokens are ranked by how many distinct lines of the branch have
    them in the same place. The line keeps the best-ranked ``FIXED`` share and all that are as
    common as the last of these. A field's values are each rarer than the words around it, so
    all lines of a template keep the same tokens. Wildcards are no words to keep. Templates of fewer than ``least`` distinct
    lines are left out, and so are tokens that rare, which no such template can keep.
    """
    full = lines.groupBy(F.col("branch").alias("_branch")).count().where(F.col("count") >= least).select("_branch")
    # Grouped by line alone, so that a branch with much of the table can be split for the join.
    leaves = materialise(lines.join(full, F.col("branch") == F.col("_branch")).groupBy("leaf")
                         .agg(F.first("branch").alias("branch"), F.first("masked").alias("masked")), "branch-lines")
    tokens = (leaves.select("branch", "leaf", "masked", F.split("masked", " ").alias("_tokens"))
              .select("branch", "leaf", _fixed_share(F.size("_tokens"), _wildcards("masked")).alias("fixed"),
                      F.posexplode("_tokens").alias("at", "token")).where(F.col("token") != WILD)
              .select("leaf", "fixed", F.xxhash64("branch", "at", "token").alias("place")))
    common = tokens.groupBy(F.col("place").alias("_place")).count().where(F.col("count") >= least)
    ranked = (tokens.join(common, F.col("place") == F.col("_place")).groupBy("leaf", "fixed")
              .agg(F.sort_array(F.collect_list(F.struct("count", "place")), asc=False).alias("ranked"))
              .where(F.size("ranked") >= F.col("fixed"))
              .withColumn("last", F.element_at("ranked", F.col("fixed"))["count"]))
    kept = F.transform(F.filter("ranked", lambda t: t["count"] >= F.col("last")), lambda t: t["place"])
    found = materialise(ranked.select("leaf", F.xxhash64(F.array_sort(kept)).alias("general")), "word-templates")
    varied = found.groupBy(F.col("general").alias("_general")).count().where(F.col("count") >= least)
    return found.join(varied, F.col("general") == F.col("_general")).select("leaf", "general")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5, depth: int = 3) -> DataFrame:
    """Drop lines that an earlier document has, and boilerplate that varies in its fields.

    A line goes if a document with a smaller id has the same words, or if its template has three
    fixed words or more and occurs in at least ``min_docs`` documents of which this is not the
    first. Fields of words without digits are found behind the first ``depth - 1`` tokens, if at
    least ``min_docs`` different lines share the template.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` without the dropped lines,
    ``n_lines`` and ``n_dropped``. Blank lines are never dropped. A NULL text stays NULL and has
    no lines; an empty one has one blank line. Rows that repeat an id are one document.
    """
    lines = F.split(F.col("text").cast("string"), "\n")
    odd_space = F.col("_line").rlike(r"[\x09-\x0D]|\x20\x20|^\x20|\x20$")
    words = F.when(odd_space, F.trim(F.regexp_replace("_line", WHITE, " "))).otherwise(F.col("_line"))
    keyed = materialise(
        docs.select(F.col("doc_id").cast("long").alias("doc"), F.explode(F.array_distinct(lines)).alias("_line"))
        .select("doc", F.xxhash64("_line").alias("line"), words.alias("_words")).where("_words <> ''")
        .withColumn("_masked", F.when(F.col("_words").rlike("[0-9]"), F.regexp_replace("_words", VARIABLE, WILD)))
        .withColumn("masked", F.coalesce("_masked", "_words"))
        .withColumn("_tokens", 1 + F.length("masked") - F.length(F.replace("masked", F.lit(" "))))
        .select("doc", "line", _key("_words").alias("same"),
                F.when(F.col("_tokens") - _wildcards("_masked") >= WORDS, _key("_masked")).alias("template"),
                F.xxhash64("_tokens", F.substring_index("masked", " ", depth - 1)).alias("branch"),
                F.xxhash64("masked").alias("leaf"), "masked"), "lines")
    general = word_templates(keyed, min_docs).withColumnRenamed("leaf", "_leaf")
    varied = materialise(keyed.select("doc", "line", "leaf").join(general, F.col("leaf") == F.col("_leaf"))
                         .select("doc", "line", "general"), "varied-lines")
    gone = (_beyond_first(keyed, "same", 2).union(_beyond_first(keyed, "template", min_docs))
            .union(_beyond_first(varied, "general", min_docs))
            .groupBy(doc_key("doc").alias("_doc")).agg(F.collect_set("line").alias("_gone")))
    kept = F.when(F.col("_gone").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_gone", F.xxhash64(x))))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return (docs.select("doc_id", "text", doc_key().alias("_key")).join(gone, F.col("_key") == F.col("_doc"), "left")
            .select("doc_id", kept.alias("_kept"), F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"))
            .select("doc_id", F.array_join("_kept", "\n").alias("text"), "n_lines",
                    F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).alias("n_dropped")))
