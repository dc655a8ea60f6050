"""Fixed-width chunking of texts.

``chunk_text`` cuts texts that are already one value per row. ``chunk_pieces`` cuts
the concatenation of many ordered pieces (the pages of a document) without ever
building that concatenation: each piece gets its global offset from two-level
prefix sums, is cut at chunk boundaries, and the parts are regrouped by
(document, chunk). No task ever holds more than one chunk's text of a document,
and the only window over a whole document runs over its page blocks, not its pages,
so a very large document is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forja.functions.text import fixed_width_pieces

# Pages per block for the two-level prefix sums.
BLOCK_PAGES = 64


def chunk_text(docs: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per ``width``-code-point chunk, numbered from 0.

    Boundaries ignore words and lines; concatenating a document's chunks in order
    gives its text back. Empty and NULL texts give no rows. This is a narrow
    transformation: no shuffle.
    """
    return docs.select(
        F.col(key),
        F.posexplode(fixed_width_pieces(F.col(text), width)).alias("chunk_no", text),
    ).select(F.col(key), F.col("chunk_no").cast("int").alias("chunk_no"), F.col(text))


def page_block(page_no: Column) -> Column:
    """The block of a page number for the two-level prefix sums."""
    return F.floor(page_no / BLOCK_PAGES)


def cluster_by_block(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Distinct rows clustered by (document, ``_block``).

    The block is among the distinct columns, so the de-duplication and every later
    window, aggregate or join by (document, block) share this one shuffle; and all
    consumers of the result read the same exchange, which adaptive execution reuses.
    """
    return rows.repartition(key, "_block").distinct()


def with_blocks(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Distinct pages with their page block, clustered by (document, block)."""
    return cluster_by_block(pages.withColumn("_block", page_block(F.col("page_no"))), key)


def chunk_pieces(pieces: DataFrame, width: int, key: str = "doc_id", skip_leading: int = 0,
                 strip: str | None = None) -> DataFrame:
    """Chunks of each document's pieces concatenated in (page_no, tie) order.

    ``pieces`` has ``key``, ``page_no``, ``_block`` (see ``with_blocks``), ``tie`` and
    ``piece``, and may have a boolean ``exclude`` column: documents with any excluded
    piece give no chunks here. The kept range of the concatenation is either
    everything after its first ``skip_leading`` characters, or, with ``strip`` (a
    character class), everything between the first and the last character outside
    that class.
    """
    parts = pieces.withColumn("_len", F.length("piece"))
    if "exclude" not in parts.columns:
        parts = parts.withColumn("exclude", F.lit(False))
    in_block = Window.partitionBy(key, "_block").orderBy("page_no", "tie") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("_in_block", F.sum("_len").over(in_block) - F.col("_len"))
    aggs = [F.sum("_len").alias("_blen"), F.max("exclude").alias("_bexcl")]
    if strip is not None:
        lead = F.length(F.regexp_extract(F.col("piece"), f"\\A{strip}*", 0))
        trail = F.length(F.regexp_extract(F.col("piece"), f"(?<!{strip}){strip}*\\z", 0))
        parts = parts.withColumns({"_lead": lead, "_trail": trail})
        solid = F.col("_lead") < F.col("_len")
        aggs += [F.min(F.when(solid, F.col("_in_block") + F.col("_lead"))).alias("_blo"),
                 F.max(F.when(solid, F.col("_in_block") + F.col("_len") - F.col("_trail"))).alias("_bhi")]
    blocks = parts.groupBy(key, "_block").agg(*aggs)
    doc = Window.partitionBy(key)
    before = doc.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bstart = F.sum("_blen").over(before) - F.col("_blen")
    blocks = blocks.withColumns({"_bstart": bstart, "_excl": F.max("_bexcl").over(doc)})
    if strip is None:
        blocks = blocks.withColumns({"_lo": F.lit(skip_leading).cast("bigint"),
                                     "_hi": F.sum("_blen").over(doc)})
    else:
        blocks = blocks.withColumns({"_lo": F.min(F.col("_bstart") + F.col("_blo")).over(doc),
                                     "_hi": F.max(F.col("_bstart") + F.col("_bhi")).over(doc)})
    blocks = blocks.where(~F.col("_excl") & F.col("_lo").isNotNull()) \
        .select(key, "_block", "_bstart", "_lo", "_hi")
    positioned = parts.join(blocks, [key, "_block"]) \
        .withColumn("_start", F.col("_bstart") + F.col("_in_block"))
    return cut_positioned(positioned, width, key)


def cut_positioned(parts: DataFrame, width: int, key: str = "doc_id") -> DataFrame:
    """Cut positioned pieces into chunks of the kept range ``[_lo, _hi)``.

    ``parts`` needs ``piece``, ``_start`` (global offset), ``_len``, ``_lo`` and ``_hi``.
    Chunk k covers offsets ``_lo + k*width`` up to ``_lo + (k+1)*width``.
    """
    s = F.greatest(F.col("_start"), F.col("_lo"))
    e = F.least(F.col("_start") + F.col("_len"), F.col("_hi"))
    kept = parts.withColumns({"_s": s, "_e": e}).where(F.col("_s") < F.col("_e"))
    first = F.floor((F.col("_s") - F.col("_lo")) / width)
    last = F.floor((F.col("_e") - 1 - F.col("_lo")) / width)
    exploded = kept.withColumn("chunk_no", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col("_s"), F.col("_lo") + F.col("chunk_no") * width) - F.col("_start")
    hi = F.least(F.col("_e"), F.col("_lo") + (F.col("chunk_no") + 1) * width) - F.col("_start")
    cut = exploded.withColumn("_part", F.substring(F.col("piece"), lo + 1, hi - lo))
    return (cut.groupBy(key, "chunk_no")
            .agg(F.expr("listagg(_part, '') WITHIN GROUP (ORDER BY _start)").alias("text"))
            .select(key, F.col("chunk_no").cast("int").alias("chunk_no"), "text"))
