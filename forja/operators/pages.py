"""Assembly of document pages into document texts.

A page is a distinct (doc_id, page_no, text) row: exact copies count once. Pages are
joined in page_no order; several texts under one page number go in code-point order
(Spark orders strings by their UTF-8 bytes, which is code-point order), so the
result never depends on input order or partitioning.

The pages are hash-partitioned by doc_id once. The de-duplication and the per
document aggregation both reuse that partitioning, so all page text crosses the
network a single time. Each document's text is built inside one task: the output is
one value per document, so a document must fit in a task's memory. Jobs that only
need fixed-width chunks of documents use ``forja.operators.chunks.chunk_pieces``,
which never builds a document's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = "WITHIN GROUP (ORDER BY page_no, text)"


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages, clustered by document."""
    return pages.select("doc_id", "page_no", "text").repartition("doc_id").distinct()


def _ordered_join(value_sql: str, separator_sql: str) -> F.Column:
    return F.expr(f"listagg({value_sql}, {separator_sql}) {_ORDER}")


def assemble_pages_keep_empty(pages: DataFrame) -> DataFrame:
    """Page texts joined with one line feed between neighbours; empty pages keep their
    separator, NULL pages are skipped; documents with only NULL pages give no row."""
    return (distinct_pages(pages).where(F.col("text").isNotNull())
            .groupBy("doc_id").agg(_ordered_join("text", "'\\n'").alias("text")))


def assemble_pages_skip_empty(pages: DataFrame) -> DataFrame:
    """Each non-empty page followed by one line feed; a document without such pages
    gives ''."""
    piece = "CASE WHEN text <> '' THEN text || '\\n' END"
    return (distinct_pages(pages).groupBy("doc_id")
            .agg(F.coalesce(_ordered_join(piece, "''"), F.lit("")).alias("text")))


def assemble_pages_plain(pages: DataFrame) -> DataFrame:
    """Page texts concatenated with nothing between them; NULL pages skipped."""
    return (distinct_pages(pages).groupBy("doc_id")
            .agg(F.coalesce(_ordered_join("text", "''"), F.lit("")).alias("text")))


def page_range_text(pages: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Text of pages ``start`` to ``stop`` (1-based, inclusive, either optional),
    concatenated without separator. Bounds beyond a document are not an error;
    documents without a page in the range give no row."""
    selected = pages
    if start is not None:
        selected = selected.where(F.col("page_no") >= start)
    if stop is not None:
        selected = selected.where(F.col("page_no") <= stop)
    return assemble_pages_plain(selected)
