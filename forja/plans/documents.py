"""Document preparation for speech synthesis: page assembly, cleaning, chunking, and
joining the synthesised audio back into one file per document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.functions import text as T
from forja.operators import audio, chunks
from forja.operators import pages as pages_op
from forja.session import checkpoint_root, work_path
from forja.tables import read_table

WATERMARK_MARKER = "Licenciado para"
FULL_WIDTH = 3000
LIGHT_WIDTH = 5000

# DuckDB SQL stating some of the document jobs over the raw tables.
# White space as a RE2 class: the Unicode White_Space characters plus U+001C-U+001F.
_RE2_WS = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
# Distinct pages of each document, in page order then text order.
_DISTINCT_PAGES = "(SELECT DISTINCT doc_id, page_no, text FROM paginas)"

# Pages joined with a line feed between neighbours, NULL pages skipped.
ASSEMBLED_PAGES_KEEP_EMPTY_SQL = f"""
SELECT doc_id, string_agg(text, chr(10) ORDER BY page_no, text) AS text
FROM {_DISTINCT_PAGES} WHERE text IS NOT NULL GROUP BY doc_id
"""

# Non-empty pages, each followed by a line feed; '' when there are none.
ASSEMBLED_PAGES_SKIP_EMPTY_SQL = f"""
SELECT doc_id, coalesce(string_agg(CASE WHEN text <> '' THEN text || chr(10) END, '' ORDER BY page_no, text), '')
       AS text
FROM {_DISTINCT_PAGES} GROUP BY doc_id
"""

# Page texts concatenated without separator; '' for documents with only NULL pages.
ASSEMBLED_PAGES_PLAIN_SQL = f"""
SELECT doc_id, coalesce(string_agg(text, '' ORDER BY page_no, text), '') AS text
FROM {_DISTINCT_PAGES} GROUP BY doc_id
"""

# Pages 3 to 10 concatenated without separator.
PAGE_RANGE_3_10_SQL = f"""
SELECT doc_id, coalesce(string_agg(text, '' ORDER BY page_no, text), '') AS text
FROM {_DISTINCT_PAGES} WHERE page_no BETWEEN 3 AND 10 GROUP BY doc_id
"""

# 3,000-code-point chunks of every non-empty document text.
DOCUMENT_CHUNKS_3000_SQL = """
SELECT doc_id, CAST(k AS INTEGER) AS chunk_no, substring(text, k * 3000 + 1, 3000) AS text
FROM (SELECT doc_id, text, unnest(range(0, CAST(ceil(length(text) / 3000.0) AS BIGINT))) AS k
      FROM documents WHERE length(text) > 0)
"""

# Page text with ASCII white-space runs collapsed to one space.
COLLAPSED_SPACES_SQL = """
SELECT doc_id, page_no, regexp_replace(text, '[ \\t\\n\\x0b\\f\\r]+', ' ', 'g') AS text FROM paginas
"""

# Page text with dot runs reduced to one dot.
COLLAPSED_DOTS_SQL = """
SELECT doc_id, page_no, regexp_replace(text, '\\.{2,}', '.', 'g') AS text FROM paginas
"""

# Page text with white-space runs collapsed and the ends stripped.
NORMALIZED_WHITE_SPACE_SQL = f"""
SELECT doc_id, page_no, trim(regexp_replace(text, '{_RE2_WS}+', ' ', 'g'), ' ') AS text FROM paginas
"""

# Non-white-space as a RE2 class.
_RE2_NOT_WS = "[^" + _RE2_WS[1:]


def _clean_sql(x: str) -> str:
    """DuckDB expression for the five cleaning steps of ``clean_for_speech``."""
    emails = f"regexp_replace({x}, '(^|{_RE2_WS}){_RE2_NOT_WS}+@{_RE2_NOT_WS}+', '\\1', 'g')"
    ips = f"regexp_replace({emails}, 'IP:{_RE2_WS}*\\p{{Nd}}+\\.\\p{{Nd}}+\\.\\p{{Nd}}+\\.\\p{{Nd}}+', '', 'g')"
    marker = f"regexp_replace({ips}, 'Licenciado para[^\\n]*', '', 'g')"
    dots = f"regexp_replace({marker}, '\\.{{2,}}', '.', 'g')"
    return f"trim(regexp_replace({dots}, '{_RE2_WS}+', ' ', 'g'), ' ')"


# Page text without e-mail-like tokens.
STRIPPED_EMAILS_SQL = f"""
SELECT doc_id, page_no, regexp_replace(text, '(^|{_RE2_WS}){_RE2_NOT_WS}+@{_RE2_NOT_WS}+', '\\1', 'g') AS text
FROM paginas
"""

# Page text without 'IP:'-labelled dotted addresses.
STRIPPED_LABELLED_IPS_SQL = f"""
SELECT doc_id, page_no,
       regexp_replace(text, 'IP:{_RE2_WS}*\\p{{Nd}}+\\.\\p{{Nd}}+\\.\\p{{Nd}}+\\.\\p{{Nd}}+', '', 'g') AS text
FROM paginas
"""

# Page text without the watermark marker and the rest of its line.
STRIPPED_MARKER_SQL = """
SELECT doc_id, page_no, regexp_replace(text, 'Licenciado para[^\\n]*', '', 'g') AS text FROM paginas
"""

# Assembled documents (line feed between pages) cleaned for speech.
CLEANED_DOCUMENTS_SQL = f"""
SELECT doc_id, {_clean_sql("text")} AS text FROM ({ASSEMBLED_PAGES_KEEP_EMPTY_SQL})
"""

# Cleaned documents cut into 3,000-code-point chunks.
FULL_CHUNKS_SQL = f"""
SELECT doc_id, CAST(k AS INTEGER) AS chunk_no, substring(text, k * 3000 + 1, 3000) AS text
FROM (SELECT doc_id, text, unnest(range(0, CAST(ceil(length(text) / 3000.0) AS BIGINT))) AS k
      FROM ({CLEANED_DOCUMENTS_SQL}) WHERE length(text) > 0)
"""

# Non-empty pages with a line feed after each, line feeds turned into spaces, ends
# stripped, cut into 5,000-code-point chunks.
LIGHT_CHUNKS_SQL = f"""
SELECT doc_id, CAST(k AS INTEGER) AS chunk_no, substring(text, k * 5000 + 1, 5000) AS text
FROM (SELECT doc_id, text, unnest(range(0, CAST(ceil(length(text) / 5000.0) AS BIGINT))) AS k
      FROM (SELECT doc_id, regexp_replace(replace(text, chr(10), ' '), '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS text
            FROM ({ASSEMBLED_PAGES_SKIP_EMPTY_SQL}))
      WHERE length(text) > 0)
"""

# Page text with line feeds turned into spaces and the ends stripped.
FLATTENED_NEWLINES_SQL = f"""
SELECT doc_id, page_no, regexp_replace(replace(text, chr(10), ' '), '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS text
FROM paginas
"""


def _per_page(spark: SparkSession, tables_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a text function to every page row (a narrow projection, no shuffle)."""
    return read_table(spark, tables_dir, "paginas").select("doc_id", "page_no", fn(F.col("text")).alias("text"))


def collapse_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text with each ASCII white-space run replaced by one space, untrimmed."""
    return _per_page(spark, tables_dir, T.collapse_spaces)


def flatten_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text with line feeds turned into spaces and the ends stripped."""
    return _per_page(spark, tables_dir, T.flatten_newlines)


def strip_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text without e-mail-like tokens."""
    return _per_page(spark, tables_dir, T.strip_emails)


def strip_labelled_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text without 'IP:'-labelled dotted addresses."""
    return _per_page(spark, tables_dir, T.strip_labelled_ips)


def strip_marker_to_eol(spark: SparkSession, tables_dir: str, marker: str = WATERMARK_MARKER) -> DataFrame:
    """Page text without the watermark marker and the rest of its line."""
    return _per_page(spark, tables_dir, lambda c: T.strip_marker_to_eol(c, marker))


def collapse_dots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text with dot runs reduced to one dot."""
    return _per_page(spark, tables_dir, T.collapse_dots)


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text with white-space runs collapsed and the ends stripped."""
    return _per_page(spark, tables_dir, T.normalize_white_space)


def assemble_pages_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with pages joined by line feeds, empty pages kept."""
    return pages_op.assemble_pages_keep_empty(read_table(spark, tables_dir, "paginas"))


def assemble_pages_skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with each non-empty page followed by a line feed."""
    return pages_op.assemble_pages_skip_empty(read_table(spark, tables_dir, "paginas"))


def assemble_pages_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with page texts concatenated without separator."""
    return pages_op.assemble_pages_plain(read_table(spark, tables_dir, "paginas"))


def filter_page_range(spark: SparkSession, tables_dir: str, start: int | None = 3,
                      stop: int | None = 10) -> DataFrame:
    """Each document's text for pages ``start`` to ``stop`` (1-based, inclusive)."""
    return pages_op.page_range_text(read_table(spark, tables_dir, "paginas"), start, stop)


def clean_document_texts(documents: DataFrame, marker: str = WATERMARK_MARKER) -> DataFrame:
    """Apply the five cleaning steps to each document's text."""
    return documents.select("doc_id", T.clean_for_speech(F.col("text"), marker).alias("text"))


def clean_documents(spark: SparkSession, tables_dir: str, marker: str = WATERMARK_MARKER) -> DataFrame:
    """Assembled documents cleaned for speech.

    Each document's text is one output value, so it is assembled and cleaned in one
    task; that needs one shuffle of the page text. ``clean_documents_from_pages``
    spreads the cleaning over page tasks instead, at the cost of a checkpoint of the
    cleaned pages, which pays off only for documents with very many pages.
    """
    return clean_document_texts(assemble_pages_keep_empty(spark, tables_dir), marker)


def cleaned_page_pieces(paginas: DataFrame, marker: str = WATERMARK_MARKER) -> DataFrame:
    """Each distinct non-NULL page cleaned on its own, as a piece of its document.

    Every cleaning step stays within a line except one: an 'IP:' label at the very
    end of a page whose address starts the next page. So the cleaned document is the
    cleaned pages (white space collapsed, ends stripped) joined by single spaces:
    each non-empty cleaned page becomes the piece ' ' + text, and the document is the
    pieces in page order without its first character. Pages ending in such a label
    are flagged (``exclude``); their documents must be cleaned whole.

    The pieces feed several consumers, so they are checkpointed (to the session's
    checkpoint folder): the regular expressions run once per page, and the
    checkpoint keeps the clustering by (document, block).
    """
    pages = paginas.select("doc_id", "page_no", "text").where(F.col("text").isNotNull())
    split_label = T.strip_emails(F.col("text")).rlike(f"IP:{T.WS}*\\z")
    cleaned_text = T.clean_for_speech(F.col("text"), marker)
    checkpoint_root(paginas.sparkSession)
    return chunks.with_blocks(pages).select(
        "doc_id", "page_no", "_block", F.col("text").alias("tie"), split_label.alias("exclude"),
        F.when(cleaned_text != "", F.concat(F.lit(" "), cleaned_text)).otherwise(F.lit("")).alias("piece"),
    ).checkpoint(eager=True)


def _whole_document_pages(cleaned: DataFrame) -> DataFrame | None:
    """Raw pages of the documents that must be cleaned whole, or None if there are none."""
    if cleaned.where("exclude").isEmpty():
        return None
    whole_docs = cleaned.where("exclude").select("doc_id").distinct()
    return cleaned.join(whole_docs, "doc_id", "left_semi").select("doc_id", "page_no", F.col("tie").alias("text"))


def full_chunks(paginas: DataFrame, marker: str = WATERMARK_MARKER, width: int = FULL_WIDTH) -> DataFrame:
    """Pages -> cleaned document text (pages joined by line feeds) -> chunks.

    Chunks are cut from the cleaned pages' pieces without building the document text
    (see ``cleaned_page_pieces``); documents flagged there are cleaned whole instead.
    """
    cleaned = cleaned_page_pieces(paginas, marker)
    by_page = chunks.chunk_pieces(cleaned, width, skip_leading=1)
    whole = _whole_document_pages(cleaned)
    if whole is None:
        return by_page
    by_doc = chunks.chunk_text(clean_document_texts(pages_op.assemble_pages_keep_empty(whole), marker), width)
    return by_page.unionByName(by_doc)


def clean_documents_from_pages(paginas: DataFrame, marker: str = WATERMARK_MARKER) -> DataFrame:
    """Assembled documents cleaned for speech, with the cleaning done page by page.

    Gives the same rows as cleaning whole documents. The regular expressions run per
    page, spread over many tasks; only the final concatenation of each document's
    cleaned pieces happens per document.
    """
    cleaned = cleaned_page_pieces(paginas, marker)
    whole = _whole_document_pages(cleaned)
    pieces = cleaned if whole is None else cleaned.join(whole.select("doc_id").distinct(), "doc_id", "left_anti")
    joined = pieces.groupBy("doc_id").agg(
        F.expr("listagg(piece, '') WITHIN GROUP (ORDER BY page_no, tie)").alias("text"))
    by_page = joined.select("doc_id", F.expr("substr(text, 2)").alias("text"))
    if whole is None:
        return by_page
    return by_page.unionByName(clean_document_texts(pages_op.assemble_pages_keep_empty(whole), marker))


def light_chunks(paginas: DataFrame, width: int = LIGHT_WIDTH) -> DataFrame:
    """Pages -> non-empty pages, each followed by a line feed -> line feeds turned
    into spaces and the ends stripped -> chunks.

    Each page contributes its text with line feeds replaced and one trailing space;
    the stripped range runs from the first to the last non-white-space character of
    the whole sequence. Chunks are cut from the pages' pieces directly.
    """
    pages = chunks.with_blocks(paginas.select("doc_id", "page_no", "text")) \
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
    pieces = pages.select("doc_id", "page_no", "_block", F.col("text").alias("tie"),
                          F.concat(F.translate(F.col("text"), "\n", " "), F.lit(" ")).alias("piece"))
    return chunks.chunk_pieces(pieces, width, strip=T.WS)


def _write_chunks(spark: SparkSession, frame: DataFrame, name: str, target: str | None) -> DataFrame:
    path = target or work_path(spark, name)
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_chunks_full(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Cleaned, numbered 3,000-code-point chunks, written as a chunk table."""
    return _write_chunks(spark, full_chunks(read_table(spark, tables_dir, "paginas")),
                         "chunks_full", target)


def prepare_chunks_light(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Lightly cleaned, numbered 5,000-code-point chunks, written as a chunk table."""
    return _write_chunks(spark, light_chunks(read_table(spark, tables_dir, "paginas")),
                         "chunks_light", target)


def chunk_text(spark: SparkSession, tables_dir: str, width: int = FULL_WIDTH) -> DataFrame:
    """Fixed-width chunks of every document in the ``documents`` table."""
    return chunks.chunk_text(read_table(spark, tables_dir, "documents").select("doc_id", "text"), width)


def join_audio_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One WAV file per document from its audio segments in chunk order."""
    return audio.join_audio_segments(read_table(spark, tables_dir, "segmentos_audio"))


def unreadable_audio_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of join_audio_segments: NULL or incomplete segments."""
    return audio.unreadable_segments(read_table(spark, tables_dir, "segmentos_audio"))
