"""How far the words of each source stray from those of its language and of other sources.

Words are counted by factorisation: each task counts the chunks between white space of its
documents, every distinct chunk is cut into terms once for the whole corpus, and the terms are
joined back to the chunk counts. What is shuffled grows with the distinct chunks, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forja.llm.common import materialise

# Runs of letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCALE = 1_000_000_000
BLOCK = 32 << 20  # bytes of text whose chunks are counted together


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of up to ``BLOCK`` bytes of text at a time, and at least one."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = int(ends[at - 1]) if at else 0
            stop = max(int(np.searchsorted(ends, before + BLOCK - size, "right")), at + (not held))
            held.append(batch.slice(at, stop - at))
            size += int(ends[stop - 1]) - before if stop > at else 0
            at = stop
            if at < len(ends):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination starts in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def chunk_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Partial counts of each chunk by language and source: ``n`` occurrences in ``n_docs``
    documents, whose numbers are in ``docs`` if they are fewer than ``min_docs``.

    Documents of one source are brought together first, which leaves far fewer rows to join; a
    source of any size is split over tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            split = pc.ascii_split_whitespace(block["text"].combine_chunks().cast(pa.string()))
            words = pc.dictionary_encode(split.flatten())
            row = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
            lang, source = (block[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
            groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            chunk, group = words.indices.to_numpy(), groups[row]
            filled = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[chunk]
            chunk, group, row = chunk[filled], group[filled], row[filled]
            if not len(chunk):
                continue
            # Rows are in order already, and stay so among equal keys.
            key = group * len(words.dictionary) + chunk
            order = np.argsort(key, kind="stable")
            key, row = key[order], row[order]
            places = _runs(key, row)  # one per chunk and document
            first = _runs(key[places])  # one per chunk and group
            n_docs = np.diff(first, append=len(places))
            n = np.diff(places[first], append=len(key))
            few = n_docs < min_docs
            numbers = block["number"].to_numpy()[row[places[np.repeat(few, n_docs)]]]
            at = order[places[first]]
            owner = row[places[first]]
            offsets = np.concatenate([[0], np.cumsum(n_docs * few)])
            columns = {"lang": block["lang"].take(owner), "source": block["source"].take(owner),
                       "chunk": words.dictionary.take(chunk[at]), "n": pa.array(n, pa.int64()), "n_docs": pa.array(n_docs, pa.int64()),
                       "docs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(numbers, pa.int64()))}
            yield from pa.table(columns).to_batches(max_chunksize=50_000)

    return (docs.select(F.monotonically_increasing_id().alias("number"), "lang", "source", "text").hint("rebalance", "lang", "source")
            .mapInArrow(count, "lang string, source string, chunk string, n long, n_docs long, docs array<long>"))


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """The terms that ``min_docs`` documents of their language have: ``lang``, ``term``, ``n``
    occurrences, and ``source`` and ``counts``, the sources that have it with their occurrences."""
    counts = materialise(chunk_counts(docs, min_docs), "chunk-counts")
    term = F.explode(F.regexp_extract_all(F.translate("_chunk", UPPER, LOWER), F.lit(TERM), F.lit(0)))
    terms = materialise(counts.select(F.col("chunk").alias("_chunk")).distinct().select("_chunk", term.alias("term"))
                        .groupBy("_chunk", "term").agg(F.count("*").alias("_times")), "chunk-terms")
    # A document may have a term in several chunks, so chunk counts only bound the documents.
    found = (counts.join(terms.hint("shuffle_hash"), F.col("chunk") == F.col("_chunk"))
             .select("lang", "source", "term", (F.col("n") * F.col("_times")).alias("n"), "n_docs").repartition("lang", "term")
             .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.max("n_docs").alias("least"), F.sum("n_docs").alias("most"))
             .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("least").alias("least"), F.sum("most").alias("most"),
                                          F.collect_list(F.struct("source", "n")).alias("_all")))
    found = materialise(found.where(F.col("most") >= min_docs)
                        .select("lang", "term", "n", "least", "_all.source", F.col("_all.n").alias("counts")), "possible-terms")
    unsure = found.where(F.col("least") < min_docs).select(F.col("lang").alias("_lang"), F.col("term").alias("_term"))
    places = (terms.join(unsure, F.col("term") == F.col("_term"))
              .join(counts, (F.col("chunk") == F.col("_chunk")) & (F.col("lang") == F.col("_lang")))
              .select("_lang", "_term", F.explode("docs").alias("doc")))
    enough = places.groupBy("_lang", "_term").agg(F.count_distinct("doc").alias("_docs")).where(F.col("_docs") >= min_docs)
    proven = found.where(F.col("least") < min_docs).join(
        enough, (F.col("lang") == F.col("_lang")) & (F.col("term") == F.col("_term")), "left_semi")
    return materialise(found.where(F.col("least") >= min_docs).union(proven).drop("least"), "frequent-terms")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths: exact for any count."""
    above = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Chi-square-like distances of each source from others of its language, and its typical terms.

    Terms are runs of letters and non-ASCII characters, lower-cased from A to Z. A language keeps
    those in ``min_docs`` of its documents or more. A term's share of a source or language is
    smoothed by one occurrence and counted in billionths; the distance of a share p from q is
    (p-q)²/q, rounded down. All arithmetic is on whole numbers.

    Returns ``lang, source, part, item, value, rank``. Part 'pair' has each other source of the
    language with the distance summed over all kept terms. Part 'term' has the ``top`` terms that
    the source uses more than its language does, by distance. Ranks follow the value downwards,
    then the item in UTF-8 order.

    NULL text, language and source count as empty. Each row is a document, whatever its id. A
    source without kept terms still has its pairs, of distance 0 if the language keeps none. An
    empty table gives no rows.

    The result has all pairs of a language's sources, which bounds their number; totals by source
    are therefore sent to all tasks.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = frequent_terms(plain, min_docs)
    entries = kept.select("lang", F.explode(F.arrays_zip("source", "counts")).alias("e")).select("lang", "e.source", "e.counts")
    repeated = materialise(entries.groupBy("lang", "source", F.col("counts").alias("n")).agg(F.count("*").alias("times")), "repeated-counts")
    langs = kept.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    sums = repeated.groupBy(F.col("lang").alias("_sum_lang"), F.col("source").alias("_sum_source")).agg(
        F.sum(F.col("n") * F.col("times")).alias("total"), F.sum("times").alias("present"))
    groups = (plain.select("lang", "source").distinct().join(langs, F.col("lang") == F.col("_lang"), "left")
              .join(sums, (F.col("lang") == F.col("_sum_lang")) & (F.col("source") == F.col("_sum_source")), "left")
              .select("lang", "source", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total", "present", "terms", "lang_total")]))
    groups = materialise(groups, "source-totals")
    compared = materialise(compare_terms(kept, groups, top), "compared-terms")
    terms = compared.where("term IS NOT NULL").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    in_both = compared.where("term IS NULL").select("lang", "source", "other", "value")
    pairs = (_apart(repeated, groups).union(in_both).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def _apart(repeated: DataFrame, groups: DataFrame) -> DataFrame:
    """Parts of the distance of each source from each other one, as if no term were in both.

    Most terms are absent from most sources. What they add takes only how often each count occurs
    in a source; ``compare_terms`` corrects it by the terms that are in both.
    """
    groups = groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms")))
    own = groups.select("lang", "source", "present", "terms", F.col("total").alias("own_total"), F.col("absent").alias("p0"))
    other = groups.select(F.col("lang").alias("_lang"), F.col("source").alias("other"), F.col("present").alias("other_present"),
                          F.col("total").alias("other_total"), F.col("absent").alias("q0"))
    p0, q0 = F.col("p0"), F.col("q0")
    pairs = own.join(other, (F.col("lang") == F.col("_lang")) & (F.col("source") != F.col("other")))
    neither = (F.col("terms") - F.col("present") - F.col("other_present")) * _distance(p0, q0)
    found = [pairs.select("lang", "source", "other", neither.alias("value"))]
    for side, total in (("source", "own_total"), ("other", "other_total")):
        one = repeated.select(F.col("lang").alias("_in"), F.col("source").alias("_of"), "n", "times")
        share = _share(F.col("n"), F.col(total), F.col("terms"))
        value = _distance(share, q0) if side == "source" else _distance(p0, share)
        found.append(pairs.join(one, (F.col("lang") == F.col("_in")) & (F.col(side) == F.col("_of")))
                     .groupBy("lang", "source", "other").agg(F.sum(F.col("times") * value).alias("value")))
    return found[0].union(found[1]).union(found[2])


def compare_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Rows ``lang, source, term, other, value`` of two kinds: with a ``term``, its distance from
    the language where the source uses it more, less those that others of the same task rule out
    of the ``top``; and with an ``other`` source, what terms in both change in ``_apart``."""
    totals = groups.where("terms > 0").toPandas()
    lang_names, source_names = (pa.array(sorted(set(totals[c])), pa.string()) for c in ("lang", "source"))
    langs, sources = (pa.array(totals[c], pa.string()) for c in ("lang", "source"))
    terms = totals["terms"].to_numpy(np.int64)
    own, all_sources = (totals[c].to_numpy(np.int64) + terms for c in ("total", "lang_total"))

    def named(lang: pa.Array, source: pa.Array) -> np.ndarray:
        return pc.index_in(lang, lang_names).to_numpy().astype(np.int64) * len(source_names) + pc.index_in(source, source_names).to_numpy()

    names = named(langs, sources)
    by_name = np.argsort(names)

    def share(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """As ``_share``, three digits at a time, so that no product exceeds 64 bits."""
        found, rest = np.divmod(n + 1, whole)
        for _ in range(3):
            digits, rest = np.divmod(rest * 1000, whole)
            found = found * 1000 + digits
        return found + 1

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        absent = share(np.zeros(len(own), np.int64), own)
        for batch in batches:
            size = pc.list_value_length(batch["source"]).to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            group = by_name[np.searchsorted(names, named(batch["lang"].take(pa.array(row)), batch["source"].flatten()), sorter=by_name)]
            p = share(batch["counts"].flatten().to_numpy(), own[group])
            q = share(batch["n"].to_numpy()[row], all_sources[group])

            more = np.flatnonzero(p > q)
            value = distance(p[more], q[more])
            order = np.lexsort((-value, group[more]))
            first = _runs(group[more][order]) if len(order) else order
            length = np.diff(first, append=len(order))
            least = value[order][first + np.minimum(length, top) - 1]
            best = order[value[order] >= np.repeat(least, length)]
            at = more[best]
            yield _rows(langs.take(group[at]), sources.take(group[at]), batch["term"].take(row[at]), None, value[best])

            # Each entry beside the one ``step`` places on in its term's list, around the end.
            start, size = np.repeat(np.cumsum(size) - size, size), size[row]
            for step in range(1, int(size.max(initial=0))):
                a = np.flatnonzero(size > step)
                b = start[a] + (a - start[a] + step) % size[a]
                p0, q0 = absent[group[a]], absent[group[b]]
                value = distance(p[a], p[b]) - distance(p[a], q0) - distance(p0, p[b]) + distance(p0, q0)
                pair = group[a] * len(own) + group[b]
                order = np.argsort(pair, kind="stable")
                first = _runs(pair[order])
                a, b = np.divmod(pair[order][first], len(own))
                yield _rows(langs.take(a), sources.take(a), None, sources.take(b), np.add.reduceat(value[order], first))

    return kept.mapInArrow(compare, "lang string, source string, term string, other string, value long")


def _rows(lang: pa.Array, source: pa.Array, term: pa.Array | None, other: pa.Array | None, value: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(lang), pa.string())
    return pa.RecordBatch.from_arrays([lang, source, none if term is None else term, none if other is None else other,
                                       pa.array(value, pa.int64())], ["lang", "source", "term", "other", "value"])
