"""Documents drawn so that the corpus comes to resemble a target text collection.

Runs of words are hashed into buckets by their CRC-32. Each text is read once: its words,
joined by single spaces, give a running CRC at every word's start and end. The CRC of any run
of words follows from two of these, since a CRC is linear over GF(2): shifting the earlier one
past the run's bytes and adding it to the later one cancels everything before the run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forja.llm.common import materialise

POLYNOMIAL = 0xEDB88320  # CRC-32, reflected
# Lower-case letters, digits and bytes beyond ASCII stay; A to Z become lower case; the rest separates words.
SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK = 1 << 20  # bytes of a text taken at a time


def _apply(matrix: list[int], value: int) -> int:
    """``value`` times a 32 by 32 bit matrix, given by its columns."""
    result = 0
    while value:
        result ^= matrix[(value & -value).bit_length() - 1]
        value &= value - 1
    return result


@cache
def shift_table(power: int) -> np.ndarray:
    """Four tables of 256 entries that move a CRC past ``2 ** power`` zero bytes."""
    if power == 0:
        matrix = [POLYNOMIAL, *[1 << i for i in range(31)]]  # past one bit
        for _ in range(3):
            matrix = [_apply(matrix, column) for column in matrix]
    else:
        before = shift_table(power - 1)
        half = [int(before[i // 8][1 << i % 8]) for i in range(32)]
        matrix = [_apply(half, column) for column in half]
    return np.array([[_apply(matrix, byte << at) for byte in range(256)] for at in (0, 8, 16, 24)], np.uint32)


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved past as many zero bytes as ``lengths`` says."""
    crc = crc.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        table, old = shift_table(power), crc[at]
        crc[at] = table[0][old & 255] ^ table[1][old >> 8 & 255] ^ table[2][old >> 16 & 255] ^ table[3][old >> 24]
    return crc


def _blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in blocks."""
    at = 0
    while at < len(text):
        end = at + BLOCK
        if end < len(text):
            end = text.find(b" ", end)
            end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def run_crcs(text: bytes, most: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """CRC-32s of all runs of 1 to ``most`` neighbouring words joined by spaces, in blocks, with
    the number of words in the block."""
    crc, length = 0, 0
    starts, places = np.zeros(0, np.uint32), np.zeros(0, np.int64)  # of the last words of the block before
    for words in _blocks(text.translate(SEPARATED)):
        if not words:
            continue
        # Running CRC after each word and after the space behind it.
        ends = np.fromiter(accumulate(words, lambda c, w: crc32(w, crc32(b" ", c)), initial=crc), np.uint32, len(words) + 1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = length + np.cumsum(sizes + 1)
        # Past the space: CRCs are stored inverted, and a byte is added before its shift.
        opened = ~shifted(~ends[:-1] ^ 32, np.ones(len(words), np.int64))
        starts, places = np.concatenate([starts, opened]), np.concatenate([places, stops - sizes])
        earlier = len(starts) - len(words)
        found = []
        for n in range(1, most + 1):
            first = max(0, earlier - n + 1)
            begin = slice(first, len(starts) - n + 1)
            last = slice(first + n - 1 - earlier, None)
            if begin.stop > begin.start:
                found.append(ends[1:][last] ^ shifted(starts[begin], stops[last] - places[begin]))
        crc, length = int(ends[-1]), int(stops[-1])
        kept = max(0, len(starts) - most + 1)
        starts, places = starts[kept:], places[kept:]
        yield len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, most: int, buckets: int) -> DataFrame:
    """Each text's runs by bucket: ``n_words``, ``n_features`` and the distinct ``buckets`` with
    their ``counts``. All other columns stay."""
    fields = [f for f in texts.schema.fields if f.name != "text"]
    kept = [f.name for f in fields]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields],
                        "n_words long, n_features long, buckets array<int>, counts array<long>"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = [], []
            for text in batch["text"]:
                words, numbers, times = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
                for n, crcs in run_crcs(text.as_py() or b"", most):
                    words += n
                    numbers, at = np.unique(np.concatenate([numbers, crcs % buckets]), return_inverse=True)
                    times = np.bincount(at, np.concatenate([times, np.ones(len(crcs))])).astype(np.int64)
                n_words.append(words)
                found.append((numbers, times))
            offsets = pa.array(np.cumsum([0, *[len(n) for n, _ in found]]), pa.int32())
            numbers, times = (np.concatenate(side) for side in zip(*found)) if found else ([], [])
            columns = [*[batch[c] for c in kept], pa.array(n_words, pa.int64()),
                       pa.array([int(t.sum()) for _, t in found], pa.int64()),
                       pa.ListArray.from_arrays(offsets, pa.array(numbers, pa.int32())),
                       pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "n_features", "buckets", "counts"])

    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count, schema)


def bucket_totals(counted: DataFrame, buckets: int) -> np.ndarray:
    """Runs in each bucket over all texts; each task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            numbers, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("buckets", "counts"))
            np.add.at(total, numbers, times)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled], pa.int64())], ["bucket", "n"])

    found = counted.select("buckets", "counts").mapInArrow(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():  # at most one row per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares of the target and the corpus."""
    s_all, t_all = (float(x.sum() + len(x)) for x in (corpus, target))
    return [math.floor(1000 * math.log((float(t) + 1) * s_all / ((float(s) + 1) * t_all))) for s, t in zip(corpus, target)]


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``key`` and ``seed`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, most: int = 1, buckets: int = 10_000, percent: int = 10,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, in proportion to how much likelier
    their words are in the ``target`` texts than in the corpus.

    Features are all runs of 1 to ``most`` words. A document's ``weight`` is the sum of its
    features' log ratios in thousandths, and its ``score`` adds Gumbel noise; the highest scores
    are drawn, ties to the smaller id. Only documents of ``min_words`` words or more take part.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, from 1 for the first drawn, NULL for those not drawn. NULL texts have no features,
    and documents without features weigh 0. Rows without an id share their noise and come last
    among ties; repeated rows are documents of their own. Either table may be empty.
    """
    own = materialise(bucket_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), most, buckets), "bucket-counts")
    gains = np.array(bucket_gains(bucket_totals(own, buckets),
                                  bucket_totals(bucket_counts(target.select("text"), most, buckets), buckets)), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("buckets", "counts"))
            sums = np.concatenate([[0], np.cumsum(gains[numbers] * times)])
            ends = np.cumsum([0, *batch["buckets"].value_lengths().to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_features"],
                                              pa.array(sums[ends[1:]] - sums[ends[:-1]], pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    scored = materialise(own.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                         .withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "scored-documents")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = numbered_in_order(able.select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .union(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long"))))


def numbered_in_order(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``: their place in ``order``, from 1.

    Rows are dealt by ranges and sorted there; each range starts where the ones before it end.
    """
    placed = materialise(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_at", 33)
    # One row per range.
    starts = placed.groupBy(part.alias("_range")).agg(F.count("*").alias("_n")).select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_start"))
    return (placed.join(starts, part == F.col("_range"))
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_at", "_range", "_start"))
