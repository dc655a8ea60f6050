"""Removal of repeated passages by blockwise suffix sorting over a difference cover.

A passage is a string of ``LENGTH`` bytes. Sorting all suffixes of a corpus to find repeated
ones would take many times its size, so only suffixes that can repeat are sorted. Positions
whose remainder modulo 57 lies in a difference cover are a sample with one property: wherever
two equal passages lie, some position at the same place in both is in the sample. The sampled
strings are ranked first, as unique or repeated, into a filter of fixed size; a suffix
without a repeated sample near its start is unique. The others are dealt into buckets by the
smallest string hash near their start, which equal passages share and neighbours mostly
share too, so that runs of suffixes travel as one piece of text. Buckets are sorted one after
the other. A large corpus is taken in blocks of sample ranks, one pass each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.llm.common import materialise

LENGTH = 100
# Every difference modulo 57 is the difference of two of these.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
SAMPLE = LENGTH - PERIOD + 1     # bytes of a sampled string, so that it lies inside the passage

PIECE = 1 << 20          # text positions taken from a long document at a time
CHUNK = 1 << 20          # bytes a task hashes at a time
FILTER_BITS = 28         # the filter has 2**28 bits, 32 MB
BLOCK_BYTES = 200 << 30  # text per pass over the corpus
BUCKET_SAMPLES = 1 << 21
NO_ID = -(1 << 63)

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class Hashes:
    """Hashes of all strings of any one length in a text."""

    def __init__(self, text: np.ndarray) -> None:
        up, self.down = _powers(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        h = (self.sums[length:] - self.sums[:n]) * self.down[:n]
        h ^= h >> np.uint64(32)
        h *= MIX
        h ^= h >> np.uint64(29)
        return h * MIX


def _chunks(batches: Iterator[pa.RecordBatch], sizes: tuple[int, int]) -> Iterator[tuple]:
    """Pieces of documents, joined: their text and, by piece, id, mark, offset, begin and length."""
    (span, chunk), held, size = sizes, [], 0
    for rows in batches:
        for doc_id, mark, text in zip(rows["doc_id"].to_pylist(), rows["mark"].to_pylist(), rows["text"]):
            body = text.as_buffer()
            for at in range(0, max(0, len(body) - LENGTH + 1), span):
                held.append((NO_ID if doc_id is None else doc_id, mark, at, bytes(body[at:at + span + LENGTH - 1])))
                size += len(held[-1][3])
                if size >= chunk:
                    yield _join(held)
                    held, size = [], 0
    if held:
        yield _join(held)


def _join(held: list[tuple]) -> tuple:
    held.sort(key=lambda p: p[:3])
    ids, marks, offsets = (np.array([p[i] for p in held], np.int64) for i in (0, 1, 2))
    lengths = np.array([len(p[3]) for p in held], np.int64)
    return np.frombuffer(b"".join(p[3] for p in held), np.uint8), ids, marks, offsets, np.cumsum(lengths) - lengths, lengths


def _numbers(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Documents numbered in their order: by id, then by mark."""
    order = np.lexsort((marks, ids))
    new = np.r_[False, (ids[order][1:] != ids[order][:-1]) | (marks[order][1:] != marks[order][:-1])][:len(ids)]
    numbers = np.empty(len(ids), np.int32)
    numbers[order] = np.cumsum(new)
    return numbers


def _places(begins: np.ndarray, lengths: np.ndarray, string: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and position of every string of the given length that lies within one piece."""
    n = lengths - string + 1
    piece = np.repeat(np.arange(len(n)), n)
    return piece, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins, n)


def _sampled(offsets: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the cover sample."""
    piece, at = _places(begins, lengths, SAMPLE)
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True
    return at[cover[(at - begins[piece] + offsets[piece]) % PERIOD]]


def _sample_rows(bits: int, block: int, blocks: int, sizes: tuple[int, int]):
    """Sampled hashes of a block by bucket, at most two of each: two are enough to be repeated.

    Where pieces of a long document overlap, strings count twice; the sort tells them apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, _, _, offsets, begins, lengths in _chunks(batches, sizes):
            found = np.sort(_in_block(Hashes(text).of(SAMPLE)[_sampled(offsets, begins, lengths)], block, blocks))
            found = found[np.r_[True, True, found[2:] != found[:-2]][:len(found)]]
            bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(found) else np.empty(0, int)
            # The bucket gives the first bits; six more bytes tell the strings of a bucket apart.
            short = (found << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6]
            parts = [short[a:b].tobytes() for a, b in zip(cuts, np.r_[cuts[1:], len(found)].astype(int))]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts], pa.int64()), pa.array(parts, pa.binary())], ["bucket", "hashes"])

    return run


def _in_block(hashes: np.ndarray, block: int, blocks: int) -> np.ndarray:
    return hashes if blocks == 1 else hashes[hashes % np.uint64(blocks) == np.uint64(block)]


def _marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word of the filter that stands for each hash, and the four bits it sets there."""
    shift = 64 - (FILTER_BITS - 6)
    marks = np.zeros(len(hashes), np.uint64)
    for i in range(1, 5):
        marks |= np.uint64(1) << ((hashes >> np.uint64(shift - 6 * i)) & np.uint64(63))
    return (hashes >> np.uint64(shift)).astype(np.int64), marks


def _repeated(bits: int):
    """Filter words for the hashes that a bucket holds more than once; rows come by bucket."""

    def positions(bucket: int, parts: list[bytes]) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
        wide = np.zeros((len(rows), 8), np.uint8)
        wide[:, :6] = rows
        found = np.sort(wide.view(">u8").ravel().astype(np.uint64))
        twice = np.unique(found[1:][found[1:] == found[:-1]])
        word, marks = _marks((np.uint64(bucket) << np.uint64(64 - bits)) | (twice >> np.uint64(bits)))
        words, at = np.unique(word, return_inverse=True)
        values = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(values, at, marks)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(values.view(np.int64))], ["word", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for rows in batches:
            for bucket, hashes in zip(rows["bucket"].to_pylist(), rows["hashes"].to_pylist()):
                if bucket != now and parts:
                    yield positions(now, parts)
                    parts = []
                now = bucket
                parts.append(hashes)
        if parts:
            yield positions(now, parts)

    return run


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive positions that agree in ``same``."""
    if not len(at):
        return at, at
    new = np.r_[True, at[1:] != at[:-1] + 1]
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.r_[first, len(at)])


_FOUND = "anchor long, doc_id long, mark long, start long, n long, body binary"


def _found(anchor, doc_id, mark, start, n, body) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*[pa.array(c, pa.int64()) for c in (anchor, doc_id, mark, start, n)], pa.array(body, pa.binary())],
        ["anchor", "doc_id", "mark", "start", "n", "body"])


def _later(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray, bucket: np.ndarray | None = None) -> np.ndarray:
    """Which passages have an equal one before them. Rows come in order of document and start."""
    order = np.argsort(hashes, kind="stable") if bucket is None else np.lexsort((start, doc, hashes, bucket))
    ranked = hashes[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if bucket is not None:
        new[1:] |= bucket[order][1:] != bucket[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _suspects(filter_words, block: int, blocks: int, sizes: tuple[int, int]):
    """Repeats within a chunk, and the text of suffixes that may repeat elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = filter_words.value
        for text, ids, doc_marks, offsets, begins, lengths in _chunks(batches, sizes):
            hashes = Hashes(text)
            short = hashes.of(SAMPLE)
            sample = _sampled(offsets, begins, lengths)
            if blocks > 1:
                sample = sample[short[sample] % np.uint64(blocks) == np.uint64(block)]
            word, marks = _marks(short[sample])
            hit = words[word] & marks == marks
            count = np.zeros(len(text) + 1, np.int32)
            count[sample[hit] + 1] = 1
            count = np.cumsum(count, dtype=np.int32)
            piece, at = _places(begins, lengths, LENGTH)
            suspect = count[at + PERIOD] > count[at]
            piece, at = piece[suspect], at[suspect]
            if not len(at):
                continue
            doc, start = _numbers(ids, doc_marks)[piece], at - begins[piece] + offsets[piece]
            later = _later(hashes.of(LENGTH)[at], doc, start)
            first, n = _runs(start[later], doc[later])
            of = piece[later][first]
            yield _found([None] * len(first), ids[of], doc_marks[of], start[later][first], n, [None] * len(first))
            low = short  # smallest string hash among the PERIOD positions from each suffix's start
            for step in (1, 2, 4, 8, 16):
                low = np.minimum(low[:-step], low[step:])
            at, piece, start = at[~later], piece[~later], start[~later]
            anchor = np.minimum(low[at], low[at + PERIOD - 32]).view(np.int64)
            first, n = _runs(at, anchor)  # places in the chunk, where pieces lie apart
            raw = text.tobytes()
            bodies = [raw[a:a + k + LENGTH - 1] for a, k in zip(at[first].tolist(), n.tolist())]
            for i in range(0, len(first), 50_000):
                part = slice(i, i + 50_000)
                of = piece[first[part]]
                yield _found(anchor[first[part]], ids[of], doc_marks[of], start[first[part]], n[part], bodies[part])

    return run


def _sort_buckets(chunk: int):
    """Repeats among the suffixes of each bucket; rows come by bucket."""

    def repeats(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        bodies = rows["body"].to_pylist()
        lengths = np.array([len(b) for b in bodies], np.int64)
        begins = np.cumsum(lengths) - lengths
        piece, at = _places(begins, lengths, LENGTH)
        ids, marks = rows["doc_id"].to_numpy(), rows["mark"].to_numpy()
        doc = _numbers(ids, marks)[piece]
        start = rows["start"].to_numpy()[piece] + at - begins[piece]
        hashes = Hashes(np.frombuffer(b"".join(bodies), np.uint8)).of(LENGTH)[at]
        later = _later(hashes, doc, start, rows["anchor"].to_numpy()[piece])
        first, n = _runs(start[later], doc[later])
        of = piece[later][first]
        return _found([None] * len(first), ids[of], marks[of], start[later][first], n, [None] * len(first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in batches:
            for at in range(0, rows.num_rows, 5_000):
                part = rows.slice(at, 5_000)
                anchors = part["anchor"].to_numpy()
                if size > chunk and anchors[0] != anchors[-1]:  # the held rows may go on up to the first change
                    cut = int(np.flatnonzero(anchors != anchors[0])[0])
                    yield repeats([*held, part.slice(0, cut)])
                    held, size, part = [], 0, part.slice(cut)
                held.append(part)
                size += part["body"].nbytes
        if held:
            yield repeats(held)

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the covered bytes of each document."""
    names = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
             "kept_sha256": pa.string(), "kept": pa.binary()}
    for rows in batches:
        out = []
        for doc_id, text, runs in zip(*(rows[c].to_pylist() for c in ("doc_id", "text", "runs"))):
            kept, at, removed, spans = [], 0, 0, 0
            for run in sorted(runs or [], key=lambda r: r["start"]):
                start, end = run["start"], run["start"] + run["n"] + LENGTH - 1
                spans += start > at or not spans
                kept.append(text[at:start])
                removed += max(0, end - max(at, start))
                at = max(at, end)
            whole = b"".join([*kept, text[at:]])
            out.append((doc_id, len(text), removed, spans, hashlib.sha256(whole).hexdigest(), whole))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, names.values())], list(names))


def _filter(texts: DataFrame, total: int, block: int, blocks: int, sizes: tuple[int, int]) -> np.ndarray:
    """The filter of repeated sample strings, of fixed size whatever the corpus."""
    samples = total * len(COVER) // PERIOD // blocks
    bits = min(16, max(1, (samples // BUCKET_SAMPLES).bit_length()))
    found = (texts.mapInArrow(_sample_rows(bits, block, blocks, sizes), "bucket long, hashes binary")
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeated(bits), "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")))
    words = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    rows = materialise(found, "repeated-samples").toArrow()
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return words


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                   sizes: tuple[int, int] = (PIECE, CHUNK)) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document; strings
    may overlap, never cross documents, and are judged on the texts as given. Returns one row
    per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept`` (the remaining bytes, which may end inside a character). NULL
    counts as empty. A NULL id comes before all others. Different texts that share an id are
    documents of their own, in a fixed order; rows that repeat both are one document, returned as
    often as it is given. ``block_bytes`` of text are taken per pass; ``sizes`` are the positions
    and bytes a task handles at a time.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    runs = None
    for block in range(blocks):
        words = spark.sparkContext.broadcast(_filter(texts, total, block, blocks, sizes))
        found = materialise(texts.mapInArrow(_suspects(words, block, blocks, sizes), _FOUND), "suspect-suffixes")
        sorted_ = (found.where("anchor IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor")
                   .mapInArrow(_sort_buckets(sizes[1]), _FOUND))
        both = materialise(found.where("anchor IS NULL").union(sorted_).select("doc_id", "mark", "start", "n"), "repeats")
        runs = both if runs is None else runs.union(both)
    by_doc = (runs.groupBy(F.struct(F.nullif("doc_id", F.lit(NO_ID)).alias("id"), "mark").alias("_doc"))
              .agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    return (texts.withColumn("_key", F.struct(F.col("doc_id").alias("id"), "mark")).join(by_doc, F.col("_key") == F.col("_doc"), "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
