"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits, cut into three segments, agree in
one segment up to a single bit. Every fingerprint is indexed under each of its segments with
each bit left out in turn; such a pair then shares a key. Fingerprints with equal keys are
compared in full. Exact copies share a fingerprint and are indexed once, and the pairs
found are reduced to a spanning forest where they are found, so that a group of near copies
never becomes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.llm.common import first_of_groups, linked_groups, materialise, numbered, thin_links

GROUP = 2_000        # fingerprints under one key that are compared in one block
CHUNK = 1_000_000    # index rows a task holds at a time


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's shingles: a bit is set if it is set in over half of their hashes."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not parts:
        return 0
    joined, n = b" ".join(parts), max(1, len(parts) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][:n]
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 50_000):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts[at:at + 50_000].tolist(), ends[at:at + 50_000].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = np.array([fingerprint(t, words) for t in rows[1].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def segments(distance: int) -> list[tuple[int, int]]:
    """``(first bit, bits)`` of the fewest segments of which one differs by at most one bit."""
    n = distance // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = rows["print"].to_numpy().view(np.uint64)
            keys = []
            for first, bits in segments(distance):
                value = (prints >> np.uint64(first)) & np.uint64((1 << bits) - 1)
                for bit in range(bits):
                    # The wildcard's place and the other bits make up the key.
                    high, low = value >> np.uint64(bit + 1), value & np.uint64((1 << bit) - 1)
                    keys.append((np.uint64(first + bit) << np.uint64(56)) | (high << np.uint64(bit)) | low)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.tile(prints, len(keys)).view(np.int64))], ["key", "print"])

    return run


def _links(distance: int):
    """Links between fingerprints under equal keys; rows come sorted by key and block."""

    def link(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(keys)])
        left = np.repeat(starts + sizes, sizes)  # end of each row's group
        row, pairs, gap = np.arange(len(keys)), [], 1
        while True:
            row = row[row + gap < left[row]]
            if not len(row):
                break
            near = row[np.bitwise_count(prints[row] ^ prints[row + gap]) <= distance]
            pairs.append((prints[near], prints[near + gap]))
            if len(pairs) > 50:
                pairs = [thin_links(pairs)]
            gap += 1
        return thin_links(pairs) if pairs else (prints[:0], prints[:0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for rows in batches:
            keys = np.concatenate([keys, np.column_stack([rows["key"].to_numpy(), rows["block"].to_numpy()])])
            prints = np.concatenate([prints, rows["print"].to_numpy().view(np.uint64)])
            if len(keys) > CHUNK:  # the last group may go on in the next batch
                whole = int(np.flatnonzero((keys == keys[-1]).all(axis=1))[0])
                yield _edges(*link(keys[:whole], prints[:whole]))
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield _edges(*link(keys, prints))

    return run


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_links(prints: DataFrame, distance: int, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``print`` values within ``distance`` bits."""
    # Each fingerprint becomes many rows, so the small table is spread over all tasks before.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = materialise(prints.select("print").distinct().repartition(tasks).mapInArrow(_variants(distance), "key long, print long"),
                        "fingerprint-index")
    # A key with many fingerprints is cut into parts; every two parts meet in a block of their own.
    crowded = materialise(index.groupBy("key").count().where(F.col("count") > group)
                          .select(F.col("key").alias("_key"), F.ceil(F.col("count") / group).cast("int").alias("_parts")),
                          "crowded-keys")
    blocks = index.withColumn("block", F.lit(0).cast("long"))
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("print"), F.col("_parts")).cast("int")
        block = F.transform(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1),
                            lambda j: F.when(F.col("_parts").isNull(), F.lit(0).cast("long")).otherwise(
                                F.least(part, j).cast("long") * F.col("_parts") + F.greatest(part, j)))
        blocks = (index.join(crowded, F.col("key") == F.col("_key"), "left")
                  .select("key", F.explode(block).alias("block"), "print"))
    return (blocks.repartition("key", "block").sortWithinPartitions("key", "block", "print")
            .mapInArrow(_links(distance), "a long, b long"))


def simhash_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Texts are lower-cased (A-Z) and cut into shingles of ``words`` words separated by ASCII
    white space; a shorter text is one shingle, and one without words has fingerprint 0.
    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id of the group. NULL ids belong to groups but never name
    one that has another id. Rows that repeat an id are separate documents.
    """
    prints = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .mapInArrow(_fingerprints(words), "doc_id long, print long"), "fingerprints")
    groups = linked_groups(near_links(prints, distance)).select(F.col("node"), F.col("component").alias("root"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = materialise(first.join(groups, F.col("print") == F.col("node"), "left")
                         .select("print", "first", F.coalesce("root", "print").alias("root")), "fingerprint-groups")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("print").alias("_print"), "component_id")
    return (prints.join(named, F.col("print") == F.col("_print"))
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The document with the smallest id of each group, with its columns as given.

    Exactly one row of a group stays, also if its rows repeat an id or have none.
    """
    rows = numbered(docs)
    found = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words, distance)
    return first_of_groups(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))
