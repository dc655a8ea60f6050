"""Packing tokenised documents into sequences of fixed capacity.

Documents longer than a sequence are cut; the piece lengths form a histogram with one bin
per length, so the packing itself never sees documents. Lengths are placed longest first,
each into the emptiest open sequences that have room, and identical sequences are kept as
one pattern with a count. Documents then find their places by their rank within a length.

Documents that come with a training time are packed in slices: each slice of time has its own
histogram and its own run of sequence numbers, so that sequences follow the training order.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.llm.common import materialise, running_totals
from forja.llm.tokens import batch, encoded

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

SLICE_SEQUENCES = 200  # sequences that a slice of training time holds on average, at least
MOST_SLICES = 100
# A piece's bin (its slice and length) and its rank there make one number; ranks stay below 2^40.
RANK_BITS = 40


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns ``(lengths in order, number of sequences)`` that hold every length once."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            widest = max((r for r, packs in room.items() if packs), default=0)
            if widest < length:  # open new sequences, each filled with this length
                each = min(capacity // length, left)
                room[capacity - each * length].append(((length,) * each, left // each))
                left -= each * (left // each)
                continue
            pattern, count = room[widest].pop()
            placed = min(count, left)
            if count > placed:
                room[widest].append((pattern, count - placed))
            room[widest - length].append(((*pattern, length), placed))
            left -= placed
    return [pack for packs in room.values() for pack in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Places by length and rank: rows ``(length, first rank, first sequence, offset)``, sorted.

    The pieces of one length take the places of that length in order of their rank.
    """
    rows, next_rank, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _cut(contents: str, capacity: int, end_id: int, keep_ids: bool):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for (doc_id, ids), time in zip(encoded(contents, rows), rows[2].to_pylist()):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    out.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, time, piece))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "_time"] + ["ids"] * keep_ids
            columns = list(zip(*out)) or [()] * 7
            types = {"ids": pa.binary(), "_time": pa.float64()}
            yield batch({n: (c, types.get(n, pa.int64())) for n, c in zip(names, columns)})

    return run


def slice_slots(histogram: dict[int, dict[int, int]], capacity: int) -> np.ndarray:
    """``slots`` of each slice's lengths, with sequences numbered on from slice to slice.

    The first column is the bin: the length plus ``capacity + 1`` for each earlier slice.
    """
    tables, sequence = [np.empty((0, 4), np.int64)], 0
    for part in sorted(histogram):
        patterns = pack_lengths(histogram[part], capacity)
        tables.append(slots(patterns) + [part * (capacity + 1), 0, sequence, 0])
        sequence += sum(count for _, count in patterns)
    return np.concatenate(tables)


def _place(table: np.ndarray):
    starts = (table[:, 0] << RANK_BITS) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            place, rank = rows["_bin"].to_numpy(), rows["_rank"].to_numpy()
            slot = table[np.searchsorted(starts, (place << RANK_BITS) + rank, side="right") - 1]
            kept = [n for n in rows.schema.names if n not in ("_bin", "_rank")]
            yield pa.RecordBatch.from_arrays(
                [*[rows[n] for n in kept], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*kept, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
                   keep_ids: bool = False, time_col: str | None = None) -> DataFrame:
    """Place every token of every document, each followed by ``end_id``, in a sequence.

    ``tokenizer`` holds the contents of a ``tokenizers`` file. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` of its
    ids as little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and with ``keep_ids`` the ``ids`` themselves. The pieces of a sequence
    lie side by side from offset 0. NULL and empty texts are a lone ``end_id``. Rows that
    repeat an id are separate documents; an empty table gives no sequences.

    ``time_col`` names each document's training time from 0 to 1 (NULL counts as 0). Time is
    then cut into up to ``MOST_SLICES`` equal slices, and sequence numbers rise with the slices.
    """
    time = F.lit(0.0) if time_col is None else F.coalesce(F.col(time_col).cast("double"), F.lit(0.0))
    pieces = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                                     time.alias("_time"))
                         .mapInArrow(_cut(tokenizer, capacity, end_id, keep_ids),
                                     _PIECE + ", _time double" + ", ids binary" * keep_ids), "pieces")
    slices = 1
    if time_col is not None:
        sequences_needed = (pieces.agg(F.sum("length")).first()[0] or 0) // capacity
        slices = max(1, min(sequences_needed // SLICE_SEQUENCES, MOST_SLICES, (1 << 63 - RANK_BITS) // (capacity + 1)))
    part = F.least(F.floor(F.col("_time") * slices), F.lit(slices - 1)).cast("long")
    pieces = pieces.withColumn("_bin", part * (capacity + 1) + F.col("length")).drop("_time")
    # At most one row per slice and length up to the capacity.
    histogram = defaultdict(dict)
    for r in pieces.groupBy("_bin").count().collect():
        histogram[r["_bin"] // (capacity + 1)][r["_bin"] % (capacity + 1)] = r["count"]
    table = slice_slots(histogram, capacity)
    ranked = running_totals(pieces.withColumn("_one", F.lit(1).cast("long")), ["_bin"],
                            ["doc_id", "start", "ids_crc32"], "_one", "_rank").drop("_one")
    ranked = ranked.select(*pieces.columns, "_rank")
    return ranked.mapInArrow(_place(table), _PIECE + ", ids binary" * keep_ids + ", sequence_id long, offset long")


def sequences(packed: DataFrame, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """The padded sequences of a packing that kept its ids: ``sequence_id``, ``n_tokens``, ``ids``."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                                      lambda p: F.hex(p["ids"])), "")
    padding = F.hex(F.lit(pad_id.to_bytes(4, "little")))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("_hex"))
            .select("sequence_id", "n_tokens",
                    F.unhex(F.concat("_hex", F.repeat(padding, (F.lit(capacity) - F.col("n_tokens")).cast("int"))))
                    .alias("ids")))
