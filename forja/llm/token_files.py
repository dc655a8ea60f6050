"""Token files: a corpus as entropy-coded token ids, in document order.

A token file set is a folder with two Parquet tables. ``frequencies`` holds one frequency
table for the whole corpus, scaled to a power of two. ``blocks`` holds runs of whole
documents, coded with a range asymmetric numeral system over that table. Within a block,
token i belongs to lane i modulo the number of lanes; every lane has its own coder state,
and all lanes share one stream of 32-bit words. Blocks are independent, and each stores
checkpoints (lane states and stream position) from which decoding can start, and a CRC-32.
Spark's commit protocol writes the files, so a lost task leaves no partial block behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forja.llm.common import materialise
from forja.llm.tokens import batch, encoded

LANES = 1024            # most lanes of a block
STEPS = 256             # tokens per lane between checkpoints
BLOCK_TOKENS = 1 << 19  # a block ends with the document that reaches this
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LOW_WORD = np.uint64((1 << 32) - 1)

_RUN = "part int, at long, doc_ids array<long>, lengths array<long>"
_BLOCK = _RUN + ", lanes int, states binary, positions array<long>, words binary, crc32 long"


class Frequencies:
    """Token frequencies scaled to sum to ``2 ** bits``, at least 1 for each token that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.int64), counts[order].astype(np.float64)
        self.bits = max(12, int(len(ids)).bit_length() + 4)
        whole = 1 << self.bits
        scaled = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * whole)).astype(np.int64)
        extra = whole - int(scaled.sum())
        while extra and len(ids):  # the most frequent tokens take up the rounding
            top = np.argsort(-scaled, kind="stable")[:abs(extra)]
            top = top[scaled[top] > 1] if extra < 0 else top
            scaled[top] += np.sign(extra)
            extra = whole - int(scaled.sum())
        self.scaled = scaled
        size = int(self.ids[-1]) + 1 if len(ids) else 0
        self.freq, self.low = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.freq[self.ids] = scaled
        self.low[self.ids] = np.cumsum(scaled) - scaled
        self.token = np.repeat(self.ids, scaled).astype(np.uint32)


def encode_ids(ids: np.ndarray, table: Frequencies) -> tuple[int, np.ndarray, list[int], np.ndarray]:
    """Code ``ids``: lanes, lane states and stream positions at the checkpoints, and the words."""
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, LOWEST)
    words, marks, written = [], [], 0
    for step in range(-(-len(ids) // lanes) - 1, -1, -1):  # last token first, so that decoding runs forward
        token = ids[step * lanes:(step + 1) * lanes]
        freq, x = table.freq[token], state[:len(token)]
        full = x >= freq << room
        if full.any():
            words.append((x[full] & LOW_WORD).astype("<u4"))
            written += len(words[-1])
            x = np.where(full, x >> WORD_BITS, x)
        quotient, rest = np.divmod(x, freq)
        state[:len(token)] = (quotient << bits) + rest + table.low[token]
        if step % STEPS == 0:
            marks.append((state.copy(), written))
    marks.reverse()
    return (lanes, np.array([m[0] for m in marks], "<u8"), [written - m[1] for m in marks],
            np.concatenate([*words[::-1], np.empty(0, "<u4")]).astype("<u4"))


def decode_ids(n: int, lanes: int, states: np.ndarray, positions: list[int], words: np.ndarray,
               table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode the tokens between two checkpoints of a block of ``n`` tokens, by default all."""
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    end = n if last is None else min(n, last * STEPS * lanes)
    begin = first * STEPS * lanes
    out = np.empty(max(0, end - begin), np.uint32)
    if not len(out):
        return out
    state, at = states[first].astype(np.uint64), positions[first]
    for start in range(begin, end, lanes):
        x = state[:min(lanes, end - start)]
        slot = x & mask
        token = table.token[slot]
        out[start - begin:start - begin + len(x)] = token
        x = table.freq[token] * (x >> bits) + slot - table.low[token]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << WORD_BITS) | words[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return out


def _runs(contents: str, end_id: int):
    """Tokenise sorted documents into runs, numbered by partition and place."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        doc_ids, coded, size = [], [], 0
        for rows in batches:
            for doc_id, ids in encoded(contents, rows):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield _run(part, at, doc_ids, coded)
                    at, doc_ids, coded, size = at + size, [], [], 0
        if coded:
            yield _run(part, at, doc_ids, coded)

    return run


def _run(part: int, at: int, doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
    many = pa.list_(pa.int64())
    return batch({"part": ([part], pa.int32()), "at": ([at], pa.int64()), "doc_ids": ([doc_ids], many),
                  "lengths": ([[len(c) // 4 for c in coded]], many), "ids": ([b"".join(coded)], pa.binary())})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each id in this task."""
    total = np.zeros(0, np.int64)
    for rows in batches:
        for value in rows["ids"]:
            seen = np.bincount(np.frombuffer(value.as_buffer(), "<u4"))
            if len(seen) > len(total):
                seen, total = total, seen
            total[:len(seen)] += seen
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def _encode_runs(table: Frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                raw = rows["ids"][i].as_py()
                lanes, states, positions, words = encode_ids(np.frombuffer(raw, "<u4"), table)
                one = rows.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [*[one[n] for n in ("part", "at", "doc_ids", "lengths")], pa.array([lanes], pa.int32()),
                     pa.array([states.tobytes()]), pa.array([positions], pa.list_(pa.int64())),
                     pa.array([words.tobytes()]), pa.array([zlib.crc32(raw)], pa.int64())],
                    ["part", "at", "doc_ids", "lengths", "lanes", "states", "positions", "words", "crc32"])

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer`` holds the contents of a ``tokenizers`` file. NULL and empty texts are a lone
    ``end_id``. A NULL ``doc_id`` comes first; rows that repeat an id follow each other. An
    empty table gives readable, empty files.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = materialise(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
                       .mapInArrow(_runs(tokenizer, end_id), _RUN + ", ids binary"), "token-runs")
    counts = (runs.select("ids").mapInArrow(_count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # one row per vocabulary entry
    table = Frequencies(counts.id.to_numpy(), counts.n.to_numpy())
    spark.createDataFrame([(int(i), int(f)) for i, f in zip(table.ids, table.scaled)],
                          "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    runs.mapInArrow(_encode_runs(table), _BLOCK).write.parquet(f"{path}/blocks")


def _decode_blocks(table: Frequencies, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                states = np.frombuffer(row["states"], "<u8").reshape(-1, row["lanes"])
                ids = decode_ids(int(lengths.sum()), row["lanes"], states, row["positions"],
                                 np.frombuffer(row["words"], "<u4"), table).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"damaged token block: part {row['part']}, token {row['at']}")
                ends = np.cumsum(lengths)
                texts = [ids[4 * a:4 * b] for a, b in zip(ends - lengths, ends)]
                columns = {"part": ([row["part"]] * len(texts), pa.int32()), "doc_id": (row["doc_ids"], pa.int64()),
                           "at": (row["at"] + ends - lengths, pa.int64()), "n_tokens": (lengths, pa.int64()),
                           "ids_crc32": ([zlib.crc32(t) for t in texts], pa.int64())}
                yield batch(columns | ({"ids": (texts, pa.binary())} if keep_ids else {}))

    return run


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, with ``keep_ids``, ``ids`` as little-endian 32-bit integers.

    Fails on a block whose ids do not have the stored checksum.
    """
    counts = spark.read.parquet(f"{path}/frequencies").toPandas()
    table = Frequencies(counts.id.to_numpy(), counts.frequency.to_numpy())
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    # One row per written part, of which there are as many as tasks wrote.
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy(F.col("part").alias("_part")).agg(F.sum(tokens).alias("_n"))
             .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    schema = "part int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids
    return (blocks.mapInArrow(_decode_blocks(table, keep_ids), schema)
            .join(F.broadcast(parts), F.col("part") == F.col("_part"))
            .select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * keep_ids))
