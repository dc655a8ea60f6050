"""Token counts of whole texts by byte-pair merging over numpy arrays.

The words of many texts are merged together: they lie one after the other in a single
array of symbols, and each round applies every word's lowest-ranked pair at once. A
word's token count is the number of symbols left when it has no pair to merge. Words that
a worker has counted before are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.llm.tokens import LONGEST, MARKS, REMEMBERED, byte_characters, cutter

# Texts counted together, and the size of the pair table.
TOGETHER = 500
TABLE_BITS = 18
NONE = np.iinfo(np.int64).max
_WORKER: dict = {}


class PairMerger:
    """Counts the tokens of words under the merge ranks of a byte-pair tokenizer file."""

    def __init__(self, contents: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(contents)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair tokenizers are supported")
        tokenizer = Tokenizer.from_str(contents)
        self.normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces = cutter(spec)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        # These tokenizers write each byte as one character.
        self.byte = {c: b for b, c in enumerate(byte_characters())}
        self.inner = np.array([vocab[c] for c in self.byte], np.int64)
        self.final = np.array([vocab[c + suffix] for c in self.byte], np.int64)
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        self.plain_words = any(n["type"] == "Lowercase" for n in steps)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        self.result = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.width = max(vocab.values()) + 1
        keys = left * self.width + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        # Pairs are looked up by a hash; slots that several pairs share are searched instead.
        slot = self._slot(self.keys)
        self.table = np.full(1 << TABLE_BITS, -1, np.int32)
        self.table[slot] = np.arange(len(slot))
        shared, times = np.unique(slot, return_counts=True)
        self.table[shared[times > 1]] = -2
        # A merge is applied to all its occurrences in a word at once unless its result takes
        # part in a lower-ranked merge, which would then come before the next occurrence.
        first_use = np.full(self.width, NONE)
        ranks = np.arange(len(merges))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.at_once = first_use[self.result] > ranks
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text. Texts are taken together so that their new words merge together."""
        cut = [self.pieces(t or "") for t in texts]
        known = self.known
        new = list(set(chain.from_iterable(cut)).difference(known))
        known.update(self._learn(new))
        counts = [sum(map(known.__getitem__, pieces)) for pieces in cut]
        full = len(known) > REMEMBERED  # frequent pieces come early, so the first ones are kept
        for piece in new:
            if full or len(piece) > LONGEST:
                del known[piece]
        return counts

    def _learn(self, new: list[str]) -> dict[str, int]:
        """Tokens of pieces not met before."""
        words, owner, counts = {}, [], np.zeros(len(new), np.int64)
        which = []
        for i, piece in enumerate(new):
            for word in self._words(piece):
                if word is None:
                    counts[i] += 1
                else:
                    owner.append(i)
                    which.append(words.setdefault(word, len(words)))
        if words:
            np.add.at(counts, owner, self.merge(list(words))[which])
        return dict(zip(new, counts.tolist()))

    def _words(self, piece: str) -> list[bytes | None]:
        """The words of a piece in UTF-8, as the tokenizer splits it; None for a special token."""
        if self.plain_words:
            low = piece.lower()
            mark = low[-1:] if low[-1:] in MARKS else ""
            stem = low[:-1] if mark else low
            # A run of letters is one word; beyond ASCII the library decides on case and accents.
            if stem.isalpha() and (stem.isascii() or stem == piece[:len(stem)] and is_normalized("NFC", stem)):
                return [stem.encode(), mark.encode()] if mark else [stem.encode()]
        found: list[bytes | None] = []
        at = 0
        for special in self.special.finditer(piece) if self.special else ():
            found += self._split(piece[at:special.start()]) + [None]
            at = special.end()
        return found + self._split(piece[at:])

    def _split(self, text: str) -> list[bytes]:
        words = self.split(self.normalise(text)) if text else []
        return [bytes(map(self.byte.__getitem__, w)) for w, _ in words]

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        counts = np.zeros(len(words), np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        chars = np.frombuffer(b"".join(words), np.uint8)
        symbol = self.inner[chars]
        ends = np.cumsum(lengths[lengths > 0]) - 1
        symbol[ends] = self.final[chars[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            rank = self._ranks(symbol, word)
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(word)])
            done = best == NONE
            counts[word[starts[done]]] = sizes[done]
            merged = (rank == np.repeat(best, sizes)) & (rank != NONE)
            at = np.flatnonzero(merged)
            at = self._apart(at, rank[at], word[at])
            symbol[at] = self.result[rank[at]]
            keep = ~np.repeat(done, sizes)
            keep[at + 1] = False
            symbol, word = symbol[keep], word[keep]
        return counts

    def _ranks(self, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with the next one of its word."""
        rank = np.full(len(symbol), NONE)
        if len(symbol) > 1:
            pair = symbol[:-1] * self.width + symbol[1:]
            found = self.table[self._slot(pair)]
            crowded = np.flatnonzero(found == -2)
            found[crowded] = np.minimum(np.searchsorted(self.keys, pair[crowded]), len(self.keys) - 1)
            hit = np.flatnonzero((found >= 0) & (word[1:] == word[:-1]))
            hit = hit[self.keys[found[hit]] == pair[hit]]
            rank[hit] = self.order[found[hit]]
        return rank

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def _apart(self, at: np.ndarray, rank: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The occurrences to merge now: every other one of a run such as ``aaaa``, from the left."""
        if not len(at):
            return at
        index = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], index, 0))
        first = np.r_[True, word[1:] != word[:-1]]
        return at[((index - run) % 2 == 0) & (self.at_once[rank] | first)]


def merger(contents: str) -> PairMerger:
    """This worker's merger for a tokenizer file, made once and kept between tasks."""
    key = hash(contents)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = PairMerger(contents)
    return _WORKER[key]


def _count(contents: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = merger(contents).count
        for rows in batches:
            for at in range(0, rows.num_rows, TOGETHER):
                part = rows.slice(at, TOGETHER)
                yield pa.RecordBatch.from_arrays([part[0], part[1], pa.array(count(part[2].to_pylist()), pa.int64())],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Tokens of each document, as the ``tokenizers`` library counts them without added tokens.

    ``tokenizer`` holds the contents of a byte-pair ``tokenizers`` file. Returns ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row
    per row of ``docs``. NULL counts as empty, which has no tokens.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
