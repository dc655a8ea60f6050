"""Token ids of whole texts by a ``tokenizers`` file, with repeated pieces encoded once.

A text can be cut at some places without changing its ids: where white space separates
words for tokenizers that drop white space, and before a space that starts a word for
those that keep it. Each worker encodes a piece it has not met and remembers the ids, since
corpora repeat most of their words. New pieces that are plain words take a shorter way with the
same result: their bytes are merged by the file's ranks, without the library's other steps.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

# Pieces a worker remembers (about 200 bytes each) and the longest piece worth remembering.
REMEMBERED = 600_000
LONGEST = 100
TOGETHER = 5_000  # new words encoded as one text
# How byte-level tokenizer files split texts into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END = "A"  # stands for a word's end where all text is lower case
MARKS = (".", ",", ";", ":", "!", "?")

_BEFORE_WORD = re.compile(r"(?= \S)")
_ODD_WHITE = re.compile("[\x1c-\x1f]")
_WORKER: dict = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, read where the job is planned and sent with its tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def cutter(spec: dict) -> Callable[[str], list[str]]:
    """How to cut a text into pieces whose ids, joined, are the text's ids."""
    special = [t["content"] for t in spec["added_tokens"]]
    before = spec.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers", [before])
    drops_white = (steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
                   and steps[0].get("invert") and r"^\s" in steps[0]["pattern"].get("Regex", ""))
    keeps_white = (before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
                   and not spec.get("normalizer"))

    def pieces(text: str) -> list[str]:
        if drops_white and not _ODD_WHITE.search(text):
            return text.split()
        if keeps_white and not any(s in text for s in special):
            return _BEFORE_WORD.split(text)
        return [text]

    return pieces


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def rank_merger(spec: dict, split: str, suffix: str = ""):
    """An encoder that merges bytes by token id, for files whose merges are listed in the order of
    their ids; None for others. ``suffix`` marks the end of a word and becomes ``END``."""
    model = spec["model"]
    if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
        return None
    vocab, special = model["vocab"], {t["content"] for t in spec["added_tokens"]}
    merges = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merges, merges[1:])):
        return None
    import tiktoken

    byte = {c: b for b, c in enumerate(byte_characters())}

    def raw(token: str) -> bytes:
        end = END.encode() if suffix and token.endswith(suffix) else b""
        return bytes(byte[c] for c in (token[:-len(suffix)] if end else token)) + end

    return tiktoken.Encoding("file", pat_str=split, mergeable_ranks={raw(t): i for t, i in vocab.items() if t not in special},
                             special_tokens={})


class Encoder:
    """Encodes texts into little-endian unsigned 32-bit ids."""

    def __init__(self, contents: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(contents)
        spec = json.loads(contents)
        self.pieces = cutter(spec)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)", re.IGNORECASE)
        normaliser = spec.get("normalizer") or {}
        self.ignores_case = any(n["type"] == "Lowercase" for n in normaliser.get("normalizers", [normaliser]) if n)
        self.known: dict[str, bytes] = {}
        # Ids that end a word, where the tokenizer marks word ends and drops the white space between.
        suffix = spec["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix and self.pieces("a b") == ["a", "b"]:
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self.marked = rank_merger(spec, f"[^{END}]*{END}", suffix) if self.ends.any() and self.ignores_case else None
        self.plain = rank_merger(spec, SPLIT) if self.pieces("a b") == ["a", " b"] else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text. Texts are taken together so that the library is called once for all."""
        cut = [self.pieces(t or "") for t in texts]
        known = self.known
        new = set(chain.from_iterable(cut)).difference(known)
        stems = {p: self._stem(p) for p in new}
        unseen = list(set(chain.from_iterable(stems.values())).difference(known))
        known.update(self._new_words(unseen))
        for piece, words in stems.items():
            if len(words) > 1 or words[0] is not piece:
                known[piece] = b"".join([known[w] for w in words])
        coded = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        full = len(known) > REMEMBERED  # frequent pieces come early, so the first ones are kept
        for piece in new.union(unseen):
            if full or len(piece) > LONGEST:
                del known[piece]
        return coded

    def _new_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words with their ids. Words of letters alone are merged many at a time, as one text that
        is cut again where words end; what is no plain word goes to the library."""
        rest = words
        if self.marked:
            rest, letters = [], []
            for word in words:
                lower = word.isalpha() and (word.isascii() or is_normalized("NFC", word)) and word == word.lower()
                (letters if lower else rest).append(word)
            for at in range(0, len(letters), TOGETHER):
                group = letters[at:at + TOGETHER]
                ids = np.array(self.marked.encode_ordinary(END.join(group) + END), "<u4")
                ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
                coded = ids.tobytes()
                yield from zip(group, [coded[a:b] for a, b in zip([0, *ends], ends)], strict=True)
        elif self.plain:
            rest = []
            for word in words:
                if len(word) > LONGEST or self.special.search(word):
                    rest.append(word)
                else:
                    yield word, array("I", self.plain.encode_ordinary(word)).tobytes()
        for word, one in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            yield word, array("I", one.ids).tobytes()

    def _stem(self, piece: str) -> tuple[str, ...]:
        """A word and the mark after it have ids of their own; so has a word in lower case
        where the tokenizer ignores case."""
        if self.ignores_case and piece.isascii() and not self.special.search(piece):
            piece = piece.lower()
        if piece[-1:] in MARKS and piece[-2:-1].isalnum():
            return piece[:-1], piece[-1]
        return (piece,)


def encoder(contents: str) -> Encoder:
    """This worker's encoder for a tokenizer file, made once and kept between tasks."""
    key = hash(contents)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = Encoder(contents)
    return _WORKER[key]


def encoded(contents: str, rows: pa.RecordBatch, together: int = 200) -> Iterator[tuple[int | None, bytes]]:
    """Each row's id with the ids of its text; ``rows`` holds ids and texts."""
    encode = encoder(contents).encode
    for at in range(0, rows.num_rows, together):
        part = rows.slice(at, together)
        yield from zip(part[0].to_pylist(), encode(part[1].to_pylist()))


def batch(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    """A record batch from named lists with their types."""
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))
