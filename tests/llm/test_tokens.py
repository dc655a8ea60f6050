"""Encoding, counting, packing and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import by_id, frame, odd_rows, sentence
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forja.llm import packing
from forja.llm.packing import pack_documents, pack_lengths, sequences
from forja.llm.token_counts import PairMerger, count_tokens
from forja.llm.token_files import STEPS, Frequencies, decode_ids, encode_ids, read_token_files, write_token_files
from forja.llm.tokens import Encoder, tokenizer_file
from forja.session import work_path

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
SPEC = {name: tokenizer_file(name) for name in (WORDS, BYTES)}
LIBRARY = {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in SPEC}
ENCODER = {name: Encoder(SPEC[name]) for name in SPEC}
MERGER = {name: PairMerger(SPEC[name]) for name in SPEC}
SNIPPETS = ["the", "The", "don't", " ", "  ", "\n", "\r\n", "\t", "aaaaaaaaaaa", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end",
            "é", "é", "́", "İ", "ΟΔΟΣ", "東京", "🙂", "1234", "...", "\x1c", "\x85", " ", " ", "'s", "banana", "x" * 150, "Été.", "WORD,", "ß", "ΣΣ.", "ǅ", "²", "a1."]
texts = st.lists(st.one_of(st.sampled_from(SNIPPETS), st.text(max_size=6)), max_size=20).map("".join)


def library_ids(name: str, text: str | None) -> list[int]:
    return LIBRARY[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", sorted(SPEC))
@given(text=texts)
@settings(max_examples=600, deadline=None)
def test_ids_and_counts_are_the_library_s(name, text):
    want = library_ids(name, text)
    assert [np.frombuffer(b, "<u4").tolist() for b in ENCODER[name].encode([text, text])] == [want] * 2
    assert MERGER[name].count([text, text]) == [len(want)] * 2


def test_words_encoded_together_keep_their_ids():
    rng = random.Random(6)
    for letters in ("aeinstr", "aéñßüÉ", "abİ", "東京a", "ΣΟςa"):
        text = " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 12))) for _ in range(3_000))
        for name in SPEC:
            assert np.frombuffer(ENCODER[name].encode([text])[0], "<u4").tolist() == library_ids(name, text)


def test_counts_of_long_words():
    rng = random.Random(5)
    for alphabet in ("ab", "aeinst", "0", "é"):
        word = "".join(rng.choice(alphabet) for _ in range(5_000))
        for name in SPEC:
            assert MERGER[name].count([word]) == [len(library_ids(name, word))]


def test_count_tokens(spark):
    rows = odd_rows()
    got = by_id(count_tokens(frame(spark, rows), SPEC[WORDS]))
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        n = len(library_ids(WORDS, text))
        assert got[doc_id] == {"doc_id": doc_id, "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 2048}
    assert count_tokens(frame(spark, []), SPEC[WORDS]).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_patterns_hold_every_length_once(seed):
    rng = random.Random(seed)
    lengths = Counter(rng.randint(1, 1024) if seed else 10 for _ in range(5_000))
    patterns, found = pack_lengths(dict(lengths), 1024), Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            found[length] += count
    assert found == lengths
    used = sum(n * c for n, c in lengths.items())
    assert sum(c for _, c in patterns) <= 1.03 * used / 1024 + 1


def test_packed_pieces_hold_every_id_once(spark):
    rows = odd_rows() + [(7_000, "twice", None, None, None)] * 2
    packed = pack_documents(frame(spark, rows), SPEC[BYTES], keep_ids=True)
    pieces, by_doc, by_sequence = packed.collect(), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in odd_rows():
        ids = np.array([*library_ids(BYTES, text), 0], "<u4").tobytes()
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in parts) == ids and {p.doc_tokens for p in parts} == {len(ids) // 4}
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
    assert len(by_doc[7_000]) == 2
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= 1024
    for s in sequences(packed).collect():
        joined = b"".join(p.ids for p in by_sequence[s.sequence_id])
        assert s.ids == joined.ljust(4096, b"\0") and 4 * s.n_tokens == len(joined)
    assert pack_documents(frame(spark, []), SPEC[BYTES]).collect() == []


def test_sequences_follow_training_time(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_SEQUENCES", 5)
    rng = random.Random(6)
    rows = [(i % 300, sentence(rng, rng.randint(1, 300)), i / 599 if i else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at double").repartition(5)
    packed = pack_documents(docs, SPEC[BYTES], time_col="at").collect()
    time = {(i, zlib.crc32(np.array([*library_ids(BYTES, t), 0], "<u4").tobytes())): at or 0.0 for i, t, at in rows}
    placed = sorted((p.sequence_id, time[p.doc_id, p.ids_crc32]) for p in packed if p.length == p.doc_tokens)
    latest = 0.0
    for _, at in placed:
        assert at > latest - 0.1
        latest = max(latest, at)
    used = defaultdict(int)
    for p in packed:
        used[p.sequence_id] += p.length
    assert sorted(used) == list(range(len(used))) and max(used.values()) <= 1024


@pytest.mark.parametrize("n", [0, 1, 2, 63, 1_000, 70_000])
def test_coder_round_trip_from_any_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 40_000).astype(np.uint32) * 3
    table = Frequencies(*np.unique(ids, return_counts=True))
    lanes, states, positions, words = encode_ids(ids, table)
    assert decode_ids(n, lanes, states, positions, words, table).tolist() == ids.tolist()
    for k in range(len(positions)):
        span = slice(k * STEPS * lanes, (k + 1) * STEPS * lanes)
        assert decode_ids(n, lanes, states, positions, words, table, k, k + 1).tolist() == ids[span].tolist()


def test_coder_with_one_token_and_with_rare_ones():
    for ids in ([5] * 3_000, [*range(3_000), *[7] * 200_000]):
        ids = np.array(ids, np.uint32)
        table = Frequencies(*np.unique(ids, return_counts=True))
        assert int(table.scaled.sum()) == 1 << table.bits
        coded = encode_ids(ids, table)
        assert decode_ids(len(ids), *coded, table).tolist() == ids.tolist()


def test_token_files_round_trip(spark):
    rows = odd_rows()
    path = work_path(spark, "token-file-test")
    write_token_files(frame(spark, rows), SPEC[WORDS], path, end_id=1)
    got, start = by_id(read_token_files(spark, path)), 0
    assert len(got) == len(rows)
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library_ids(WORDS, text), 1], "<u4").tobytes()
        assert got[doc_id] == {"doc_id": doc_id, "start": start, "n_tokens": len(ids) // 4,
                               "ids_crc32": zlib.crc32(ids), "ids": ids}
        start += len(ids) // 4


def test_token_files_of_an_empty_table(spark):
    path = work_path(spark, "token-file-test")
    write_token_files(frame(spark, []), SPEC[WORDS], path, end_id=1)
    assert read_token_files(spark, path).collect() == []
