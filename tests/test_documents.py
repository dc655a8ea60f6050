"""Page assembly, page ranges, chunk pipelines, audio joining and UTF-8 decoding
against brute-force Python versions."""

from __future__ import annotations

import io
import random
import re
import wave
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forja.operators import audio, decoding, pages
from forja.plans import documents
from helpers import diff, read_pylist, rows, same_multiset
from test_text import py_chunks, py_clean


def _pages_by_doc(page_rows):
    docs = defaultdict(set)
    for p in page_rows:
        docs[p["doc_id"]].add((p["page_no"], p["text"]))
    return {d: sorted(ps, key=lambda x: (x[0], (x[1] or "").encode("utf-8"))) for d, ps in docs.items()}


def py_keep_empty(page_rows):
    out = {}
    for d, ps in _pages_by_doc(page_rows).items():
        texts = [t for _, t in ps if t is not None]
        if texts:
            out[d] = "\n".join(texts)
    return out


def py_skip_empty(page_rows):
    return {d: "".join(t + "\n" for _, t in ps if t) for d, ps in _pages_by_doc(page_rows).items()}


def py_plain(page_rows, start=None, stop=None):
    kept = [p for p in page_rows if (start is None or p["page_no"] >= start) and (stop is None or p["page_no"] <= stop)]
    return {d: "".join(t for _, t in ps if t is not None) for d, ps in _pages_by_doc(kept).items()}


@pytest.mark.parametrize("job,ref", [
    (documents.assemble_pages_keep_empty, py_keep_empty),
    (documents.assemble_pages_skip_empty, py_skip_empty),
    (documents.assemble_pages_plain, py_plain),
    (documents.filter_page_range, lambda p: py_plain(p, 3, 10)),
])
def test_assembly_matches_python(spark, tables_dir, job, ref):
    got = dict(rows(job(spark, tables_dir)))
    want = ref(read_pylist(tables_dir, "paginas"))
    assert got == want


def test_assembly_ignores_order_and_partitioning(spark, odd):
    raw = documents.read_table(spark, odd, "paginas")
    base = rows(pages.assemble_pages_keep_empty(raw))
    shuffled = raw.orderBy(F.rand(7)).repartition(13)
    assert same_multiset(rows(pages.assemble_pages_keep_empty(shuffled)), base)


def test_page_range_bounds(spark):
    page_rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (1, 2, "B"), (1, 3, None), (1, 4, ""), (2, 9, "z"),
                 (3, 2, None)]
    df = spark.createDataFrame(page_rows, "doc_id long, page_no int, text string")
    dicts = [dict(zip(["doc_id", "page_no", "text"], r)) for r in page_rows]
    for start, stop in [(None, None), (2, None), (None, 2), (2, 3), (5, 100), (100, 200)]:
        got = dict(rows(pages.page_range_text(df, start, stop)))
        assert got == py_plain(dicts, start, stop), (start, stop)


def test_prepare_chunks_full_matches_python(spark, tables_dir, scratch):
    got = rows(documents.prepare_chunks_full(spark, tables_dir, target=f"{scratch}/full"))
    docs = {d: py_clean(t) for d, t in py_keep_empty(read_pylist(tables_dir, "paginas")).items()}
    want = [(d, k, c) for d, t in docs.items() for k, c in enumerate(py_chunks(t, 3000))]
    assert same_multiset(got, want), diff(got, want)


def test_prepare_chunks_light_matches_python(spark, tables_dir, scratch):
    got = rows(documents.prepare_chunks_light(spark, tables_dir, target=f"{scratch}/light"))
    docs = {d: t.replace("\n", " ").strip() for d, t in py_skip_empty(read_pylist(tables_dir, "paginas")).items()}
    want = [(d, k, c) for d, t in docs.items() for k, c in enumerate(py_chunks(t, 5000))]
    assert same_multiset(got, want), diff(got, want)


# --- audio ----------------------------------------------------------------------------

def make_wav(frames: bytes, rate=16000, channels=1, width=2) -> bytes:
    """A small synthetic PCM WAV file made up for the tests."""
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(frames)
    return buf.getvalue()


def read_wav(blob: bytes):
    with wave.open(io.BytesIO(blob), "rb") as w:
        return w.getnchannels(), w.getsampwidth(), w.getframerate(), w.getnframes(), w.readframes(w.getnframes())


def py_join(segment_rows):
    """Brute force: distinct segments, readable ones in (chunk_no, bytes) order."""
    docs = defaultdict(lambda: {"ok": [], "bad": 0})
    for d, c, a in set(segment_rows):
        try:
            params = read_wav(a)[:3] if a is not None else None
            ok = params is not None and audio.parse_wav_header(a)["readable"]
        except (wave.Error, EOFError):
            ok = False
        if ok:
            docs[d]["ok"].append((c, read_wav(a)[4], params))
        else:
            docs[d]["bad"] += 1
    out = {}
    for d, v in docs.items():
        if not v["ok"]:
            continue
        segs = sorted(v["ok"], key=lambda s: (s[0], s[1]))
        ch, sw, rate = segs[0][2]
        data = b"".join(s[1] for s in segs)
        out[d] = (ch, sw, rate, len(data) // (ch * sw), data, len(segs), v["bad"],
                  any(s[2] != segs[0][2] for s in segs))
    return out


def _check_audio(spark, segment_rows):
    df = spark.createDataFrame(segment_rows, "doc_id long, chunk_no int, audio binary")
    got = {}
    for d, blob, n_seg, n_frames, n_skip, mixed in audio.join_audio_segments(df).collect():
        ch, sw, rate, nf, data = read_wav(bytes(blob))
        assert nf == n_frames
        got[d] = (ch, sw, rate, nf, data, n_seg, n_skip, mixed)
    return got, py_join(segment_rows)


def test_audio_join_synthetic(spark):
    rng = random.Random(3)
    seg = lambda n: bytes(rng.randrange(256) for _ in range(2 * n))
    a0, a1, a2 = make_wav(seg(50)), make_wav(seg(30)), make_wav(seg(20), rate=22050)
    cut = make_wav(seg(40))[:-11]
    segment_rows = [(1, 2, a2), (1, 0, a0), (1, 5, a1), (1, 0, a0), (1, 3, cut), (1, 4, None),
                    (2, 1, cut), (3, 7, a1), (3, 7, a0), (4, 0, b"not a wav")]
    rng.shuffle(segment_rows)
    got, want = _check_audio(spark, segment_rows)
    assert got == want
    assert got[1][-1] is True and got[1][-2] == 2 and 2 not in got


def test_audio_join_on_table(spark, tables_dir):
    segment_rows = [(r["doc_id"], r["chunk_no"], r["audio"]) for r in read_pylist(tables_dir, "segmentos_audio")]
    got, want = _check_audio(spark, segment_rows)
    assert got == want


# --- decoding -------------------------------------------------------------------------

def test_decode_bytes_and_strings(spark):
    # Byte strings made up for the test: valid text, a stray byte, an overlong form,
    # a surrogate, a cut-off sequence.
    samples = [b"hello", "olá 😀".encode(), b"\xff", b"\xc0\xaf", b"\xed\xa0\x80", "é".encode()[:-1], None]
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(samples)],
                               "doc_id long, payload binary")
    got = dict((r[0], r[1:]) for r in rows(decoding.decode_rows(df, "doc_id", "payload")))
    for i, b in enumerate(samples):
        if b is None:
            assert got[i] == (None, None)
            continue
        try:
            assert got[i] == (b.decode("utf-8", "strict"), True)
        except UnicodeDecodeError:
            assert got[i] == (None, False)
    text = spark.createDataFrame([(1, "hello"), (2, None)], "doc_id long, payload string")
    assert sorted(rows(decoding.decode_rows(text, "doc_id", "payload"))) == [(1, "hello", True), (2, None, None)]


def test_decode_quarantine_split(spark):
    df = spark.createDataFrame([(1, bytearray(b"ok")), (2, bytearray(b"\xff")), (3, None)],
                               "doc_id long, payload binary")
    good, bad = decoding.split_decoded(df, "doc_id", "payload")
    assert sorted(r[0] for r in good.collect()) == [1, 3]
    assert [r[0] for r in bad.collect()] == [2]


def test_strip_tokens_regex_is_linear(spark):
    long_token = "a" * 200000
    df = spark.createDataFrame([(long_token + " b@c",)], "text string")
    assert df.select(documents.T.strip_emails(F.col("text"))).first()[0] == long_token + " "
    assert re.fullmatch("a+ ", long_token + " ")


def _random_pages(seed, n_docs=8, max_pages=150):
    """Made-up page rows: white-space-only, empty, NULL and repeated pages, labels
    split across pages, watermark lines, dot runs, e-mails, emoji."""
    rng = random.Random(seed)
    words = ["casa", "IP:", "1.2.3.4", "IP: 10.0.0.1", "a@b.c", "@nome", "...", ".", "😀", "Licenciado para X",
             " ", "\t", "\r\n", "\n", "  ", "ção", "fim."]
    out = []
    for doc in range(n_docs):
        for page in range(1, rng.randint(1, max_pages) + 1):
            kind = rng.random()
            if kind < 0.05:
                text = None
            elif kind < 0.1:
                text = ""
            elif kind < 0.15:
                text = rng.choice([" ", "\n", " \t  "])
            elif kind < 0.2 and doc % 2 == 0:
                text = "texto IP:" + rng.choice(["", " ", "\n"])
            else:
                text = "".join(rng.choice(words) + rng.choice([" ", "", "\n"]) for _ in range(rng.randint(1, 12)))
            out.append((doc, page, text))
            if rng.random() < 0.05:
                out.append((doc, page, text))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [7, 50])
def test_piecewise_chunks_match_whole_documents(spark, seed, width):
    page_rows = _random_pages(seed)
    df = spark.createDataFrame(page_rows, "doc_id long, page_no int, text string").repartition(5)
    dicts = [dict(zip(["doc_id", "page_no", "text"], r)) for r in page_rows]
    full = rows(documents.full_chunks(df, width=width))
    docs = {d: py_clean(t) for d, t in py_keep_empty(dicts).items()}
    want = [(d, k, c) for d, t in docs.items() for k, c in enumerate(py_chunks(t, width))]
    assert same_multiset(full, want), diff(full, want)
    light = rows(documents.light_chunks(df, width=width))
    docs = {d: t.replace("\n", " ").strip() for d, t in py_skip_empty(dicts).items()}
    want = [(d, k, c) for d, t in docs.items() for k, c in enumerate(py_chunks(t, width))]
    assert same_multiset(light, want), diff(light, want)


def _with_metadata_chunk(wav: bytes, payload: bytes) -> bytes:
    """Insert a metadata chunk (odd length, so padded) between the format and data
    chunks of a canonical WAV file made up for the test."""
    meta = b"LIST" + len(payload).to_bytes(4, "little") + payload + (b"\0" if len(payload) % 2 else b"")
    body = wav[12:36] + meta + wav[36:]
    return b"RIFF" + (4 + len(body)).to_bytes(4, "little") + b"WAVE" + body


def test_audio_with_metadata_chunks(spark):
    rng = random.Random(11)
    seg = lambda n: bytes(rng.randrange(256) for _ in range(2 * n))
    a = _with_metadata_chunk(make_wav(seg(25)), b"INFOabc")
    b = _with_metadata_chunk(make_wav(seg(15)), b"x" * 101)
    truncated = _with_metadata_chunk(make_wav(seg(15)), b"y" * 9)[:-3]
    got, want = _check_audio(spark, [(9, 0, a), (9, 1, b), (9, 2, truncated)])
    assert got == want and got[9][5] == 2 and got[9][6] == 1


def test_audio_header_beyond_prefix(spark):
    rng = random.Random(5)
    seg = lambda n: bytes(rng.randrange(256) for _ in range(2 * n))
    big_meta = _with_metadata_chunk(make_wav(seg(30)), b"m" * (audio.HEADER_PREFIX + 17))
    small = make_wav(seg(10))
    got, want = _check_audio(spark, [(4, 0, big_meta), (4, 1, small)])
    assert got == want and got[4][5] == 2


@pytest.mark.parametrize("seed", [4, 5])
def test_page_wise_cleaning_matches_whole_documents(spark, seed):
    page_rows = _random_pages(seed)
    df = spark.createDataFrame(page_rows, "doc_id long, page_no int, text string").repartition(3)
    dicts = [dict(zip(["doc_id", "page_no", "text"], r)) for r in page_rows]
    got = dict(rows(documents.clean_documents_from_pages(df)))
    want = {d: py_clean(t) for d, t in py_keep_empty(dicts).items()}
    assert got == want
