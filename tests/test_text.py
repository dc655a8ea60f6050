"""Text functions against plain-Python versions of the same rules, on real page
text and on edge cases (Unicode spaces, CR LF, emoji on chunk boundaries)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from forja.functions import text as T
from forja.operators.chunks import chunk_text
from forja.plans import documents
from helpers import diff, read_pylist, rows, same_multiset

MARKER = "Licenciado para"


def runs(s, belongs):
    """Maximal runs of characters that all belong or all do not, each with that verdict."""
    out = []
    for c in s:
        if out and out[-1][1] == belongs(c):
            out[-1][0] += c
        else:
            out.append([c, belongs(c)])
    return out


def py_collapse_spaces(s):
    return "".join(" " if white else run for run, white in runs(s, lambda c: c in " \t\n\v\f\r"))


def py_flatten(s):
    return " ".join(s.split("\n")).strip()


def py_strip_emails(s):
    """A token goes when an '@' stands somewhere between its first and last characters."""
    return "".join(run for run, white in runs(s, str.isspace) if white or "@" not in run[1:-1])


def py_strip_ips(s):
    kept = ""
    while s:
        end = address_end(s)
        kept, s = (kept, s[end:]) if end else (kept + s[0], s[1:])
    return kept


def address_end(s):
    """End of the labelled address that ``s`` starts with, else 0."""
    if not s.startswith("IP:"):
        return 0
    at = 3
    while at < len(s) and s[at].isspace():
        at += 1
    for part in range(4):
        start = at
        while at < len(s) and s[at].isdecimal():
            at += 1
        if at == start or part < 3 and s[at:at + 1] != ".":
            return 0
        at += part < 3
    return at


def py_strip_marker(s):
    return "\n".join(line.partition(MARKER)[0] for line in s.split("\n"))


def py_collapse_dots(s):
    return "".join("." if dots else run for run, dots in runs(s, lambda c: c == "."))


def py_normalize(s):
    return " ".join(s.split())


def py_clean(s):
    for step in (py_strip_emails, py_strip_ips, py_strip_marker, py_collapse_dots, py_normalize):
        s = step(s)
    return s


CASES = {
    "collapse_spaces": (T.collapse_spaces, py_collapse_spaces),
    "flatten_newlines": (T.flatten_newlines, py_flatten),
    "strip_emails": (T.strip_emails, py_strip_emails),
    "strip_labelled_ips": (T.strip_labelled_ips, py_strip_ips),
    "strip_marker_to_eol": (lambda c: T.strip_marker_to_eol(c, MARKER), py_strip_marker),
    "collapse_dots": (T.collapse_dots, py_collapse_dots),
    "normalize_whitespace": (T.normalize_white_space, py_normalize),
    "clean": (lambda c: T.clean_for_speech(c, MARKER), py_clean),
}

# Edge strings made up for the tests, e-mail-like tokens and addresses included.
EDGE_TEXTS = [
    None, "", " ", " ", "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85 　",
    "  a  \t b   c d  ", "linha\r\nsegunda\r\n", "a\n\n\nb\n",
    "x@y @nome nome@ @a@ a@@b ..@.. (joao@ex.com), fim@x.", "mail:a@b,c d",
    "IP: 10.0.0.1 IP:1.2.3.4.5 ip: 1.1.1.1 IP:\t\n 9.9.9.9 IP: 1.2.3 IP:12.345.6.78",
    "IP: ١٢.3.4.5", "Texto Licenciado para Fulano - f@x.com - IP: 1.2.3.4\r\nresto",
    "Licenciado para\nLicenciado para X\rY\nZ", "fim... e.... e . . e…", "....", ".",
    "😀" * 5 + "a" * 3, "ab😀cd😀", "é́e", " x ",
]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")


@pytest.mark.parametrize("name", sorted(CASES))
def test_edge_texts_match_python(spark, name):
    fn, ref = CASES[name]
    got = dict(rows(_frame(spark, EDGE_TEXTS).select("id", fn(F.col("text")))))
    want = {i: (None if t is None else ref(t)) for i, t in enumerate(EDGE_TEXTS)}
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_page_texts_match_python(spark, tables_dir, name):
    fn, ref = CASES[name]
    pages = read_pylist(tables_dir, "paginas")
    texts = [p["text"] for p in pages]
    got = [r[1] for r in sorted(rows(_frame(spark, texts).select("id", fn(F.col("text")))))]
    want = [None if t is None else ref(t) for t in texts]
    assert got == want


@pytest.mark.parametrize("name", ["collapse_spaces", "normalize_whitespace", "collapse_dots"])
def test_idempotent(spark, tables_dir, name):
    fn, _ = CASES[name]
    once = documents.read_table(spark, tables_dir, "paginas").select("doc_id", fn(F.col("text")).alias("t"))
    twice = once.select("doc_id", fn(F.col("t")).alias("t"))
    assert rows(once) == rows(twice)


def test_clean_result_properties(spark, tables_dir):
    cleaned = rows(documents.clean_documents(spark, tables_dir))
    ws = re.compile(r"\s")
    for _, text in cleaned:
        assert text == text.strip()
        assert not re.search(r"\s\s", text)
        assert ".." not in text and MARKER not in text
        assert not any(re.fullmatch(r".+@.+", tok) for tok in ws.split(text))


def py_chunks(s, width):
    """Cut off one chunk after the other."""
    out = []
    while s:
        out.append(s[:width])
        s = s[width:]
    return out


@pytest.mark.parametrize("width", [1, 2, 3, 5])
def test_chunks_on_edges(spark, width):
    texts = [t for t in EDGE_TEXTS]
    got = rows(chunk_text(_frame(spark, texts).withColumnRenamed("id", "doc_id"), width))
    want = [(i, k, piece) for i, t in enumerate(texts) if t for k, piece in enumerate(py_chunks(t, width))]
    assert same_multiset(got, want), diff(got, want)


def test_chunk_text_on_documents(spark, tables_dir):
    width = 3000
    got = rows(documents.chunk_text(spark, tables_dir, width))
    want = [(d["doc_id"], k, piece) for d in read_pylist(tables_dir, "documents") if d["text"]
            for k, piece in enumerate(py_chunks(d["text"], width))]
    assert same_multiset(got, want), diff(got, want)


def test_chunk_lengths_at_the_boundary(spark):
    texts = ["x" * 2999, "x" * 3000, "x" * 3001, "😀" * 3001]
    got = rows(chunk_text(_frame(spark, texts).withColumnRenamed("id", "doc_id"), 3000)
               .select("doc_id", "chunk_no", F.length("text")))
    assert sorted(got) == [(0, 0, 2999), (1, 0, 3000), (2, 0, 3000), (2, 1, 1), (3, 0, 3000), (3, 1, 1)]


def test_cleaning_is_one_projection_without_python(spark, sf001):
    plan = documents.normalize_whitespace(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
