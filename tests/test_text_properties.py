"""Property tests: the text functions agree with plain Python on random strings
drawn from an alphabet rich in the characters the rules care about."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forja.operators.chunks import chunk_text
from helpers import rows
from test_text import CASES, py_chunks

PARTS = [" ", "\t", "\n", "\r\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", "　",
         "@", "a@b", "x@", "@y", "IP:", "IP: ", "1", "22", "٣", ".", "..", "...", "…", "Licenciado para", "Licenciado",
         "é", "😀", "a", "Z", "-", ",", "ção"]
texts = st.lists(st.lists(st.sampled_from(PARTS), max_size=25).map("".join), min_size=30, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_text_functions_agree_with_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id long, text string")
    cols = [fn(F.col("text")).alias(name) for name, (fn, _) in sorted(CASES.items())]
    got = {r[0]: r[1:] for r in rows(df.select("id", *cols))}
    for i, t in enumerate(batch):
        want = tuple(ref(t) for _, (_, ref) in sorted(CASES.items()))
        assert got[i] == want, repr(t)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts, width=st.integers(min_value=1, max_value=9))
def test_chunks_agree_with_python(spark, batch, width):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "doc_id long, text string")
    got = sorted(rows(chunk_text(df, width)))
    want = sorted((i, k, c) for i, t in enumerate(batch) for k, c in enumerate(py_chunks(t, width)))
    assert got == want
