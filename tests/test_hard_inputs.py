"""Inputs that broke simpler readers and checks. All values are made up for these tests."""

from __future__ import annotations

import csv
import struct

from forja.operators import validation as V
from forja.operators.audio import parse_wav_header
from forja.plans import files
from forja.sources import readers


def test_very_long_addresses_get_a_verdict(spark):
    cases = {"a@" + "b." * 100_000 + "c": True, "a😀" * 100_000 + "@b.c": True, "a@b": False, "a@b.c\n": False, "a@@b.c": False,
             "a b@c.d": False, "@b.c": False, "a@-b.c": False, "a@b-.c": False, "a@b..c": False, "ç@ção.é": True, "a@b-1.c": True}
    rows = spark.createDataFrame([(k,) for k in cases], "email string")
    assert {r.email: r.ok for r in rows.select("email", V.email_has_syntax(rows.email).alias("ok")).collect()} == cases


def test_standard_csv_quoting(spark, tmp_path):
    people = [('Ana "Nina" Sá, Jr', "31", "São Paulo"), ("back\\slash", "40", 'ends in "quote"'), ("plain", "50", "x")]
    with open(tmp_path / "people.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("nome", "idade", "cidade"), *people])
    got = readers.scan_csv(spark, str(tmp_path), schema="nome string, idade string, cidade string")
    assert sorted(map(tuple, got.collect())) == sorted(people)


def test_every_json_line_is_one_record(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "x.json").write_text('[{"a":1},{"a":2}]\n[]\n{"a":\n')
    (tmp_path / "a" / "b" / "y.json").write_text('{"a":1}\n\n{"a":1}')
    (tmp_path / "empty.json").write_text("")
    assert files.count_json_records(spark, str(tmp_path)).first().n == 5


def test_extensible_pcm_is_readable():
    pcm = struct.pack("<HHIIHHHHI", 0xFFFE, 1, 16_000, 32_000, 2, 16, 22, 16, 4)
    for subformat, readable in ((1, True), (3, False)):
        fmt = pcm + struct.pack("<H", subformat) + bytes(14)
        body = b"WAVEfmt " + struct.pack("<I", len(fmt)) + fmt + b"data" + struct.pack("<I", 4) + b"abcd"
        assert parse_wav_header(b"RIFF" + struct.pack("<I", len(body)) + body)["readable"] == readable
