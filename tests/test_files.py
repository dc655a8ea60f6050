"""File jobs: CSV and JSON ingestion, save modes, format options, day partitions,
and catalog-backed entity extraction."""

from __future__ import annotations

import csv
import json
import os
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forja import tables
from forja.plans import files
from forja.sources import entities, readers, writers
from forja.tables import read_table
from helpers import read_pylist, rows, same_multiset

# People rows made up for the tests: a quoted comma, accents, a NULL age, the
# boundary age 30 and the age 4 that a string comparison would get wrong.
PEOPLE_CSV = ('nome,idade,cidade\n"Silva, Ana",31,São Paulo\nJoão,30,Belém\nZé,4,"Rio, RJ"\n'
              'Bia,,Natal\nCadu,71,Goiânia\nCadu,71,Goiânia\n,45,\n')


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_age_filter_to_parquet(spark, scratch):
    _write(f"{scratch}/in/people.csv", PEOPLE_CSV)
    for _ in range(2):
        out = files.csv_age_filter_to_parquet(spark, f"{scratch}/in/people.csv", f"{scratch}/out")
    assert out.schema.simpleString() == "struct<nome:string,idade:int,cidade:string>"
    assert sorted(rows(out), key=str) == sorted([("Silva, Ana", 31, "São Paulo"), ("Cadu", 71, "Goiânia"),
                                                 ("Cadu", 71, "Goiânia"), (None, 45, None)], key=str)


def test_fields_with_line_breaks_come_back_unchanged(spark, scratch):
    people = [("Ana\nMaria", 31, "Rio, RJ"), ('The "B"', 40, "a\n\nb"), ("plain", 30, "x")]
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/people.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("nome", "idade", "cidade"), *people])
    assert sorted(rows(files.read_headed_csv(spark, f"{scratch}/in/people.csv"))) == sorted(people)
    older = sorted(p for p in people if p[1] > 30)
    assert sorted(rows(files.csv_age_filter_to_parquet(spark, f"{scratch}/in/people.csv", f"{scratch}/one"))) == older
    assert sorted(rows(files.csv_folders_age_filter_to_parquet(spark, [f"{scratch}/in"], f"{scratch}/all", "overwrite"))) == older


def test_csv_read_failure_is_raised(spark, scratch):
    with pytest.raises(AnalysisException):
        files.csv_age_filter_to_parquet(spark, f"{scratch}/missing.csv", f"{scratch}/out")


def test_headed_csv_round_trip_of_table(spark, tables_dir, scratch):
    people = read_table(spark, tables_dir, "pessoas")
    people.coalesce(1).write.options(header="true", ignoreLeadingWhiteSpace="false",
                                     ignoreTrailingWhiteSpace="false").csv(f"{scratch}/csv")
    got = files.read_headed_csv(spark, f"{scratch}/csv")
    assert got.schema.simpleString() == "struct<nome:string,idade:int,cidade:string>"
    assert same_multiset(rows(got), rows(people))


def _folders(scratch):
    _write(f"{scratch}/a/x/y/p1.csv", PEOPLE_CSV)
    _write(f"{scratch}/a/p2.csv", "nome,idade,cidade\nEva,40,Recife\n")
    _write(f"{scratch}/b/ano=2024/z/p3.csv", "nome,idade,cidade\nLia,33,Manaus\nTom,12,Manaus\n")
    return [f"{scratch}/a", f"{scratch}/b"]


def test_csv_folders_and_save_modes(spark, scratch):
    folders, target = _folders(scratch), f"{scratch}/out"
    first = rows(files.csv_folders_age_filter_to_parquet(spark, folders, target, "overwrite"))
    assert len(first) == 6 and {r[0] for r in first} >= {"Eva", "Lia"}
    assert len(files.csv_folders_age_filter_to_parquet(spark, folders, target, "overwrite").columns) == 3
    assert len(rows(files.csv_folders_age_filter_to_parquet(spark, folders, target, "append"))) == 12
    assert len(rows(files.csv_folders_age_filter_to_parquet(spark, folders, target, "ignore"))) == 12
    with pytest.raises(AnalysisException):
        files.csv_folders_age_filter_to_parquet(spark, folders, target, "error")
    with pytest.raises(ValueError):
        files.csv_folders_age_filter_to_parquet(spark, folders, target, None)


def test_csv_folders_with_inference(spark, scratch):
    got = files.csv_folders_age_filter_to_parquet(spark, _folders(scratch), f"{scratch}/o", "overwrite", schema=None)
    assert got.columns == ["nome", "idade", "cidade"] and got.count() == 6


def test_json_records_count(spark, scratch):
    _write(f"{scratch}/root/a/b/p.json", '{"a": 1}\n{"a": \n{"b": [1]}\n')
    _write(f"{scratch}/root/a/empty.json", "")
    _write(f"{scratch}/root/c.json", '{"a": 1}\n{"a": 1}\n')
    assert files.count_json_records(spark, f"{scratch}/root").first()["n"] == 5


def test_json_records_count_on_payloads(spark, tables_dir, scratch):
    payloads = [r["payload"].strip() for r in read_pylist(tables_dir, "registros_usuarios")]
    half = len(payloads) // 2
    _write(f"{scratch}/root/x/1.json", "\n".join(payloads[:half]) + "\n")
    _write(f"{scratch}/root/y/z/2.json", "\n".join(payloads[half:]) + "\n")
    assert files.count_json_records(spark, f"{scratch}/root").first()["n"] == len(payloads)


def test_contract_snapshots_from_json_arrays(spark, tables_dir, scratch):
    raw = read_pylist(tables_dir, "contratos")
    by_day = defaultdict(list)
    for r in raw:
        by_day[r["anomesdia"]].append(r)
    for day, items in by_day.items():
        _write(f"{scratch}/json/day={day}/part.json", json.dumps(items, indent=2, ensure_ascii=False))
    _write(f"{scratch}/json/extra/big.json", json.dumps([{"numero_contrato_servico": 3000000000, "anomesdia": 1,
                                                          "valor_contratacao": 100.0, "data_contratacao": None}]))
    got = files.read_contract_snapshots(spark, f"{scratch}/json")
    assert got.columns == ["anomesdia", "data_contratacao", "numero_contrato_servico", "valor_contratacao"]
    want = [(r["anomesdia"], r["data_contratacao"], r["numero_contrato_servico"], r["valor_contratacao"]) for r in raw]
    assert same_multiset(rows(got), want + [(1, None, 3000000000, 100.0)])


def test_parquet_round_trip(spark, tables_dir, scratch):
    df = read_table(spark, tables_dir, "posicoes_diarias")
    got = files.parquet_round_trip(spark, df, f"{scratch}/rt")
    assert same_multiset(rows(got), rows(df) * 2)


def test_write_with_format_options(spark, tables_dir):
    got = files.write_with_format_options(spark, tables_dir)
    assert same_multiset(rows(got), rows(read_table(spark, tables_dir, "correntistas")))


def test_write_requires_mode(spark, scratch):
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(ValueError):
        writers.write_by_format(df, f"{scratch}/x", "csv", None)
    with pytest.raises(ValueError):
        writers.write_parquet(df, f"{scratch}/x", "replace")


def test_day_partition_read_prunes(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "posicoes_diarias")
    got = files.positions_day(spark, raw, f"{scratch}/store", "2026-01-15")
    want = [tuple(r) + ("2026", "01", "15") for r in rows(raw.where("data_posicao = '2026-01-15'"))]
    assert same_multiset(rows(got), want)
    # A corrupt file in another day's folder, added before a fresh read: the read of
    # day 15 must not open it, while a read of day 16 fails on it.
    _write(f"{scratch}/store/ano=2026/mes=01/dia=16/corrupt.parquet", "not parquet")
    again = readers.scan_day_partition(spark, f"{scratch}/store", files.POSITIONS_BY_DAY, "2026", "01", "15")
    assert same_multiset(rows(again), want)
    with pytest.raises(Exception):
        readers.scan_day_partition(spark, f"{scratch}/store", files.POSITIONS_BY_DAY, "2026", "01", "16").collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(dia" in plan
    count = files.count_in_day(spark, f"{scratch}/store", "2026", "01", "20", "valor_atraso", 0.0).first()["n"]
    assert count > 0
    assert count == raw.where("data_posicao = '2026-01-20' AND valor_atraso = 0.0").count()


def test_catalog_partition_read(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "posicoes_diarias")
    writers.write_partitioned_by_day(raw, f"{scratch}/store", "data_posicao", "overwrite")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS forja_test LOCATION '{scratch}/db'")
    spark.sql("DROP TABLE IF EXISTS forja_test.posicoes")
    spark.sql(f"CREATE TABLE forja_test.posicoes ({tables.POSICOES_DIARIAS}, ano STRING, mes STRING, dia STRING) "
              f"USING parquet PARTITIONED BY (ano, mes, dia) LOCATION '{scratch}/store'")
    spark.sql("ALTER TABLE forja_test.posicoes RECOVER PARTITIONS")
    got = readers.scan_catalog_partition(spark, "forja_test.posicoes", "2026", "01", "15")
    assert got.count() == raw.where("data_posicao = '2026-01-15'").count()
    assert "PartitionFilters" in got._jdf.queryExecution().executedPlan().toString()


def test_catalog_and_file_entities_agree(spark, tables_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS forja_entities")
    for _, (table, _, _) in entities.ENTITIES.items():
        spark.sql(f"DROP TABLE IF EXISTS forja_entities.{table}")
        spark.catalog.createTable(f"forja_entities.{table}", path=f"{tables_dir}/{table}.parquet", source="parquet")
    from_catalog = entities.CatalogEntitySource(spark, "forja_entities")
    from_files = entities.ParquetEntitySource(spark, tables_dir)
    for name in entities.ENTITIES:
        a, b = from_catalog.extract(name), from_files.extract(name)
        assert a.schema == b.schema
        assert same_multiset(rows(a), rows(b))
    every = entities.extract_all(from_catalog)
    for name in entities.ENTITIES:
        one = from_files.extract(name)
        assert same_multiset(rows(every.where(F.col("entidade") == name).select(one.columns)), rows(one))


def test_json_entity_source(spark, tables_dir, scratch):
    raw = read_pylist(tables_dir, "participantes")
    _write(f"{scratch}/participantes/p.json", json.dumps(raw, indent=1))
    got = entities.JsonEntitySource(spark, scratch).extract("participantes")
    assert same_multiset(rows(got), rows(entities.ParquetEntitySource(spark, tables_dir).extract("participantes")))


def test_parquet_filter_is_pushed(spark, sf001):
    df = readers.scan_parquet(spark, f"{sf001}/pessoas.parquet").where(F.col("idade") > 30).select("nome")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(idade), GreaterThan(idade,30)]" in plan
    assert "ReadSchema: struct<nome:string,idade:int>" in plan


def test_hot_day_is_written_by_several_tasks(spark, scratch):
    # Made-up positions: nine in ten fall on one day.
    n = 40000
    rows_ = [(10 ** 9 + i, "2026-01-05" if i % 10 else f"2026-01-{1 + i % 28:02d}", float(i), 0.0, 20260105)
             for i in range(n)]
    df = spark.createDataFrame(rows_, tables.POSICOES_DIARIAS).repartition(8)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        writers.write_partitioned_by_day(df, f"{scratch}/store", "data_posicao", "overwrite")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    hot = os.path.join(scratch, "store", "ano=2026", "mes=01", "dia=05")
    files_written = [f for f in os.listdir(hot) if f.endswith(".parquet")]
    assert len(files_written) > 1
    assert spark.read.parquet(f"{scratch}/store").count() == n
