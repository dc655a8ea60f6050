"""Delivery formats of the contract dataset."""

from __future__ import annotations

import json

from forja.plans import contracts, delivery
from helpers import rows


def _slice(record, layout=delivery.REGISTRO1_LAYOUT):
    out, pos = {}, 0
    for name, width in layout:
        if name in delivery.TEXT_FIELDS:
            length = int(record[pos:pos + delivery.LENGTH_WIDTH])
            pos, width = pos + delivery.LENGTH_WIDTH, max(width, length)
            out[name] = record[pos:pos + length]
        else:
            out[name] = record[pos:pos + width]
        pos += width
    assert pos == len(record)
    return out


def _amount(field):
    return int(field) / 100 if field.lstrip("-").isdigit() else float(field)


def test_registro1_fields_decode_back(spark, tables_dir):
    dataset = {(r[0], r[3]): r for r in rows(contracts.contract_dataset_frame(spark, tables_dir))}
    every = rows(delivery.registro1_records(spark, tables_dir))
    records = [r for r in every if r[2][0] == "1"]
    assert len(records) == len(dataset)
    want = sorted((r[0], r[3] or "", role, "".join(filter(str.isalnum, p["cnpj"] or "")), p["id_pessoa"])
                  for r in dataset.values() for i, role in ((7, "T"), (8, "G")) for p in map(dict, r[i]))
    details = [(n, d or "", _slice(r, delivery.DETAIL_LAYOUT)) for n, d, r in every if r[0] == "2"]
    assert sorted((n, d, f["papel"], f["documento"].rstrip(), f["id_pessoa"].rstrip()) for n, d, f in details) == want
    for numero, day, record in records:
        f = _slice(record)
        src = dataset[(numero, day)]
        assert f["tipo_registro"] == "1" and int(f["numero_contrato"]) == int(numero)
        assert f["data_posicao"] == (day.replace("-", "") if day else "00000000")
        assert int(f["saldo_devedor"]) == round((src[4] or 0.0) * 100)
        assert f["codigo_ipoc"] == (src[6] or "")
        assert int(f["qtd_tomadores"]) == len(src[7]) and int(f["qtd_garantidores"]) == len(src[8])


def test_notifications_one_per_contract(spark, tables_dir):
    dataset = rows(contracts.contract_dataset_frame(spark, tables_dir))
    messages = {n: json.loads(m) for n, m in rows(delivery.snp_notifications(spark, tables_dir))}
    assert set(messages) == {r[0] for r in dataset}
    for r in dataset:
        m = messages[r[0]]
        assert m["valor"] == r[1] and len(m["tomadores"]) == len(r[7]) and len(m["garantidores"]) == len(r[8])
    latest = {}
    for r in dataset:
        if r[3] is not None and (r[0] not in latest or r[3] > latest[r[0]]):
            latest[r[0]] = r[3]
    for numero, m in messages.items():
        if numero in latest:
            assert m["posicao_mais_recente"]["data"] == latest[numero]
        else:
            assert m["posicao_mais_recente"] is None


def test_odd_values_are_delivered_and_decode_back(spark, scratch):
    """Made-up rows: ids and codes longer than their fields, and amounts beyond any field."""
    party = "struct<id_pessoa:string,cnpj:string,municipio:string,uf:string>"
    schema = (f"numero_contrato string, valor string, data string, data_posicao string, valor_saldo_devedor double, "
              f"valor_atraso double, codigo_ipoc string, tomadores array<{party}>, garantidores array<{party}>")
    person = {"id_pessoa": "p" * 50, "cnpj": "1" * 30, "municipio": None, "uf": None}
    row = spark.createDataFrame([("1", "1.0E30", "2026-01-01", "2026-01-02", float("nan"), -12.34, "X" * 40 + " ", [person], [])], schema)
    first, detail = sorted(r[2] for r in rows(delivery.format_registro1(row)))
    f, d = _slice(first), _slice(detail, delivery.DETAIL_LAYOUT)
    assert f["codigo_ipoc"] == "X" * 40 + " " and _amount(f["valor_contratacao"]) == 1e30
    assert f["saldo_devedor"].strip() == "NaN" and _amount(f["valor_atraso"]) == -12.34
    assert (d["documento"], d["id_pessoa"]) == ("1" * 30, "p" * 50)
    delivered = rows(delivery.deliver(row, ["Registro1", "SNP"], f"{scratch}/out"))
    assert sorted(delivered) == [(e, "1", "tomador", "p" * 50, "1" * 30) for e in ("Registro1", "SNP")]


def test_registro1_keeps_letters_and_every_party(spark):
    """Made-up tax ids, one with letters."""
    parties = [{"id_pessoa": str(i), "cnpj": "12.ABC.345/01DE-35", "municipio": None, "uf": None} for i in range(1_200)]
    party = "struct<id_pessoa:string,cnpj:string,municipio:string,uf:string>"
    row = spark.createDataFrame(
        [("1", "0.29", None, None, 1.005, None, None, parties, [])],
        f"numero_contrato string, valor string, data string, data_posicao string, valor_saldo_devedor double, "
        f"valor_atraso double, codigo_ipoc string, tomadores array<{party}>, garantidores array<{party}>")
    first, *details = [r[2] for r in rows(delivery.format_registro1(row))]
    assert int(_slice(first)["valor_contratacao"]) == 29 and int(_slice(first)["qtd_tomadores"]) == 1_200
    assert len(details) == 1_200
    assert {_slice(d, delivery.DETAIL_LAYOUT)["documento"].rstrip() for d in details} == {"12ABC34501DE35"}
