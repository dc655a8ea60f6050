"""Declared schemas of the raw tables the jobs consume.

Reading with a declared schema skips inference, fixes column types even when a file
is empty, and fails early when a source drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forja.session import table_path

# Contract data: daily snapshots of contracts, parties and persons.
CONTRATOS = ("numero_contrato_servico BIGINT, data_contratacao STRING, "
             "valor_contratacao DOUBLE, anomesdia BIGINT")
PARTICIPANTES = ("identificador_pessoa STRING, tipo_participante BIGINT, "
                 "numero_contrato_servico BIGINT, anomesdia BIGINT")
IDENTIFICACAO_PESSOAS = "cod_ident_pess STRING, num_doc STRING, ano_mes_dia STRING"
DADOS_CADASTRAIS = ("identificacao_pessoa STRING, setor_empresa BIGINT, "
                    "enderecos ARRAY<STRUCT<cidade: STRING, estado: STRING, proposito: ARRAY<BIGINT>>>")
POSICOES_DIARIAS = ("numero_contrato_servico BIGINT, data_posicao STRING, "
                    "valor_saldo_devedor DOUBLE, valor_atraso DOUBLE, anomesdia BIGINT")
POSICOES_DIARIAS_COLUMNS = ["numero_contrato_servico", "data_posicao", "valor_saldo_devedor",
                            "valor_atraso", "anomesdia"]
IPOCS = "numero_contrato_servico BIGINT, codigo_ipoc STRING, anomesdia BIGINT"

# Documents and their audio.
PAGINAS = "doc_id BIGINT, page_no INT, text STRING"
SEGMENTOS_AUDIO = "doc_id BIGINT, chunk_no INT, audio BINARY"
DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# User records as JSON payloads.
REGISTROS_USUARIOS = "record_id BIGINT, recebido_em TIMESTAMP_NTZ, origem STRING, payload STRING"

# People, ratings and account holders.
PESSOAS = "nome STRING, idade INT, cidade STRING"
CLASSIFICACOES = "cpfcnpj STRING, segmento STRING, classificacao STRING"
CORRENTISTAS = "num_doc STRING, tipo_pessoa STRING, nome STRING"

# Order and customer tables.
CUSTOMER = ("c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
            "c_mktsegment STRING")
ORDERS = ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
          "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING")

SCHEMAS = {
    "contratos": CONTRATOS,
    "participantes": PARTICIPANTES,
    "identificacao_pessoas": IDENTIFICACAO_PESSOAS,
    "dados_cadastrais": DADOS_CADASTRAIS,
    "posicoes_diarias": POSICOES_DIARIAS,
    "ipocs": IPOCS,
    "paginas": PAGINAS,
    "segmentos_audio": SEGMENTOS_AUDIO,
    "documents": DOCUMENTS,
    "registros_usuarios": REGISTROS_USUARIOS,
    "pessoas": PESSOAS,
    "classificacoes": CLASSIFICACOES,
    "correntistas": CORRENTISTAS,
    "customer": CUSTOMER,
    "orders": ORDERS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder holding ``<name>.parquet`` per table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
