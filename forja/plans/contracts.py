"""The contract dataset: current contracts, their daily positions and codes, and the
public entities that take part in them as borrowers or guarantors.

Shared shape of every job here:

1. reduce each daily-snapshot source to its current state (``operators.snapshots``);
   each reduction is one partially aggregated shuffle by its key;
2. join on 64-bit keys and format text columns only at the end.

Persons are joined on their id. One public-entity guarantor may take part in a large
share of all contracts, so that join relies on adaptive execution: its skew handling
splits the hot person's partition, and its run-time join selection broadcasts the
per-person side only when the measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forja.operators import snapshots
from forja.operators.conform import amount_text, strict_int
from forja.plans.entities import amount_text_sql
from forja.session import checkpoint_root, work_path
from forja.tables import read_table

PUBLIC_SECTORS = (1000, 2000, 2001)
BORROWER_CODES = (1,)
GUARANTOR_CODES = (2,)
RANKED_PURPOSES = (1, 2)
BORROWER, GUARANTOR = "tomador", "garantidor"

KEY = "numero_contrato_servico"

# Public-entity participant rows in DuckDB SQL over the raw tables: current
# participants (distinct person and role of each contract's latest snapshot), current
# tax id (latest snapshot day, smallest non-NULL number), persons with exactly one
# distinct registry row in sectors 1000, 2000 or 2001, and the city and state of the
# first address holding purpose 1, else purpose 2.
PUBLIC_ENTITY_ROWS_SQL = """
WITH latest AS (
    SELECT numero_contrato_servico, max(anomesdia) AS anomesdia FROM participantes GROUP BY 1),
current_participants AS (
    SELECT DISTINCT p.numero_contrato_servico, p.identificador_pessoa, p.tipo_participante
    FROM participantes p JOIN latest l USING (numero_contrato_servico, anomesdia)),
latest_ids AS (
    SELECT cod_ident_pess, max(CAST(ano_mes_dia AS BIGINT)) AS dia FROM identificacao_pessoas GROUP BY 1),
tax_ids AS (
    SELECT i.cod_ident_pess AS id_pessoa, min(i.num_doc) AS cnpj
    FROM identificacao_pessoas i JOIN latest_ids l
      ON i.cod_ident_pess = l.cod_ident_pess AND CAST(i.ano_mes_dia AS BIGINT) = l.dia
    GROUP BY 1),
registry AS (
    SELECT identificacao_pessoa AS id_pessoa, min(setor_empresa) AS setor_empresa,
           coalesce(
               list_filter(any_value(enderecos), lambda a: a IS NOT NULL AND list_contains(a.proposito, 1))[1],
               list_filter(any_value(enderecos), lambda a: a IS NOT NULL AND list_contains(a.proposito, 2))[1]
           ) AS endereco
    FROM (SELECT DISTINCT * FROM dados_cadastrais) GROUP BY 1 HAVING count(*) = 1)
SELECT c.numero_contrato_servico, c.identificador_pessoa AS id_pessoa,
       CAST(c.tipo_participante AS INTEGER) AS tipo, t.cnpj, CAST(r.setor_empresa AS VARCHAR) AS setor_empresa,
       r.endereco.cidade AS municipio, r.endereco.estado AS uf
FROM current_participants c
JOIN tax_ids t ON t.id_pessoa = c.identificador_pessoa
JOIN registry r ON r.id_pessoa = c.identificador_pessoa
WHERE r.setor_empresa IN (1000, 2000, 2001)
"""

# Public-entity participants with tax id and sector.
PUBLIC_ENTITIES_SQL = f"""
SELECT CAST(numero_contrato_servico AS VARCHAR) AS numero_contrato, id_pessoa, tipo, cnpj, setor_empresa
FROM ({PUBLIC_ENTITY_ROWS_SQL})
"""

# Public-entity participants with the city and state of their preferred address.
PRIORITIZED_ENTITIES_SQL = f"""
SELECT CAST(numero_contrato_servico AS VARCHAR) AS numero_contrato, id_pessoa, tipo AS tipo_participante,
       municipio, uf
FROM ({PUBLIC_ENTITY_ROWS_SQL})
"""

# Current contracts in DuckDB SQL: per number, the row of the greatest snapshot, then
# the greatest amount, then the greatest signing date (NULL lowest).
CURRENT_CONTRACTS_SQL = """
SELECT numero_contrato_servico, data_contratacao, valor_contratacao, anomesdia FROM contratos
QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico
    ORDER BY anomesdia DESC, valor_contratacao DESC NULLS LAST, data_contratacao DESC NULLS LAST) = 1
"""

# Current positions: per (contract, day), the greatest snapshot, balance, overdue amount.
_CURRENT_POSITIONS_SQL = """
SELECT * FROM posicoes_diarias
QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico, data_posicao
    ORDER BY anomesdia DESC, valor_saldo_devedor DESC NULLS LAST, valor_atraso DESC NULLS LAST) = 1
"""

# Current contracts with their current positions (one NULL row when there are none).
CONTRACT_POSITIONS_SQL = f"""
SELECT CAST(c.numero_contrato_servico AS VARCHAR) AS numero_contrato, {amount_text_sql("c.valor_contratacao")} AS valor,
       c.data_contratacao AS data, p.data_posicao, p.valor_saldo_devedor, p.valor_atraso
FROM ({CURRENT_CONTRACTS_SQL}) c LEFT JOIN ({_CURRENT_POSITIONS_SQL}) p USING (numero_contrato_servico)
"""

# Current contracts with their latest non-NULL code (ties to the smallest code).
CONTRACT_CODES_SQL = f"""
SELECT CAST(c.numero_contrato_servico AS VARCHAR) AS numero_contrato, {amount_text_sql("c.valor_contratacao")} AS valor,
       c.data_contratacao AS data, k.codigo_ipoc
FROM ({CURRENT_CONTRACTS_SQL}) c LEFT JOIN (
    SELECT numero_contrato_servico, codigo_ipoc FROM ipocs WHERE codigo_ipoc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico ORDER BY anomesdia DESC, codigo_ipoc) = 1
) k USING (numero_contrato_servico)
"""

# Public-entity participants with role 1 as 'tomador' and role 2 as 'garantidor'.
PARTIES_BY_ROLE_SQL = f"""
SELECT numero_contrato, id_pessoa, CASE tipo WHEN 1 THEN 'tomador' ELSE 'garantidor' END AS papel,
       cnpj, setor_empresa
FROM ({PUBLIC_ENTITIES_SQL}) WHERE tipo IN (1, 2)
"""

# The contract dataset: positions and code of each current contract with a public
# entity, plus its borrowers (role 1) and guarantors (role 2) sorted by person id.
CONTRACT_DATASET_SQL = f"""
WITH parties AS (
    SELECT numero_contrato_servico,
        list_filter(list(CASE WHEN tipo = 1 THEN {{'id_pessoa': id_pessoa, 'cnpj': cnpj, 'municipio': municipio,
            'uf': uf}} END ORDER BY id_pessoa), lambda e: e IS NOT NULL) AS tomadores,
        list_filter(list(CASE WHEN tipo = 2 THEN {{'id_pessoa': id_pessoa, 'cnpj': cnpj, 'municipio': municipio,
            'uf': uf}} END ORDER BY id_pessoa), lambda e: e IS NOT NULL) AS garantidores
    FROM ({PUBLIC_ENTITY_ROWS_SQL}) GROUP BY 1)
SELECT k.numero_contrato, k.valor, k.data, p.data_posicao, p.valor_saldo_devedor, p.valor_atraso, k.codigo_ipoc,
       parties.tomadores, parties.garantidores
FROM ({CONTRACT_CODES_SQL}) k
JOIN parties ON CAST(parties.numero_contrato_servico AS VARCHAR) = k.numero_contrato
LEFT JOIN ({_CURRENT_POSITIONS_SQL}) p ON CAST(p.numero_contrato_servico AS VARCHAR) = k.numero_contrato
"""

# Current contracts with at least one public-entity participant.
CONTRACTS_WITH_PUBLIC_ENTITY_SQL = f"""
SELECT CAST(numero_contrato_servico AS VARCHAR) AS numero_contrato, {amount_text_sql("valor_contratacao")} AS valor,
       data_contratacao AS data
FROM ({CURRENT_CONTRACTS_SQL})
WHERE CAST(numero_contrato_servico AS VARCHAR) IN (SELECT numero_contrato FROM ({PUBLIC_ENTITIES_SQL}))
"""


def _contract_text(column: str = KEY) -> Column:
    return F.col(column).cast("string").alias("numero_contrato")


def preferred_address(addresses: Column, ranked_purposes=RANKED_PURPOSES) -> Column:
    """The first non-NULL address holding the best-ranked purpose any address holds;
    NULL when none holds a ranked purpose or the list is NULL or empty."""
    def holds(purpose):
        return lambda a: a.isNotNull() & F.array_contains(a["proposito"], purpose)

    picks = [F.try_element_at(F.filter(addresses, holds(p)), F.lit(1)) for p in ranked_purposes]
    return F.coalesce(*picks)


def public_registry(registry: DataFrame, sectors=PUBLIC_SECTORS,
                    ranked_purposes=RANKED_PURPOSES) -> DataFrame:
    """Persons with exactly one distinct registry row in a public sector, with the
    city and state of their preferred address.

    The address choice runs once per person, before any join, so joins carry two
    strings instead of the address list.
    """
    people = snapshots.registry_by_person(registry)
    address = preferred_address(F.col("enderecos"), ranked_purposes)
    return (people.where(~F.col("ambiguous") & F.col("setor_empresa").isin(*sectors))
            .select("id_pessoa", F.col("setor_empresa").cast("string").alias("setor_empresa"),
                    address["cidade"].alias("municipio"), address["estado"].alias("uf")))


def public_entity_rows(participantes: DataFrame, identificacoes: DataFrame, registry: DataFrame,
                       sectors=PUBLIC_SECTORS, ranked_purposes=RANKED_PURPOSES) -> DataFrame:
    """Current participants whose person has an identification and exactly one
    registry row, in a public sector.

    Columns: numero_contrato_servico (64-bit), id_pessoa, tipo, cnpj, setor_empresa,
    municipio, uf. The registry side is joined first because it is the selective one.
    """
    return participants_among(participantes, public_people(identificacoes, registry, sectors, ranked_purposes))


def participants_among(participantes: DataFrame, people: DataFrame) -> DataFrame:
    """Current participants that are among ``people``, with what is known of them."""
    current = snapshots.current_participants(participantes).select(
        KEY, F.col("identificador_pessoa").alias("id_pessoa"),
        strict_int(F.col("tipo_participante"), "tipo_participante").alias("tipo"))
    return (current.join(people, "id_pessoa")
            .select(KEY, "id_pessoa", "tipo", "cnpj", "setor_empresa", "municipio", "uf"))


def public_people(identificacoes: DataFrame, registry: DataFrame, sectors=PUBLIC_SECTORS,
                  ranked_purposes=RANKED_PURPOSES) -> DataFrame:
    """One row per public-entity person: tax id, sector, city and state.

    The table is checkpointed (written to the session's checkpoint folder). That cuts
    its lineage, and the join with the participants then reads two plain shuffles,
    which is the shape adaptive execution needs to split a person who holds a large
    share of all participant rows across several tasks. It is also the shape in
    which the table is broadcast at run time whenever its measured size is small.
    """
    checkpoint_root(identificacoes.sparkSession)
    people = public_registry(registry, sectors, ranked_purposes).join(
        snapshots.current_tax_ids(identificacoes), "id_pessoa")
    return people.checkpoint(eager=True)


def _read_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return public_entity_rows(read_table(spark, tables_dir, "participantes"),
                              read_table(spark, tables_dir, "identificacao_pessoas"),
                              read_table(spark, tables_dir, "dados_cadastrais"))


def public_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contract participants that are public entities, with tax id and sector."""
    rows = _read_entities(spark, tables_dir)
    return rows.select(_contract_text(), "id_pessoa", "tipo", "cnpj", "setor_empresa")


def ambiguous_registry_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of public_entities: persons left out for having differing registry rows."""
    return snapshots.ambiguous_registry_persons(read_table(spark, tables_dir, "dados_cadastrais"))


def role_label(tipo: Column, borrower_codes=BORROWER_CODES, guarantor_codes=GUARANTOR_CODES) -> Column:
    """'tomador' for borrower codes, 'garantidor' for guarantor codes, else NULL."""
    return (F.when(tipo.isin(*borrower_codes), F.lit(BORROWER))
            .when(tipo.isin(*guarantor_codes), F.lit(GUARANTOR)))


def split_parties(rows: DataFrame, borrower_codes=BORROWER_CODES,
                  guarantor_codes=GUARANTOR_CODES) -> DataFrame:
    """Public-entity rows labelled with their role; other and NULL roles dropped."""
    return (rows.withColumn("papel", role_label(F.col("tipo"), borrower_codes, guarantor_codes))
            .where(F.col("papel").isNotNull()))


def parties_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public-entity participants split into borrowers and guarantors."""
    return split_parties(_read_entities(spark, tables_dir)).select(
        _contract_text(), "id_pessoa", "papel", "cnpj", "setor_empresa")


def prioritized_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each public-entity participant with one city and state, from the address with
    the best-ranked purpose."""
    return _read_entities(spark, tables_dir).select(
        _contract_text(), "id_pessoa", F.col("tipo").alias("tipo_participante"), "municipio", "uf")


def _contract_columns(current: DataFrame) -> list[Column]:
    return [_contract_text(), amount_text(F.col("valor_contratacao")).alias("valor"),
            F.col("data_contratacao").alias("data")]


def positions_of_contracts(current: DataFrame, positions: DataFrame) -> DataFrame:
    """Current contracts left-joined to their current positions (64-bit key kept).

    Positions are clustered by contract before the reduction, so the reduction and
    the join share one shuffle of the positions.
    """
    latest = snapshots.current_positions(positions.repartition(KEY))
    return current.join(latest.drop("anomesdia"), KEY, "left")


def contract_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts with each of their current daily positions."""
    current = snapshots.current_contracts(read_table(spark, tables_dir, "contratos"))
    joined = positions_of_contracts(current, read_table(spark, tables_dir, "posicoes_diarias"))
    return joined.select(*_contract_columns(joined), "data_posicao", "valor_saldo_devedor",
                         "valor_atraso")


def contracts_with_codes(current: DataFrame, ipocs: DataFrame) -> DataFrame:
    """Current contracts with their current code, never multiplying rows."""
    return current.join(snapshots.current_codes(ipocs), KEY, "left")


def add_contract_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current contract with its per-contract code where one exists."""
    current = snapshots.current_contracts(read_table(spark, tables_dir, "contratos"))
    joined = contracts_with_codes(current, read_table(spark, tables_dir, "ipocs"))
    return joined.select(*_contract_columns(joined), "codigo_ipoc")


def contracts_with_public_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts with at least one public-entity participant (a semi join, so
    rows never multiply)."""
    current = snapshots.current_contracts(read_table(spark, tables_dir, "contratos"))
    kept = current.join(_read_entities(spark, tables_dir).select(KEY), KEY, "left_semi")
    return kept.select(*_contract_columns(kept))


def parties_per_contract(rows: DataFrame, borrower_codes=BORROWER_CODES,
                         guarantor_codes=GUARANTOR_CODES) -> DataFrame:
    """One row per contract with a public entity: its borrowers and guarantors as
    lists sorted by id_pessoa (empty when a role has no parties)."""
    party = F.struct("id_pessoa", "cnpj", "municipio", "uf")
    label = role_label(F.col("tipo"), borrower_codes, guarantor_codes)
    return rows.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.when(label == BORROWER, party))).alias("tomadores"),
        F.sort_array(F.collect_list(F.when(label == GUARANTOR, party))).alias("garantidores"))


def build_contract_dataset(contratos: DataFrame, posicoes: DataFrame, ipocs: DataFrame,
                           participantes: DataFrame, identificacoes: DataFrame,
                           registry: DataFrame) -> DataFrame:
    """Positions and code of each current contract with a public entity, plus its
    borrowers and guarantors.

    The per-contract party lists double as the "has a public entity" filter (an inner
    join on a table unique by contract), so the entity rows are computed once. The
    contract-level joins come first; positions, which multiply rows, come last.
    """
    return join_contract_data(contratos, posicoes, ipocs, public_entity_rows(participantes, identificacoes, registry))


def join_contract_data(contratos: DataFrame, posicoes: DataFrame, ipocs: DataFrame, entities: DataFrame) -> DataFrame:
    """The contract dataset, given its public-entity rows."""
    parties = parties_per_contract(entities)
    current = snapshots.current_contracts(contratos).join(parties, KEY, "inner")
    joined = positions_of_contracts(contracts_with_codes(current, ipocs), posicoes)
    return joined.select(*_contract_columns(joined), "data_posicao", "valor_saldo_devedor",
                         "valor_atraso", "codigo_ipoc", "tomadores", "garantidores")


def contract_dataset_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract dataset as a lazy DataFrame (not written)."""
    return build_contract_dataset(*(read_table(spark, tables_dir, name) for name in (
        "contratos", "posicoes_diarias", "ipocs", "participantes", "identificacao_pessoas",
        "dados_cadastrais")))


def contract_dataset(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the contract dataset, write it as a Parquet table and return the table."""
    path = target or work_path(spark, "contract_dataset")
    contract_dataset_frame(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_contract_day(current: DataFrame | None, contratos: DataFrame, day: int, target: str) -> DataFrame:
    """The daily run: merge one snapshot day into the current-contracts table and write the
    result to ``target``, which must not be where ``current`` lies. Only that day's rows are
    read from the source, and running a day again changes nothing."""
    snapshots.merge_contract_snapshot(current, contratos.where(F.col("anomesdia") == day)).write.mode("overwrite").parquet(target)
    return contratos.sparkSession.read.parquet(target)


def upsert_contract_snapshots(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the current-contracts table from all snapshot days but the last, then merge the last
    as the daily run does. The merge does not depend on the order of days, so the first load
    takes its days in one pass."""
    root = target or work_path(spark, "current_contracts")
    contratos = read_table(spark, tables_dir, "contratos")
    last = contratos.agg(F.max("anomesdia")).first()[0]
    snapshots.merge_contract_snapshot(None, contratos.where(F.col("anomesdia") < F.lit(last))) \
        .write.mode("overwrite").parquet(f"{root}/first_load")
    return merge_contract_day(spark.read.parquet(f"{root}/first_load"), contratos, last, f"{root}/current")


def snapshot_changes(contratos: DataFrame) -> DataFrame:
    """Per contract, the snapshot days on which its amount or signing date differs from
    its previous snapshot (the first snapshot is not a change).

    Each (contract, day) is first reduced to one row with the same tie rule as the
    current table; the window then runs over one row per day of one contract.
    """
    daily = snapshots.latest_by_key(contratos, [KEY, "anomesdia"], ["valor_contratacao", "data_contratacao"])
    order = Window.partitionBy(KEY).orderBy("anomesdia")
    previous = daily.withColumns({
        "_prev_day": F.lag("anomesdia").over(order),
        "valor_anterior": F.lag("valor_contratacao").over(order),
        "data_anterior": F.lag("data_contratacao").over(order)})
    changed = previous.where(F.col("_prev_day").isNotNull() & (
        ~F.col("valor_contratacao").eqNullSafe(F.col("valor_anterior"))
        | ~F.col("data_contratacao").eqNullSafe(F.col("data_anterior"))))
    return changed.select(
        _contract_text(), "anomesdia",
        amount_text(F.col("valor_anterior")).alias("valor_anterior"),
        amount_text(F.col("valor_contratacao")).alias("valor"),
        "data_anterior", F.col("data_contratacao").alias("data"))


def contract_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot days on which a contract's amount or signing date changed."""
    return snapshot_changes(read_table(spark, tables_dir, "contratos"))


# Positions that arrived after their position day, per snapshot day, in DuckDB SQL.
LATE_POSITIONS_SQL = """
SELECT anomesdia, count(*) AS n_late, count(DISTINCT numero_contrato_servico) AS n_contracts,
       CAST(max(strptime(CAST(anomesdia AS VARCHAR), '%Y%m%d')::DATE - CAST(data_posicao AS DATE)) AS INTEGER)
           AS max_days_late
FROM (SELECT DISTINCT * FROM posicoes_diarias)
WHERE strptime(CAST(anomesdia AS VARCHAR), '%Y%m%d')::DATE > CAST(data_posicao AS DATE)
GROUP BY anomesdia ORDER BY anomesdia
"""


def late_arrivals(positions: DataFrame) -> DataFrame:
    """Per snapshot day, the distinct position rows that arrived after their position
    day: how many, for how many contracts, and the largest delay in days."""
    arrival = F.to_date(F.col("anomesdia").cast("string"), "yyyyMMdd")
    day = F.to_date(F.col("data_posicao"), "yyyy-MM-dd")
    late = positions.distinct().where(arrival > day).withColumn("_days", F.datediff(arrival, day))
    return (late.groupBy("anomesdia")
            .agg(F.count(F.lit(1)).alias("n_late"), F.count_distinct(KEY).alias("n_contracts"),
                 F.max("_days").cast("int").alias("max_days_late"))
            .orderBy("anomesdia"))


def late_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions delivered after their position day, summarised per snapshot day."""
    return late_arrivals(read_table(spark, tables_dir, "posicoes_diarias"))


# Exposure of each public entity, in DuckDB SQL: per person and role, the number of
# current contracts and the exact sum of their balances on each contract's latest
# position day.
PUBLIC_ENTITY_EXPOSURE_SQL = f"""
WITH latest_position AS (
    SELECT numero_contrato_servico, valor_saldo_devedor FROM ({_CURRENT_POSITIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico ORDER BY data_posicao DESC) = 1)
SELECT e.id_pessoa, e.cnpj, CASE e.tipo WHEN 1 THEN 'tomador' ELSE 'garantidor' END AS papel,
       count(*) AS n_contratos,
       CAST(coalesce(sum(CAST(p.valor_saldo_devedor AS DECIMAL(38, 2))), 0) AS DECIMAL(38, 2)) AS saldo_devedor_total
FROM ({PUBLIC_ENTITY_ROWS_SQL}) e
JOIN ({CURRENT_CONTRACTS_SQL}) c USING (numero_contrato_servico)
LEFT JOIN latest_position p USING (numero_contrato_servico)
WHERE e.tipo IN (1, 2)
GROUP BY e.id_pessoa, e.cnpj, e.tipo
"""


def entity_exposure(rows: DataFrame, contratos: DataFrame, positions: DataFrame) -> DataFrame:
    """Per public entity and role, its current contracts and their total balance on
    each contract's latest position day (an exact decimal sum).

    The per-person aggregation is partially aggregated before its shuffle, so a
    person on a large share of the contracts costs no more than others.
    """
    latest = snapshots.current_positions(positions.repartition(KEY))
    last_day = F.max_by(F.col("valor_saldo_devedor"), F.col("data_posicao")).alias("saldo")
    balance = latest.groupBy(KEY).agg(last_day)
    current = snapshots.current_contracts(contratos).select(KEY)
    parties = split_parties(rows).join(current, KEY, "left_semi").join(balance, KEY, "left")
    total = F.sum(F.col("saldo").cast("decimal(38,2)"))
    return parties.groupBy("id_pessoa", "cnpj", "papel").agg(
        F.count(F.lit(1)).alias("n_contratos"),
        F.coalesce(total, F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("saldo_devedor_total"))


def public_entity_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each public entity's current contracts by role and their outstanding balance."""
    return entity_exposure(_read_entities(spark, tables_dir), read_table(spark, tables_dir, "contratos"),
                           read_table(spark, tables_dir, "posicoes_diarias"))


# Overdue contracts per state of their public-entity borrowers, in DuckDB SQL: a
# contract counts once per state when its latest position has an overdue amount.
OVERDUE_BY_STATE_SQL = f"""
WITH latest_position AS (
    SELECT numero_contrato_servico, valor_atraso FROM ({_CURRENT_POSITIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico ORDER BY data_posicao DESC) = 1),
borrower_states AS (
    SELECT DISTINCT numero_contrato_servico, uf FROM ({PUBLIC_ENTITY_ROWS_SQL}) WHERE tipo = 1)
SELECT b.uf, count(*) AS n_contratos_em_atraso,
       CAST(sum(CAST(p.valor_atraso AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS valor_atraso_total
FROM borrower_states b
JOIN ({CURRENT_CONTRACTS_SQL}) c USING (numero_contrato_servico)
JOIN latest_position p USING (numero_contrato_servico)
WHERE p.valor_atraso > 0
GROUP BY b.uf
"""


def overdue_by_borrower_state(rows: DataFrame, contratos: DataFrame, positions: DataFrame) -> DataFrame:
    """Per state (uf) of the public-entity borrowers, the current contracts whose latest
    position has an overdue amount, and the exact total of those amounts."""
    latest = snapshots.current_positions(positions.repartition(KEY))
    overdue = (latest.groupBy(KEY).agg(F.max_by(F.col("valor_atraso"), F.col("data_posicao")).alias("atraso"))
               .where(F.col("atraso") > 0))
    states = split_parties(rows).where(F.col("papel") == BORROWER).select(KEY, "uf").distinct()
    current = snapshots.current_contracts(contratos).select(KEY)
    joined = states.join(current, KEY, "left_semi").join(overdue, KEY)
    return joined.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n_contratos_em_atraso"),
        F.sum(F.col("atraso").cast("decimal(38,2)")).cast("decimal(38,2)").alias("valor_atraso_total"))


def overdue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue current contracts and amounts per state of their public-entity borrowers."""
    return overdue_by_borrower_state(_read_entities(spark, tables_dir), read_table(spark, tables_dir, "contratos"),
                                     read_table(spark, tables_dir, "posicoes_diarias"))


# Guarantee concentration, in DuckDB SQL: each public-entity guarantor's share of the
# outstanding balance (latest position day) of the current contracts with a public
# entity.
GUARANTOR_CONCENTRATION_SQL = f"""
WITH latest_position AS (
    SELECT numero_contrato_servico, valor_saldo_devedor FROM ({_CURRENT_POSITIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico ORDER BY data_posicao DESC) = 1),
entity_rows AS ({PUBLIC_ENTITY_ROWS_SQL}),
base AS (
    SELECT c.numero_contrato_servico, p.valor_saldo_devedor AS saldo
    FROM ({CURRENT_CONTRACTS_SQL}) c LEFT JOIN latest_position p USING (numero_contrato_servico)
    WHERE c.numero_contrato_servico IN (SELECT numero_contrato_servico FROM entity_rows)),
total AS (SELECT CAST(sum(CAST(saldo AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS t FROM base),
per_guarantor AS (
    SELECT e.id_pessoa, e.cnpj, count(*) AS n_contratos,
           CAST(coalesce(sum(CAST(b.saldo AS DECIMAL(38, 2))), 0) AS DECIMAL(38, 2)) AS saldo_garantido
    FROM entity_rows e JOIN base b USING (numero_contrato_servico)
    WHERE e.tipo = 2 GROUP BY e.id_pessoa, e.cnpj)
SELECT g.id_pessoa, g.cnpj, g.n_contratos, g.saldo_garantido,
       CASE WHEN t.t IS NULL OR t.t = 0 THEN NULL
            ELSE CAST(g.saldo_garantido AS DOUBLE) / CAST(t.t AS DOUBLE) END AS participacao
FROM per_guarantor g, total t
"""


def guarantee_concentration(rows: DataFrame, contratos: DataFrame, positions: DataFrame) -> DataFrame:
    """Per public-entity guarantor: its current contracts (among those with a public
    entity), their exact total balance on each contract's latest position day, and
    that total's share of the balance of all those contracts.

    The overall total is one aggregate value, read once on the driver.
    """
    latest = snapshots.current_positions(positions.repartition(KEY))
    balance = latest.groupBy(KEY).agg(F.max_by(F.col("valor_saldo_devedor"), F.col("data_posicao")).alias("saldo"))
    base = (snapshots.current_contracts(contratos).select(KEY)
            .join(rows.select(KEY), KEY, "left_semi").join(balance, KEY, "left"))
    total = base.agg(F.sum(F.col("saldo").cast("decimal(38,2)"))).first()[0]
    guarantors = split_parties(rows).where(F.col("papel") == GUARANTOR).select(KEY, "id_pessoa", "cnpj")
    per_person = guarantors.join(base, KEY).groupBy("id_pessoa", "cnpj").agg(
        F.count(F.lit(1)).alias("n_contratos"),
        F.coalesce(F.sum(F.col("saldo").cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)"))
        .cast("decimal(38,2)").alias("saldo_garantido"))
    share = (F.col("saldo_garantido").cast("double") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return per_person.withColumn("participacao", share)


def guarantor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each public-entity guarantor's share of the outstanding balance of current
    contracts with a public entity."""
    return guarantee_concentration(_read_entities(spark, tables_dir), read_table(spark, tables_dir, "contratos"),
                                   read_table(spark, tables_dir, "posicoes_diarias"))


# Missing position days in DuckDB SQL: for each current contract, every calendar day
# between its first and last position day that has no position row.
POSITION_GAPS_SQL = f"""
WITH days AS (
    SELECT DISTINCT p.numero_contrato_servico, CAST(p.data_posicao AS DATE) AS dia
    FROM posicoes_diarias p JOIN ({CURRENT_CONTRACTS_SQL}) c USING (numero_contrato_servico)),
spans AS (
    SELECT numero_contrato_servico, unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY)) AS dia
    FROM days GROUP BY 1)
SELECT CAST(s.numero_contrato_servico AS VARCHAR) AS numero_contrato, strftime(s.dia, '%Y-%m-%d') AS dia_sem_posicao
FROM spans s ANTI JOIN days d ON d.numero_contrato_servico = s.numero_contrato_servico AND d.dia = s.dia
"""


def missing_position_days(contratos: DataFrame, positions: DataFrame) -> DataFrame:
    """For each current contract, the calendar days between its first and last
    position day that have no position row.

    Each day is compared with the contract's next one, and only the days between are made.
    """
    current = snapshots.current_contracts(contratos).select(KEY)
    following = F.lead("dia").over(Window.partitionBy(KEY).orderBy("dia"))
    gaps = (positions.select(KEY, F.to_date("data_posicao", "yyyy-MM-dd").alias("dia")).distinct()
            .join(current, KEY, "left_semi").withColumn("_next", following)
            .where(F.datediff("_next", "dia") > 1))
    missing = gaps.select(KEY, F.explode(F.sequence(F.date_add("dia", 1), F.date_sub("_next", 1))).alias("dia"))
    return missing.select(_contract_text(), F.date_format("dia", "yyyy-MM-dd").alias("dia_sem_posicao"))


def position_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a position inside each current contract's position span."""
    return missing_position_days(read_table(spark, tables_dir, "contratos"),
                                 read_table(spark, tables_dir, "posicoes_diarias"))


# Restated positions in DuckDB SQL: a (contract, position day) whose balance in a
# snapshot differs from its balance in the previous snapshot that carried it.
RESTATED_POSITIONS_SQL = """
WITH per_snapshot AS (
    SELECT * FROM posicoes_diarias
    QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico, data_posicao, anomesdia
        ORDER BY valor_saldo_devedor DESC NULLS LAST, valor_atraso DESC NULLS LAST) = 1),
ordered AS (
    SELECT *, lag(anomesdia) OVER w AS anomesdia_anterior, lag(valor_saldo_devedor) OVER w AS saldo_anterior
    FROM per_snapshot
    WINDOW w AS (PARTITION BY numero_contrato_servico, data_posicao ORDER BY anomesdia))
SELECT CAST(numero_contrato_servico AS VARCHAR) AS numero_contrato, data_posicao, anomesdia_anterior, anomesdia,
       saldo_anterior, valor_saldo_devedor AS saldo
FROM ordered
WHERE anomesdia_anterior IS NOT NULL AND saldo_anterior IS DISTINCT FROM valor_saldo_devedor
"""


def restated_balances(positions: DataFrame) -> DataFrame:
    """Positions whose balance changed from one snapshot carrying them to the next.

    Each (contract, day, snapshot) is first reduced to one row with the usual tie
    rule; the window then runs over one position's snapshots.
    """
    keys = [KEY, "data_posicao"]
    per_snapshot = snapshots.latest_by_key(positions, keys + ["anomesdia"], ["valor_saldo_devedor", "valor_atraso"])
    order = Window.partitionBy(*keys).orderBy("anomesdia")
    ordered = per_snapshot.withColumns({"anomesdia_anterior": F.lag("anomesdia").over(order),
                                        "saldo_anterior": F.lag("valor_saldo_devedor").over(order)})
    changed = ordered.where(F.col("anomesdia_anterior").isNotNull()
                            & ~F.col("saldo_anterior").eqNullSafe(F.col("valor_saldo_devedor")))
    return changed.select(_contract_text(), "data_posicao", "anomesdia_anterior", "anomesdia", "saldo_anterior",
                          F.col("valor_saldo_devedor").alias("saldo"))


def restated_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position balances restated in a later snapshot, with old and new values."""
    return restated_balances(read_table(spark, tables_dir, "posicoes_diarias"))
