"""The contract dataset kept up to date day by day, and the parties of each position day.

The dataset is stored as versions (see ``forja.operators.versions``). A day finds the contracts
that its rows affect and rebuilds those alone; all others stay as they were written. The sources
are first laid out by day, without the contracts that no public entity ever takes part in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.operators import snapshots
from forja.operators.conform import strict_int
from forja.operators.versions import VersionedRows
from forja.plans.changes import SNAPSHOT_DAYS
from forja.plans.contracts import KEY, join_contract_data, participants_among, public_registry
from forja.session import work_path
from forja.tables import read_table

FOLD_AFTER = 6  # versions of the dataset that a day may have to look through


class ContractDataset:
    """A stored contract dataset that takes one snapshot day at a time, in ascending order.

    ``sources`` are the six raw tables by name. The last day can be applied again.
    """

    def __init__(self, sources: dict[str, DataFrame], folder: str) -> None:
        self.spark = sources["contratos"].sparkSession
        # The registry has no days, so its public entities are found once.
        path = f"{folder}/public_entities"
        public_registry(sources["dados_cadastrais"]).write.mode("overwrite").parquet(path)
        self.registry = self.spark.read.parquet(path)
        self.sources = self._by_day(sources)
        self.stored = VersionedRows(self.spark, folder, "numero_contrato")

    def _by_day(self, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The sources with a day, stored in one folder per day, so that a day reads its own rows
        without going through all others. Only contracts that name a public entity on some day can
        be in the dataset; the rest are left out here, once."""
        people = self.registry.select("id_pessoa")
        parties = sources["participantes"]
        contracts = parties.join(people, F.col("identificador_pessoa") == F.col("id_pessoa"), "left_semi").select(KEY).distinct()
        folder, stored = work_path(self.spark, "contract_sources"), {}
        for table, day in SNAPSHOT_DAYS.items():
            if day:
                rows = sources[table]
                rows = (rows.join(contracts, KEY, "left_semi") if KEY in rows.columns
                        else rows.join(people, F.col("cod_ident_pess") == F.col("id_pessoa"), "left_semi")).select(*rows.columns)
                rows.hint("rebalance", day).write.partitionBy(day).parquet(f"{folder}/{table}")
                stored[table] = self.spark.read.schema(rows.schema).parquet(f"{folder}/{table}").select(*rows.columns)
        return stored

    def _known(self, table: str, day: int, exactly: bool = False) -> DataFrame:
        column = F.col(SNAPSHOT_DAYS[table])
        # Whole numbers are compared as stored.
        number = column.cast("bigint") if table == "identificacao_pessoas" else column
        return self.sources[table].where(number == day if exactly else number <= day)

    def affected(self, day: int) -> DataFrame:
        """Contracts that the day's rows name, and those that the day's identified persons take part in."""
        named = [self._known(t, day, exactly=True).select(KEY) for t in ("contratos", "posicoes_diarias", "ipocs", "participantes")]
        people = (self._known("identificacao_pessoas", day, exactly=True).select(F.col("cod_ident_pess").alias("id_pessoa")).distinct()
                  .join(self.registry.select("id_pessoa"), "id_pessoa", "left_semi"))
        theirs = (self._known("participantes", day).select(KEY, F.col("identificador_pessoa").alias("id_pessoa"))
                  .join(people, "id_pessoa", "left_semi").select(KEY))
        return reduce(DataFrame.union, [*named, theirs]).distinct()

    def apply(self, day: int) -> None:
        """Bring the dataset to ``day``."""
        if len(self.stored.parts) >= FOLD_AFTER and day not in self.stored.parts:
            self.stored.fold()
        contracts = self.stored.touch(day, self.affected(day).withColumn("numero_contrato", F.col(KEY).cast("string")))

        def rows(table: str) -> DataFrame:
            return self._known(table, day).join(contracts, KEY, "left_semi")

        people = self.registry.join(snapshots.current_tax_ids(self._known("identificacao_pessoas", day)), "id_pessoa")
        new = join_contract_data(rows("contratos"), rows("posicoes_diarias"), rows("ipocs"),
                                 participants_among(rows("participantes"), people))
        today, old = F.lit(day).cast("bigint"), self.stored.current(before=day, only=contracts)
        if old is None:
            new = new.withColumn("desde", today)
        else:
            old = old.select(F.struct(*new.columns).alias("_old"), F.col("desde").alias("_since"))
            same = (F.col("numero_contrato") == F.col("_old.numero_contrato")) & F.col("data_posicao").eqNullSafe(F.col("_old.data_posicao"))
            kept = F.when(F.struct(*new.columns).eqNullSafe(F.col("_old")), F.col("_since"))
            new = new.join(old, same, "left").select(*new.columns, F.coalesce(kept, today).alias("desde"))
        self.stored.write(day, new)


def snapshot_days(sources: dict[str, DataFrame]) -> list[int]:
    """All snapshot days of the sources, ascending: one number per day."""
    found = [sources[t].select(F.col(c).cast("bigint").alias("dia")) for t, c in SNAPSHOT_DAYS.items() if c]
    return sorted(r.dia for r in reduce(DataFrame.union, found).where("dia IS NOT NULL").distinct().collect())


def refresh_contract_dataset(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The contract dataset brought from its first day to its last, one day at a time.

    ``desde`` is the day since which each row stands exactly as it is.
    """
    folder = target or work_path(spark, "contract_dataset_days")
    sources = {table: read_table(spark, tables_dir, table) for table in SNAPSHOT_DAYS}
    dataset = ContractDataset(sources, folder)
    for day in snapshot_days(sources):
        dataset.apply(day)
    dataset.stored.current().write.mode("overwrite").parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


# Parties of each current position in DuckDB SQL: those of the contract's latest snapshot not after the position day.
PARTIES_ON_POSITION_DAY_SQL = r"""
WITH positions AS (
    SELECT numero_contrato_servico, data_posicao, valor_saldo_devedor,
           CASE WHEN regexp_full_match(data_posicao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(replace(data_posicao, '-', '') AS BIGINT) END AS dia
    FROM posicoes_diarias
    QUALIFY row_number() OVER (PARTITION BY numero_contrato_servico, data_posicao
        ORDER BY anomesdia DESC, valor_saldo_devedor DESC NULLS LAST, valor_atraso DESC NULLS LAST) = 1),
parties AS (SELECT DISTINCT numero_contrato_servico, anomesdia, identificador_pessoa, tipo_participante FROM participantes),
days AS (
    SELECT p.*, (SELECT max(anomesdia) FROM parties s
                 WHERE s.numero_contrato_servico = p.numero_contrato_servico AND s.anomesdia <= p.dia) AS dia_partes
    FROM positions p)
SELECT CAST(d.numero_contrato_servico AS VARCHAR) AS numero_contrato, d.data_posicao, d.valor_saldo_devedor, d.dia_partes,
       s.identificador_pessoa AS id_pessoa, CAST(s.tipo_participante AS INTEGER) AS tipo
FROM days d LEFT JOIN parties s ON s.numero_contrato_servico = d.numero_contrato_servico AND s.anomesdia = d.dia_partes
"""


def parties_of_positions(positions: DataFrame, participantes: DataFrame) -> DataFrame:
    """Each current position with the persons and roles its contract had on that day.

    A contract's snapshot days, at most one number per calendar day, travel as a list to its
    positions. Both joins are plain equality joins, so adaptive execution can split a contract
    with many positions over several tasks.
    """
    parties = participantes.select(F.col(KEY).alias("_contract"), F.col("anomesdia").alias("_day"),
                                   F.col("identificador_pessoa").alias("id_pessoa"),
                                   strict_int(F.col("tipo_participante"), "tipo_participante").alias("tipo")).distinct()
    days = participantes.groupBy(F.col(KEY).alias("_of")).agg(F.collect_set("anomesdia").alias("_days"))
    day = F.when(F.col("data_posicao").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                 F.replace("data_posicao", F.lit("-"), F.lit("")).cast("bigint"))
    placed = (snapshots.current_positions(positions).withColumn("_dia", day).join(days, F.col(KEY) == F.col("_of"), "left")
              .withColumn("dia_partes", F.array_max(F.filter("_days", lambda d: d <= F.col("_dia")))))
    return (placed.join(parties, (F.col(KEY) == F.col("_contract")) & (F.col("dia_partes") == F.col("_day")), "left")
            .select(F.col(KEY).cast("string").alias("numero_contrato"), "data_posicao", "valor_saldo_devedor", "dia_partes", "id_pessoa", "tipo"))


def parties_on_position_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who owed and who guaranteed each position's balance on its day."""
    return parties_of_positions(read_table(spark, tables_dir, "posicoes_diarias"), read_table(spark, tables_dir, "participantes"))
