"""Tables brought up to date by adding versions.

A version lists the keys it touched and holds all their rows; it replaces whatever earlier
versions hold of them. Other keys are neither read nor written. ``fold`` gathers old versions
into one, so that readers need not go through many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedRows:
    """Rows stored below ``folder`` by numbered version, replaced key by key."""

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self.spark, self.folder, self.key = spark, folder, key
        self.parts: dict[int, str] = {}
        self.schemas: dict[str, StructType] = {}

    def touch(self, version: int, touched: DataFrame) -> DataFrame:
        """Store the keys that ``version`` replaces, one row each, and read them back."""
        self._store("touched", touched, version, str(version))
        return self._read("touched", [str(version)]).drop("_version")

    def write(self, version: int, rows: DataFrame) -> None:
        """Store all rows of the keys that ``version`` touched. A version can be written again."""
        self._store("rows", rows, version, str(version))
        self.parts[version] = str(version)

    def _store(self, name: str, frame: DataFrame, version: int, part: str) -> None:
        stamped = frame.withColumn("_version", F.lit(version).cast("bigint"))
        stamped.write.mode("overwrite").parquet(f"{self.folder}/{name}/{part}")
        self.schemas[name] = stamped.schema

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        # The schema is known; finding it in the files would take a job for each read.
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{self.folder}/{name}/{p}" for p in parts])

    def current(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """Each key's rows from its latest version, or from the latest one before ``before``; None
        if there is no version. ``only`` names the keys to read."""
        parts = [p for v, p in self.parts.items() if before is None or v < before]
        if not parts:
            return None
        touched, rows = self._read("touched", parts), self._read("rows", parts)
        latest = touched.groupBy(self.key).agg(F.max("_version").alias("_version"))
        if only is not None:
            latest = latest.join(only, self.key, "left_semi")
        return rows.join(latest, [self.key, "_version"], "left_semi").drop("_version")

    def fold(self) -> None:
        """Gather all versions into the last one. The old files stay for readers that use them."""
        last = max(self.parts, default=None)
        if last is None or len(self.parts) == 1:
            return
        folded = f"{last}-from-{min(self.parts)}"
        everything = self.current()
        keys = everything.select(self.key).distinct()
        for name, frame in (("rows", everything), ("touched", keys)):
            self._store(name, frame, last, folded)
        self.parts = {last: folded}
