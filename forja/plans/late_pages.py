"""Speech chunks kept up to date as pages arrive late.

Only documents with a late page are read and cut again, and only chunks that then differ are
reported, so that speech is synthesized again for no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forja.operators.versions import VersionedRows
from forja.plans.changes import dataset_changes
from forja.plans.documents import full_chunks


class ChunkStore:
    """Stored pages of documents and the chunks cut from them, extended delivery by delivery.

    Pages are ``doc_id``, ``page_no`` and ``text``; copies of a page count once, also when they
    arrive again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.pages = VersionedRows(spark, f"{folder}/pages", "doc_id")
        self.chunks = VersionedRows(spark, f"{folder}/chunks", "doc_id")

    def deliver(self, number: int, pages: DataFrame) -> None:
        """Add a delivery's pages and cut its documents anew, from all of their pages."""
        touched = self.pages.touch(number, pages.select("doc_id").distinct())
        known = self.pages.current(before=number, only=touched)
        whole = pages if known is None else known.unionByName(pages)
        self.pages.write(number, whole.distinct())
        self.chunks.touch(number, touched)
        self.chunks.write(number, full_chunks(self.pages.current(only=touched)))

    def changes(self, number: int) -> DataFrame:
        """Chunks that delivery ``number`` added ('incluido'), removed ('excluido', with a NULL
        text) or altered ('alterado'): ``doc_id``, ``chunk_no``, ``mudanca`` and the new ``text``."""
        touched = self.pages.spark.read.parquet(f"{self.chunks.folder}/touched/{number}")
        after = self.chunks.current(before=number + 1, only=touched)
        before = self.chunks.current(before=number, only=touched)
        before = after.limit(0) if before is None else before
        text = F.when(F.col("mudanca") != "excluido", F.col("text"))
        return dataset_changes(before, after, ["doc_id", "chunk_no"]).select("doc_id", "chunk_no", "mudanca", text.alias("text"))


def late_page_changes(spark: SparkSession, on_time: DataFrame, late: DataFrame, folder: str) -> DataFrame:
    """Store the chunks of the pages that came on time, add the late ones, and list what changed."""
    store = ChunkStore(spark, folder)
    store.deliver(0, on_time)
    store.deliver(1, late)
    return store.changes(1)
