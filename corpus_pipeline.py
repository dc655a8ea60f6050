"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near copies; the rest is mixed to the source
weights in training order and packed into sequences. Each stage's result is written as
Parquet to the shared work folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forja.llm import exact, mixing, packing, simhash, toxicity
from forja.llm.common import materialise, read_corpus
from forja.llm.queries import MIX_SCHEDULES
from forja.llm.tokens import tokenizer_file


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    return toxicity.drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal text."""
    return simhash.drop_near_copies(docs, words=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order with their time, repeated as the source weights ask."""
    return mixing.mixed_documents(docs, MIX_SCHEDULES, time_col="training_time")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token in sequences of 1024, numbered in training order."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), time_col="training_time")


STAGES = [
    ("remove toxic", remove_toxic),
    ("remove copies", remove_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
