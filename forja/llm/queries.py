"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forja.llm import (divergence, embeddings, exact, line_templates, mixing, packing, repeats, resampling, simhash,
                       token_counts, token_files, toxicity)
from forja.llm.common import read_corpus
from forja.llm.tokens import tokenizer_file
from forja.session import work_path

# Mixing weights by source, repeating. The first source fades in and the second fades out;
# every schedule's average over training is the source's weight.
MIX_SCHEDULES = [[(0.0, 4.0), (1.0, 6.0)], [(0.0, 3.0), (1.0, 1.0)], mixing.flat(1.0)]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, in training order."""
    docs = read_corpus(spark, tables_dir, "documents")
    return mixing.in_training_order(mixing.mix_sources(docs, MIX_SCHEDULES))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy that stays for it."""
    return exact.exact_groups(read_corpus(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every token of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  path, end_id=1)
    return token_files.read_token_files(spark, path, keep_ids=False)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, marking those over 2048 tokens."""
    return token_counts.count_tokens(read_corpus(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector with the number of vectors at a cosine of 0.95 or more, and its group."""
    return embeddings.embedding_links(read_corpus(spark, tables_dir, "embeddings"), cosine=0.95)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.simhash_groups(read_corpus(spark, tables_dir, "documents"), words=4, distance=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 100 bytes that occur earlier."""
    return repeats.remove_repeats(read_corpus(spark, tables_dir, "documents")).drop("kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without boilerplate lines."""
    return line_templates.drop_recurring_lines(read_corpus(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's distance from the others of its language, and its 200 most typical terms."""
    return divergence.source_divergence(read_corpus(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn to resemble the benchmark texts, with all documents' scores."""
    return resampling.resample(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
