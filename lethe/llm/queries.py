"""Ready-made corpus jobs over a folder of tables, one function per job.

Each takes a session and the folder with the tables ``documents`` or
``embeddings`` (one Parquet file or folder each) and works on the whole table.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import (
    line_quality,
    mixing,
    near_copies,
    neighbours,
    packing,
    ppm,
    repeats,
    secret_scan,
    shingle_join,
    surrogates,
    token_files,
    whitening,
)
from lethe.llm.tables import read_table
from lethe.session import new_work_dir

SURROGATE_KEY = "lethe-surrogates"  # for trials; spark.lethe.surrogateKey holds a deployment's own


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are derived from, by the session's settings."""
    return spark.conf.get("spark.lethe.surrogateKey", SURROGATE_KEY)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, location, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)


def model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Language-model score of every document, beside a word-frequency base line."""
    return ppm.score_documents(read_table(spark, location, "documents"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document a mix of 150 % of all words takes."""
    return mixing.mix_sources(read_table(spark, location, "documents"))


def token_id_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as packed token ids and report what the files hold."""
    target = new_work_dir(spark, "token-ids")
    token_files.write_token_files(read_table(spark, location, "documents"), target,
                                  token_files.default_vocabulary("byte_bpe_50k.json"))
    return token_files.token_file_digest(spark, target)


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, location, "documents"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Repetition counts of every document, and whether it is worth keeping."""
    return line_quality.judge_documents(read_table(spark, location, "documents"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, location, "documents"), 4, 85)


def private_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    docs = surrogates.replace_personal_data(read_table(spark, location, "documents"), surrogate_key(spark))
    return docs.select("doc_id", "n_entities", "text")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, location, "documents"),
                                  token_files.default_vocabulary("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


def unrepeated_documents(spark: SparkSession, location: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes seen before."""
    return repeats.remove_repeats(read_table(spark, location, "documents")).drop("kept")


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """All vectors on their 32 strongest components, each of unit variance."""
    white = whitening.whiten(read_table(spark, location, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def first_copies(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, by min-max hashing."""
    return near_copies.near_copies(read_table(spark, location, "documents"), 5, 85)
