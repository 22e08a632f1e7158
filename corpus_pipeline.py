"""The corpus pipeline: documents in, packed token sequences out.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; what it
returns is written as Parquet and read again as the next stage's documents.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import line_quality, mixing, packing, shingle_join, surrogates, token_files
from lethe.llm.queries import surrogate_key
from lethe.llm.tables import keyed_rows, read_table, share_package, sized
from lethe.session import checkpoint, new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    share_package(spark)
    good = line_quality.clean_documents(docs).filter("quality.kept")
    return good.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    share_package(spark)
    rows = keyed_rows(docs)
    groups = shingle_join.group_rows(rows.select(F.col("_row").alias("doc_id"), "text"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    member = checkpoint(rows.select("_row", place.alias("place")).join(
        groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row"))
    first = member.groupBy("component_id").agg(F.min("place").alias("first")).select("first._row")
    later = checkpoint(member.select("_row").join(first, "_row", "left_anti"))
    return rows.join(sized(later), "_row", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    share_package(spark)
    out = surrogates.replace_personal_data(docs, surrogate_key(spark))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents as often as it takes them."""
    share_package(spark)
    rows = keyed_rows(docs)
    taken = checkpoint(mixing.mix_sources(rows, keep=["_row"]).filter("taken > 0")
                       .select("_row", (F.col("taken") / F.col("size")).cast("int").alias("_times")))
    return (rows.join(sized(taken), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their sequence and place."""
    share_package(spark)
    pieces = packing.token_pieces(docs, token_files.default_vocabulary("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        target = new_work_dir(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(target)
        docs = spark.read.parquet(target)
    return docs
