"""Taking erased people's addresses out of the texts of an erased snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.functions.lookup import SubjectSet, small_side
from lethe.operators.texts import FREE_TEXTS, redacted_texts
from lethe.session import checkpoint
from lethe.sources.snapshot import SnapshotWriter
from lethe.sources.tables import load_tables


def with_free_names(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """``texts`` whose new bucket names got as many spaces as it takes until their owner
    has no other bucket of that name; buckets with lower ids choose first."""
    is_name = (F.col("table_name") == "user_bucket") & (F.col("column_name") == "name")
    new = texts.filter(is_name).select(F.col("row_id").alias("id"), F.col("new_text").alias("_new"))
    owned = buckets.select("id", "owner", "name").join(new, "id", "left")
    bare = F.rtrim(F.coalesce("_new", "name"))
    spaces = (F.length(F.coalesce("_new", "name")) - F.length(bare)).cast("int")
    owned = owned.filter("_new IS NOT NULL OR name IS NOT NULL").select(
        "id", "owner", bare.alias("_bare"), spaces.alias("_spaces"), F.col("_new").isNotNull().alias("_changes"))
    held = owned.filter("NOT _changes").groupBy("owner", "_bare").agg(F.collect_set("_spaces").alias("_held"))
    turn = F.row_number().over(Window.partitionBy("owner", "_bare").orderBy("id"))
    wanted = owned.filter("_changes").withColumn("_turn", turn).join(held, ["owner", "_bare"], "left")
    taken = F.coalesce("_held", F.array().cast("array<int>"))
    free = F.array_except(F.sequence(F.col("_spaces"), F.col("_spaces") + F.size(taken) + F.col("_turn")), taken)
    named = wanted.select(F.col("id").alias("_id"), F.concat("_bare", F.repeat(F.lit(" "), F.get(free, F.col("_turn") - 1)))
                          .alias("_name"))
    return (texts.join(named, is_name & (F.col("row_id") == F.col("_id")), "left")
            .select("table_name", "column_name", "row_id", F.coalesce("_name", "new_text").alias("new_text")))


def write_redacted(spark: SparkSession, patron: DataFrame, erased: str, target: str, people: SubjectSet) -> DataFrame:
    """Write the tables with free texts anew, without the addresses that ``people`` had in
    ``patron``, on top of the snapshot ``erased``; returns every text that changed."""
    db = load_tables(spark, erased, dict.fromkeys(table for table, _ in FREE_TEXTS))
    texts = checkpoint(with_free_names(redacted_texts({**db, "patron": patron}, people), db["user_bucket"]))
    writer = SnapshotWriter(spark, target, base=db, meta={"step": "redaction"})
    for table in dict.fromkeys(table for table, _ in FREE_TEXTS):
        out = db[table]
        for column in [c for t, c in FREE_TEXTS if t == table]:
            new = small_side(texts.filter((F.col("table_name") == table) & (F.col("column_name") == column))
                             .select(F.col("row_id").alias("_id"), F.col("new_text").alias("_text")))
            out = (out.join(new, F.col("id") == F.col("_id"), "left")
                   .withColumn(column, F.coalesce("_text", column)).drop("_id", "_text"))
        writer.write(table, out)
    writer.publish()
    return texts
