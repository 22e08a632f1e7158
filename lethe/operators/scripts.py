"""Change statements for applying a round to the source database by hand.

The library's own jobs pass DataFrames and never execute this text; it is for
sites that must replay staging, erasure or teardown in the original database.
Statements are one row each, so a library with a third of all eligible
patrons is spread over many tasks rather than concatenated into one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.expressions import is_purge_bucket, purge_bucket_name, quote_literal
from lethe.functions.numbering import number_rows
from lethe.policy import DEFAULT_BUCKET_OWNER, PURGE_BUCKET_PREFIX


def staging_statements(eligible: DataFrame, owner: int = DEFAULT_BUCKET_OWNER,
                       prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """One row per staging statement: per library, the bucket header insert
    (``patron_id`` NULL), and one item insert per eligible patron.

    Columns: library_id, patron_id, statement.
    """
    lib = F.col("home_ou").cast("long")
    q = quote_literal(purge_bucket_name(F.col("shortname"), prefix))
    headers = eligible.select(lib.alias("library_id"), "shortname").distinct().select(
        "library_id", F.lit(None).cast("long").alias("patron_id"),
        F.concat(F.lit("INSERT INTO container.user_bucket (owning_lib, owner, name) VALUES ("),
                 F.col("library_id").cast("string"), F.lit(f", {int(owner)}, "),
                 quote_literal(purge_bucket_name(F.col("shortname"), prefix)),
                 F.lit(") RETURNING id;")).alias("statement"))
    items = eligible.select(
        lib.alias("library_id"), F.col("patron_id").cast("long").alias("patron_id"),
        F.concat(F.lit("INSERT INTO container.user_bucket_item (bucket, target_user) VALUES "
                       "((SELECT id FROM container.user_bucket WHERE owning_lib = "),
                 lib.cast("string"), F.lit(" AND name = "), q, F.lit("), "),
                 F.col("patron_id").cast("string"), F.lit(");")).alias("statement"))
    return headers.unionByName(items)


def change_script_lines(statements: DataFrame) -> DataFrame:
    """Number staging statements as lines: every bucket header in library
    order, then every item in library and patron order.

    Columns: line_no (from 1, contiguous), statement.
    """
    keyed = statements.select(
        F.when(F.col("patron_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_section"),
        "library_id", F.coalesce("patron_id", F.lit(-1).cast("long")).alias("_pid"), "statement")
    numbered = number_rows(keyed, ["_section", "library_id", "_pid"])
    return numbered.select("line_no", "statement")


def purge_script(worklist: DataFrame) -> DataFrame:
    """One erase call per worklist row: ``SELECT actor.usr_delete(<src>, <dest>);``"""
    return worklist.select(
        F.col("src_usr").cast("long").alias("src_usr"),
        F.concat(F.lit("SELECT actor.usr_delete("), F.col("src_usr").cast("string"),
                 F.lit(", "), F.col("dest_usr").cast("string"), F.lit(");"))
        .alias("delete_user_statement"))


def teardown_script(user_bucket: DataFrame, prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """One delete statement per purge bucket, empty or not."""
    return user_bucket.filter(is_purge_bucket(F.col("name"), prefix)).select(
        F.col("id").cast("long").alias("bucket_id"),
        F.concat(F.lit("DELETE FROM container.user_bucket WHERE id = "),
                 F.col("id").cast("string"), F.lit(";")).alias("delete_bucket_statement"))
