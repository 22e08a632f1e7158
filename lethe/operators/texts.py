"""Erased people's e-mail addresses in free text: finding them and taking them out.

Notices, review notes and list names repeat the addresses of their time, also in
rows that belong to a relative or to the stand-in.  Texts are split into pieces at
white space and the characters around addresses; a piece that is an erased
person's address, in any case, is a mention.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.lookup import as_subject_set

# Texts that may name people, by table.
FREE_TEXTS = (("notification_output", "data"), ("bucket_review", "note"),
              ("user_bucket", "name"), ("user_bucket", "description"))
BREAKS = r" \t\r\n<>(),;:"
REMOVED = "purged"


def free_texts(db: Mapping[str, DataFrame], columns: Iterable[tuple[str, str]] = FREE_TEXTS) -> DataFrame:
    """(table_name, column_name, row_id, text) of every text that is not null."""
    out = None
    for table, column in columns:
        part = db[table].filter(F.col(column).isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("id").cast("long").alias("row_id"), F.col(column).alias("text"))
        out = part if out is None else out.unionByName(part)
    return out


def addresses_of(patron: DataFrame, people) -> DataFrame:
    """(user_id, address) of the given people, in lower case; empty ones are left out."""
    subj = as_subject_set(people)
    return (patron.join(subj.ids("_s"), F.col("id") == F.col("_s"), "left_semi").filter("email <> ''")
            .select(F.col("id").cast("long").alias("user_id"), F.lower("email").alias("address")))


def people_in_texts(db: Mapping[str, DataFrame], people) -> DataFrame:
    """Rows whose text mentions one of ``people``: (user_id, table_name, column_name, row_id).

    Up to the subject batch's limit the addresses are broadcast, so no text leaves
    its task.  Beyond it, pieces are shuffled by themselves, without their texts, and
    Spark's runtime filter drops most of them before that.
    """
    subj = as_subject_set(people)
    addresses = addresses_of(db["patron"], subj)
    if subj.small:
        addresses = F.broadcast(addresses)
    pieces = F.array_distinct(F.transform(F.split("text", f"[{BREAKS}]+"),
                                          lambda piece: F.lower(F.rtrim(piece, F.lit(".")))))
    split = free_texts(db).select("table_name", "column_name", "row_id", F.explode(pieces).alias("piece"))
    return (split.filter("piece <> ''").join(addresses, F.col("piece") == F.col("address"))
            .select("user_id", "table_name", "column_name", "row_id").distinct())


def redacted_texts(db: Mapping[str, DataFrame], people) -> DataFrame:
    """The texts that change when ``people``'s addresses are taken out: (table_name,
    column_name, row_id, new_text).

    A notice sent to one of them is overwritten as a whole.  In every other text each
    mention becomes one word, and all else stays character by character.
    """
    subj = as_subject_set(people)
    found = (people_in_texts(db, subj).join(addresses_of(db["patron"], subj), "user_id")
             .groupBy("table_name", "column_name", "row_id").agg(F.collect_set("address").alias("_found")))
    own = (db["notification_output"].join(subj.ids("_s"), F.col("usr") == F.col("_s"), "left_semi")
           .filter(F.col("data").isNotNull() & (F.col("data") != REMOVED))
           .select(F.lit("notification_output").alias("table_name"), F.lit("data").alias("column_name"),
                   F.col("id").cast("long").alias("row_id"), F.lit(REMOVED).alias("new_text")))
    key = ["table_name", "column_name", "row_id"]
    # Pieces and the breaks between them, in turn; a piece keeps its full stops.
    parts = F.regexp_extract_all("text", F.lit(f"([^{BREAKS}]+|[{BREAKS}]+)"), F.lit(1))

    def redact(piece):
        bare = F.rtrim(piece, F.lit("."))
        stops = F.substring(piece, F.length(bare) + 1, F.length(piece))
        return F.when(F.array_contains("_found", F.lower(bare)), F.concat(F.lit(REMOVED), stops)).otherwise(piece)

    others = (free_texts(db).join(found, key).join(own, key, "left_anti")
              .select(*key, F.array_join(F.transform(parts, redact), "").alias("new_text")))
    return own.unionByName(others)
