"""Tables stored by month: erasing one person, and letting old notices go, without
touching the months that are not concerned."""

from __future__ import annotations

import re
from datetime import date, datetime
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.lookup import SubjectSet
from lethe.operators.addresses import reference_violations
from lethe.operators.erasure import CHANGED, erase_table
from lethe.plans.erase import write_erased
from lethe.plans.rules import resolve_rules, rules_by_table
from lethe.policy import DEFAULT_AS_OF, DEFAULT_STAND_IN, as_utc, minus_years
from lethe.session import checkpoint
from lethe.sources.snapshot import SnapshotWriter, Tables, read_files
from lethe.sources.tables import load_tables

MONTHLY = {"circulation": "xact_start", "billable_xact": "xact_start", "hold_request": "request_time"}
NOTICE_YEARS = 5
_DAY_MICROS = 86_400_000_000


class ErasureRefusedError(ValueError):
    """The person asked for cannot be erased."""


def month_of(time: Column) -> Column:
    """The first day of a time's month, in UTC whatever the session's zone."""
    days = F.floor(F.unix_micros(time.cast("timestamp")) / _DAY_MICROS).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def store_by_month(spark: SparkSession, db: Tables, target: str, times: Mapping[str, str]) -> Tables:
    """A snapshot at ``target`` in which each table of ``times`` has files of its own for
    every month of the time column named there."""
    writer = SnapshotWriter(spark, target, base=db, meta={"step": "months"})

    def save(df: DataFrame, path: str) -> None:
        df.write.partitionBy("_month").mode("errorifexists").parquet(path)

    for name, column in times.items():
        dealt = db[name].withColumn("_month", month_of(F.col(column))).repartitionByRange("_month", column)
        writer.keep(name, spark.read.parquet(writer.write(name, dealt, save=save)).inputFiles())
    writer.publish()
    return load_tables(spark, target, list(db))


def stored_months(files: list[str]) -> dict[date | None, list[str]]:
    """Files by the month that they hold."""
    out: dict[date | None, list[str]] = {}
    for file in files:
        found = re.search(r"/_month=(\d{4}-\d\d-\d\d)/", file)
        out.setdefault(date.fromisoformat(found[1]) if found else None, []).append(file)
    return out


def refused(db: Mapping[str, DataFrame], people: DataFrame, stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Of ``people`` (user_id), those who cannot be erased: unknown, without a profile, the
    stand-in, or owner of an address that someone else refers to."""
    known = db["patron"].filter("profile IS NOT NULL").select(F.col("id").alias("_k"))
    people = checkpoint(people.select(F.col("user_id").cast("long").alias("user_id")).distinct())
    subjects = SubjectSet.materialize(people.select(F.col("user_id").alias("src_usr"), F.lit(stand_in).alias("dest_usr")))
    held = reference_violations(db["patron"], db["patron_address"], subjects).select(F.col("src_usr").alias("user_id"))
    return (people.join(known, F.col("user_id") == F.col("_k"), "left_anti")
            .unionByName(people.filter(F.col("user_id") == stand_in)).unionByName(held).distinct())


def erase_person(spark: SparkSession, db: Tables, user_id: int, target: str, as_of: datetime = DEFAULT_AS_OF,
                 stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Erase one person from all ruled tables into a new snapshot at ``target``.

    Only files that name the person are written anew.  Returns one row per month of
    each monthly table: table_name, month, row_count afterwards, deleted_rows,
    changed_rows, and whether the snapshot has newly written data for it.
    """
    person = spark.createDataFrame([(user_id,)], "user_id long")
    if refused(db, person, stand_in).count():
        raise ErasureRefusedError(f"account {user_id} cannot be erased: it is unknown, has no profile, is the "
                                  "stand-in, or owns an address that someone else refers to")
    as_of, rules = as_utc(as_of), resolve_rules(db.keys())
    subjects = SubjectSet.materialize(person.select(F.col("user_id").alias("src_usr"), F.lit(stand_in).alias("dest_usr")))
    writer = SnapshotWriter(spark, target, base=db,
                            meta={"as_of": as_of.isoformat(), "stand_in": stand_in, "user_id": user_id})
    parts = write_erased(writer, db, subjects, rules, as_of)
    writer.publish()

    report = None
    for name, column in MONTHLY.items():
        month = month_of(F.col(column)).alias("month")
        before = db[name].groupBy(month).agg(F.count("*").alias("_before"))
        hit = parts[name][0]
        touched = read_files(spark, hit) if hit else db[name].limit(0)
        after = (erase_table(touched, rules_by_table(rules)[name], subjects, as_of, track=True)
                 .groupBy(month).agg(F.count("*").alias("_after"), F.count_if(CHANGED).alias("_changed")))
        old = touched.groupBy(month).agg(F.count("*").alias("_touched"))
        rows = before.join(old, "month", "left").join(after, "month", "left").fillna(0, ["_touched", "_after", "_changed"])
        written = [F.lit(m) for m in stored_months(hit) if m]
        part = rows.select(
            F.lit(name).alias("table_name"), "month",
            (F.col("_before") - F.col("_touched") + F.col("_after")).alias("row_count"),
            (F.col("_touched") - F.col("_after")).alias("deleted_rows"), F.col("_changed").alias("changed_rows"),
            (F.col("month").isin(written) if written else F.lit(False)).alias("rewritten"))
        report = part if report is None else report.unionByName(part)
    return report


def age_out_notices(spark: SparkSession, db: Tables, target: str, as_of: datetime = DEFAULT_AS_OF,
                    years: int = NOTICE_YEARS) -> DataFrame:
    """Let go of generated notices once they are ``years`` old.

    ``db`` stores notification_output by month.  Months that lie wholly before the
    cutoff are left out of the new snapshot without being read, the month of the
    cutoff is written anew without the notices made up to then, and later months
    stay where they lie.  Returns per month: month, action (dropped, trimmed or
    kept), notices_before and notices_after.
    """
    cutoff = minus_years(as_of, years)
    edge = cutoff.date().replace(day=1)
    months = stored_months(db.files["notification_output"])
    writer = SnapshotWriter(spark, target, base=db, meta={"as_of": as_utc(as_of).isoformat(), "notice_years": years})
    later = [file for month, files in months.items() if month is None or month > edge for file in files]
    if edge in months:
        writer.write("notification_output", read_files(spark, months[edge]).filter(F.col("create_time") > F.lit(cutoff)), later)
    elif later:
        writer.keep("notification_output", later)
    else:  # an empty table still has its columns
        writer.write("notification_output", db["notification_output"].limit(0))
    writer.publish()

    month = month_of(F.col("create_time")).alias("month")
    before = db["notification_output"].groupBy(month).agg(F.count("*").alias("notices_before"))
    after = (load_tables(spark, target, ["notification_output"])["notification_output"]
             .groupBy(month).agg(F.count("*").alias("notices_after")))
    action = F.when(F.col("month") < edge, "dropped").when(F.col("month") == edge, "trimmed").otherwise("kept")
    return before.join(after, "month", "left").select(
        "month", action.alias("action"), "notices_before", F.coalesce("notices_after", F.lit(0)).alias("notices_after"))
