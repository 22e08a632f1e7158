"""Keeping the set of activity-blocked patrons up to date as loans and holds arrive.

Loans and hold requests are read as append-only file streams.  A stateful
streaming aggregate keeps, per user, the latest loan finish or hold request
later than the oldest possible cutoff; its state lives in the checkpoint
folder, so a restarted query resumes where it stopped.  Each micro-batch
appends its updated rows to an output folder.  The latest time is a maximum,
so a batch written twice after a failure changes nothing, and arrival order
and batch sizes do not matter.  Comparing each patron's latest time with
the cutoff of its library is a batch step over the folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators.eligibility import retention_policy
from lethe.policy import DEFAULT_AS_OF, RetentionPolicy, as_utc
from lethe.sources.snapshot import is_file, path_exists
from lethe.sources.tables import table_path


def activity_updates(circulation: DataFrame, hold_request: DataFrame,
                     after: datetime) -> DataFrame:
    """Streaming aggregate: per user, the latest activity later than ``after``."""
    loans = circulation.select(F.col("usr").cast("long").alias("usr"),
                               F.col("xact_finish").cast("timestamp").alias("ts"))
    holds = hold_request.select(F.col("usr").cast("long").alias("usr"),
                                F.col("request_time").cast("timestamp").alias("ts"))
    events = loans.unionByName(holds).filter(
        F.col("usr").isNotNull() & (F.col("ts") > F.lit(after)))
    return events.groupBy("usr").agg(F.max("ts").alias("last_activity"))


def _file_stream(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by its path."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _claim_work_dir(spark: SparkSession, work_dir: str, after: datetime) -> None:
    """Record the cutoff that a stream's state starts from, or check the recorded one.

    Activity up to that cutoff never entered the state, so a run that reaches
    further back would miss it.
    """
    mark = f"{work_dir.rstrip('/')}/after"
    if not path_exists(spark, f"{mark}/_SUCCESS"):
        spark.range(1).select(F.lit(after.isoformat()).alias("value")).write.mode("append").text(mark)
    start = datetime.fromisoformat(spark.read.text(mark).agg(F.max("value")).first()[0])
    if after < start:
        raise ValueError(f"{work_dir} holds activity after {start:%Y-%m-%d} only, and this run needs it "
                         f"from {after:%Y-%m-%d}; start it in a new folder")


def run_blocklist_stream(spark: SparkSession, circulation_path: str, hold_path: str,
                         work_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         policy: RetentionPolicy = RetentionPolicy(),
                         files_per_trigger: int | None = None) -> str:
    """Process every file that has arrived so far and stop.

    Returns the folder of per-batch updates.  Calling it again with the same
    ``work_dir`` continues from the checkpoint; an earlier date or a longer
    retention than that of its first run is refused.
    """
    after = policy.earliest_cutoff(as_utc(as_of))
    _claim_work_dir(spark, work_dir, after)
    circ = _file_stream(spark, circulation_path, files_per_trigger)
    holds = _file_stream(spark, hold_path, files_per_trigger)
    updates = activity_updates(circ, holds, after)
    out = f"{work_dir.rstrip('/')}/updates"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    query = (updates.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a stream's output folder exists yet (no batch writes nothing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def blocked_patrons(spark: SparkSession, updates_path: str, patron: DataFrame,
                    org_unit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Patrons whose latest activity is after their library's cutoff."""
    if is_file(spark, updates_path) or _has_data(spark, updates_path):
        updates = spark.read.parquet(updates_path)
    else:
        updates = spark.createDataFrame([], "usr BIGINT, last_activity TIMESTAMP, batch_id BIGINT")
    latest = updates.groupBy("usr").agg(F.max("last_activity").alias("last_activity"))
    cut = retention_policy(org_unit, as_utc(as_of), policy).select(
        F.col("library_id").alias("_lib"), "cutoff")
    who = patron.select(F.col("id").cast("long").alias("patron_id"), "home_ou")
    who = who.join(cut, who["home_ou"] == cut["_lib"], "inner")
    j = who.join(latest, who["patron_id"] == latest["usr"], "inner")
    return (j.filter(F.col("last_activity") > F.col("cutoff"))
            .select("patron_id", F.col("last_activity").cast("timestamp").alias("last_activity")))


def activity_blocklist(spark: SparkSession, location: str, work_dir: str,
                       as_of: datetime = DEFAULT_AS_OF,
                       policy: RetentionPolicy = RetentionPolicy(),
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream the loan and hold tables under ``location`` to the end, then
    return (patron_id, last_activity) for every activity-blocked patron."""
    updates = run_blocklist_stream(spark, table_path(location, "circulation"),
                                   table_path(location, "hold_request"), work_dir,
                                   as_of, policy, files_per_trigger)
    patron = spark.read.parquet(table_path(location, "patron"))
    org_unit = spark.read.parquet(table_path(location, "org_unit"))
    return blocked_patrons(spark, updates, patron, org_unit, as_of, policy)


def blocklist_batch(circulation: DataFrame, hold_request: DataFrame, patron: DataFrame,
                    org_unit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """The same result computed in one batch over whole tables."""
    latest = activity_updates(circulation, hold_request, policy.earliest_cutoff(as_utc(as_of)))
    cut = retention_policy(org_unit, as_utc(as_of), policy).select(
        F.col("library_id").alias("_lib"), "cutoff")
    who = patron.select(F.col("id").cast("long").alias("patron_id"), "home_ou")
    who = who.join(cut, who["home_ou"] == cut["_lib"], "inner")
    j = who.join(latest, who["patron_id"] == latest["usr"], "inner")
    return (j.filter(F.col("last_activity") > F.col("cutoff"))
            .select("patron_id", "last_activity"))
