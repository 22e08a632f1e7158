"""Snapshots (write once, refuse existing data, publish last, resume) and the
streaming blocklist against its batch form."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lethe.plans import erase as R
from lethe.plans import queries as Q
from lethe.session import new_work_dir
from lethe.sources.snapshot import (
    MANIFEST,
    SnapshotExistsError,
    export_lines,
    read_snapshot,
    write_snapshot,
)
from lethe.sources.tables import ERASURE_TABLES, load_tables
from lethe.streaming.blocklist import blocked_patrons, blocklist_batch, run_blocklist_stream

from helpers import spark_rows, ts


def test_write_snapshot_round_trip_and_refusal(spark, sf0001, tmp_path):
    db = load_tables(spark, sf0001, ["org_unit", "patron", "circulation"])
    target = str(tmp_path / "snap")
    report = {r["table_name"]: (r["row_count"], r["id_sum"]) for r in write_snapshot(spark, db, target).collect()}
    for name, df in db.items():
        want = df.agg(F.count(F.lit(1)), F.sum("id")).first()
        assert report[name] == (want[0], want[1])
    back = read_snapshot(spark, target)
    assert back["patron"].schema.simpleString() == db["patron"].schema.simpleString()
    assert back["patron"].columns == db["patron"].columns
    before = sorted(os.listdir(target))
    with pytest.raises(SnapshotExistsError):
        write_snapshot(spark, db, target)
    assert sorted(os.listdir(target)) == before


def _table_rows(df):
    cols = [c for c in df.columns if c != "passwd"]
    return spark_rows(df.select(*cols))


def test_resumed_erasure_equals_uninterrupted_run(spark, sf0001):
    db = load_tables(spark, sf0001, ERASURE_TABLES)
    whole = new_work_dir(spark, "whole")
    R.erase_from_buckets(spark, db, whole)
    stopped = new_work_dir(spark, "stopped")
    first = ["asset_copy", "billable_xact", "circulation"]
    R.erase_from_buckets(spark, db, stopped, only_tables=first)
    assert not os.path.exists(os.path.join(stopped.removeprefix("file:"), MANIFEST))
    half = os.path.join(stopped.removeprefix("file:"), "tables", "patron", "attempt-partial")
    os.makedirs(half)
    with open(os.path.join(half, "part-00000.parquet"), "wb") as f:
        f.write(b"not a complete table")
    R.erase_from_buckets(spark, db, stopped, only_tables=["hold_request"], resume=True)
    counts = {r["table_name"]: r["row_count"] for r in R.resume_erasure(spark, db, stopped).collect()}
    a, b = read_snapshot(spark, whole), read_snapshot(spark, stopped)
    assert set(a) == set(b)
    for name in a:
        if not name.startswith("report_"):
            assert _table_rows(a[name]) == _table_rows(b[name]), name
            assert counts[name] == a[name].count()
    manifest = json.loads(open(os.path.join(stopped.removeprefix("file:"), MANIFEST)).read())
    assert "attempt-partial" not in manifest["tables"]["patron"]


def test_erasure_leaves_no_reference_to_erased_users(spark, sf0001):
    assert Q.run_subject_reference_audit(spark, sf0001).count() == 0


def test_purge_summary_counts_erased_outcomes(spark, sf0001):
    db = load_tables(spark, sf0001, ERASURE_TABLES)
    result = R.erase_from_buckets(spark, db, new_work_dir(spark, "summary"))
    erased = result.outcomes.filter(F.col("outcome") == "erased").count()
    assert result.summary.first()["total_purged"] == erased


def test_exported_script_parts_read_in_name_order_are_the_script(spark, tmp_path):
    lines = spark.createDataFrame([(i, f"stmt {i};") for i in range(1, 501)],
                                  "line_no BIGINT, statement STRING").repartition(7)
    target = export_lines(lines, str(tmp_path / "script"))
    parts = [p for p in sorted(os.listdir(target)) if p.startswith("part-")]
    text = "".join(open(os.path.join(target, p)).read() for p in parts)
    assert text.splitlines() == [f"stmt {i};" for i in range(1, 501)]


def test_stream_in_two_runs_equals_batch(spark, sf0001, tmp_path):
    circ = spark.read.parquet(os.path.join(sf0001, "circulation.parquet"))
    holds = spark.read.parquet(os.path.join(sf0001, "hold_request.parquet"))
    patron = spark.read.parquet(os.path.join(sf0001, "patron.parquet"))
    org = spark.read.parquet(os.path.join(sf0001, "org_unit.parquet"))
    circ_dir, hold_dir = str(tmp_path / "circ"), str(tmp_path / "holds")
    late = circ.filter(F.col("id") % 2 == 0)
    circ.filter(F.col("id") % 2 == 1).repartition(3).write.parquet(circ_dir)
    holds.repartition(2).write.parquet(hold_dir)
    work = new_work_dir(spark, "stream-test")
    run_blocklist_stream(spark, circ_dir, hold_dir, work, files_per_trigger=1)
    late.repartition(2).write.mode("append").parquet(circ_dir)
    updates = run_blocklist_stream(spark, circ_dir, hold_dir, work, files_per_trigger=2)
    got = spark_rows(blocked_patrons(spark, updates, patron, org))
    want = spark_rows(blocklist_batch(circ, holds, patron, org))
    assert got == want and len(got) > 0
    with pytest.raises(ValueError, match="new folder"):
        run_blocklist_stream(spark, circ_dir, hold_dir, work, as_of=ts(2020, 1, 1))
