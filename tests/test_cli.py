"""The command-line runner lists every ready-made job and runs one into a new folder."""

import os

import pytest

from pyspark.sql import functions as F

from lethe.__main__ import jobs, main
from lethe.sources.snapshot import ResumeMismatchError, read_manifest, read_snapshot
from lethe.sources.tables import ERASURE_TABLES


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "eligible_patrons" in listed and "erase_from_buckets" in listed
    assert set(listed) == set(jobs())


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "eligible")
    assert main(["eligible_patrons", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["eligible_patrons", sf0001, out])
    assert os.path.isdir(out)


def test_refuses_options_a_job_does_not_take(sf0001, tmp_path):
    with pytest.raises(SystemExit):
        main(["eligible_patrons", sf0001, str(tmp_path / "x"), "--stand-in", "1"])


def test_review_and_erasure_chain_over_every_ruled_table(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in (*ERASURE_TABLES, "bucket_review"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tables / f"{name}.parquet")
    # Library cards and messages made up for the test, one of each for every account.
    users = spark.read.parquet(str(tables / "patron.parquet")).select(F.col("id").alias("usr")).distinct()
    users.withColumn("id", F.col("usr")).write.parquet(str(tables / "actor_card.parquet"))
    users.withColumn("editor", F.col("usr")).withColumn("id", F.col("usr")).select(
        "id", F.lit(None).cast("long").alias("usr"), "editor", F.lit("t").alias("title"),
        F.lit("m").alias("message"), F.lit(None).cast("timestamp").alias("read_date")).write.parquet(
        str(tables / "actor_usr_message.parquet"))

    day = ["--as-of", "2027-02-03"]
    round_, erased = str(tmp_path / "round"), str(tmp_path / "erased")
    main(["review_round", str(tables), str(tmp_path / "members"), "--target", round_, *day])
    step = ["--snapshot", f"{round_}/reviewed", "--target", erased, "--stand-in", "2"]
    main(["erase_from_buckets", str(tables), str(tmp_path / "outcomes"), *step, *day])

    members = {r.target_user for r in spark.read.parquet(str(tmp_path / "members")).collect()}
    outcomes = {r.user_id: r.outcome for r in spark.read.parquet(str(tmp_path / "outcomes")).collect()}
    assert set(outcomes) == members
    gone = {user for user, outcome in outcomes.items() if outcome == "erased"}
    assert gone
    after = read_snapshot(spark, erased)
    everyone = {r.usr for r in users.collect()}
    assert {r.usr for r in after["actor_card"].collect()} == everyone - gone
    assert {r.id: r.editor for r in after["actor_usr_message"].collect()} == {
        user: 2 if user in gone else user for user in everyone}
    assert read_manifest(spark, erased)["as_of"].startswith("2027-02-03")

    with pytest.raises(ResumeMismatchError):
        main(["resume_erasure", str(tables), str(tmp_path / "again"), *step, "--as-of", "2027-02-04"])
    main(["resume_erasure", str(tables), str(tmp_path / "again"), *step, *day])
    assert spark.read.parquet(str(tmp_path / "again")).filter("table_name = 'actor_card'").count() == 1
