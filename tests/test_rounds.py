"""Whole rounds on a small made-up consortium: outcomes, restarts, and the next round."""

import os

import pytest
from pyspark.sql import functions as F

from lethe.operators.erasure import SubjectConflictError
from lethe.plans import queries as Q
from lethe.plans import rounds as W
from lethe.sources.snapshot import ResumeMismatchError, SnapshotExistsError, SnapshotIncompleteError, read_snapshot
from lethe.sources.tables import load_tables

from helpers import spark_rows, ts

FIRST = {101: "erased", 102: "kept", 103: "blocked_address", 104: "blocked_address", 107: "rejected_reference",
         109: "erased", 111: "erased", 999: "unknown"}


def outcomes(df):
    rows = {r["user_id"]: r["outcome"] for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_whoever_was_erased_stays_erased_in_the_next_round(spark, library, tmp_path):
    for name in os.listdir(library):
        os.symlink(os.path.join(library, name), tmp_path / name)
    users = [101, 102, 108, 109, 110]
    spark.createDataFrame([(u, u) for u in users], "id BIGINT, usr BIGINT").write.parquet(str(tmp_path / "actor_card.parquet"))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    got = {r["user_id"]: tuple(r)[1:] for r in
           W.two_rounds(spark, str(tmp_path), first, second, ts(2027, 1, 1), ts(2028, 1, 1)).collect()}
    gone = lambda user, year: f"{user}-PURGED-{year}-01-01 00:00:00+00"
    assert got == {
        101: ("erased", None, gone(101, 2027)), 102: ("kept", "erased", gone(102, 2028)),
        103: ("blocked_address", "blocked_address", "reader"), 104: ("blocked_address", "blocked_address", "reader"),
        107: ("rejected_reference", "rejected_reference", "reader"), 109: ("erased", None, gone(109, 2027)),
        110: (None, "erased", gone(110, 2028)), 111: ("erased", None, gone(111, 2027)), 999: ("unknown", "unknown", None)}
    after = load_tables(spark, second, ["patron", "user_bucket"], ["actor_card"])
    assert [r["usr"] for r in after["actor_card"].collect()] == [108]
    assert after["patron"].filter("email IS NOT NULL").filter(F.col("id").isin(101, 102, 109, 110, 111)).count() == 0
    # Buckets carry over: no library got a second one.
    assert after["user_bucket"].filter("name LIKE 'Purge Eligible - %'").count() == 2


def test_an_interrupted_round_is_finished_with_the_same_parameters(spark, library, tmp_path, monkeypatch):
    target, chosen = str(tmp_path / "round"), dict(as_of=ts(2027, 1, 1), owner=2, stand_in=3)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(W, "erase_from_buckets", stop)
        with pytest.raises(KeyboardInterrupt):
            W.run_round(spark, library, target, **chosen)
    with pytest.raises(SnapshotExistsError):
        W.run_round(spark, library, target, **chosen)
    with pytest.raises(SnapshotIncompleteError):
        load_tables(spark, target, ["patron"])
    for other in (dict(as_of=ts(2027, 1, 2)), dict(owner=1), dict(stand_in=1)):
        with pytest.raises(ResumeMismatchError):
            W.run_round(spark, library, target, **{**chosen, **other}, resume=True)
    result = W.run_round(spark, library, target, **chosen, resume=True)
    assert outcomes(result.outcomes) == FIRST
    assert spark_rows(result.summary) == [(3, 4)]  # erased, and left in buckets: 103, 104, 107 and 999
    after = load_tables(spark, target, ["user_bucket", "hold_request", "asset_copy"])
    assert {(r["owner"], r["name"]) for r in after["user_bucket"].collect()} == {
        (1, "Purge Eligible - BR1"), (2, "Purge Eligible - BR2"), (3, "My list (101)"), (1, "Purge eligible - BR1")}
    assert [(r["id"], r["requestor"]) for r in after["hold_request"].collect()] == [(2, 3)]
    assert {r["creator"] for r in after["asset_copy"].collect()} == {2, 3}


def test_separate_steps_give_the_same_outcomes(spark, library, tmp_path):
    Q.run_review_round(spark, library, str(tmp_path / "steps"))
    alone = Q.run_erase_from_buckets(spark, str(tmp_path / "steps" / "reviewed"), str(tmp_path / "erased"))
    assert outcomes(alone) == {user: outcome for user, outcome in FIRST.items() if outcome != "kept"}


def test_a_stand_in_who_would_be_erased_stops_the_round(spark, library, tmp_path):
    with pytest.raises(SubjectConflictError):
        W.run_round(spark, library, str(tmp_path / "round"), ts(2027, 1, 1), stand_in=101)
    assert not (tmp_path / "round" / "erased" / "_MANIFEST.json").exists()


def test_loans_are_saved_without_the_people(spark, library, tmp_path):
    W.run_round(spark, library, str(tmp_path / "round"), ts(2027, 1, 1))
    saved = read_snapshot(spark, str(tmp_path / "round" / "erased"))["report_aged_loans"]
    assert saved.columns[:5] == ["id", "usr_post_code", "usr_home_ou", "usr_profile", "usr_birth_year"]
    assert spark_rows(saved) == [
        (1, "10001", 4, 11, 1980, 1, 4, 2, 1, ts(2015, 1, 1), ts(2015, 2, 1)),
        (2, None, 4, 11, None, 2, 4, 2, 2, ts(2026, 3, 1), ts(2026, 4, 1))]
