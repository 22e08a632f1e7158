"""Households, mentions in texts, review sheets, and tables stored by month."""

import os

import pytest
from pyspark.sql import functions as F

from lethe.operators.addresses import blocked_households, household_outcomes
from lethe.operators.audit import round_change_log
from lethe.operators.texts import people_in_texts, redacted_texts
from lethe.plans import monthly as M
from lethe.plans import queries as Q
from lethe.plans.redact import with_free_names
from lethe.plans.rules import resolve_rules
from lethe.sources.snapshot import locate_tables
from lethe.sources.tables import load_tables

from helpers import patrons, spark_rows, ts


def staged(spark, users):
    return spark.createDataFrame([(u,) for u in users], "target_user BIGINT")


def test_households_join_over_chains_of_any_length(spark):
    chain = [{"id": i, "mailing_address": i, "billing_address": i + 1} for i in range(1, 41)]
    others = [{"id": 50, "mailing_address": 500, "billing_address": 500}, {"id": 60, "mailing_address": 600},
              {"id": 61, "billing_address": 600}, {"id": 70}, {"id": 71}]
    people = patrons(spark, chain + others)
    got = blocked_households(people, staged(spark, [7, 40, 40, 50, 60, 61, 70, 999]))
    assert spark_rows(got) == [(7, 1, 40, 2), (40, 1, 40, 2), (60, 60, 2, 2), (61, 60, 2, 2)]


def test_households_are_erased_whole_or_not_at_all(spark):
    pair = lambda a, b, **more: [{"id": a, "mailing_address": a, **more}, {"id": b, "billing_address": a}]
    people = patrons(spark, [*pair(10, 11), *pair(20, 21), *pair(30, 31, profile=None), *pair(40, 41), *pair(50, 51),
                             *pair(60, 1), {"id": 99, "mailing_address": 991}])
    addresses = spark.createDataFrame([(991, 41, None), (52, 51, None), (53, 50, 52), (71, 99, 20), (20, 3, None)],
                                      "id BIGINT, usr BIGINT, replaces BIGINT")
    everyone = staged(spark, [10, 11, 20, 30, 31, 40, 41, 50, 51, 60, 1])
    got = {r["user_id"]: r["outcome"] for r in household_outcomes(people, addresses, everyone, 1).collect()}
    assert got == {10: "erased", 11: "erased", 20: "incomplete", 30: "incomplete", 31: "incomplete",
                   40: "rejected_reference", 41: "rejected_reference", 50: "erased", 51: "erased",
                   60: "incomplete", 1: "incomplete"}


def test_mentions_are_whole_pieces_in_any_case(spark):
    people = patrons(spark, [{"id": 1, "email": "Ann.Lee@x.test"}, {"id": 2, "email": "ann.lee@X.test"},
                             {"id": 3, "email": ""}, {"id": 4, "email": None}, {"id": 5, "email": "bo@x.test"}])
    texts = ["To: Ann <ANN.LEE@x.test>, and again ann.lee@x.test", "write to ann.lee@x.test...", "(ann.lee@x.test;bo)",
             "xann.lee@x.test", "ann.lee@x.test.org", None, "", "ann.lee@x.test/bo@x.test", "a\tbo@x.test\nb", " : . "]
    notices = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, data STRING")
    reviews = spark.createDataFrame([(7, "mail:bo@x.test")], "id BIGINT, note STRING")
    buckets = spark.createDataFrame([(8, "bo@x.test", "of Bo@x.test")], "id BIGINT, name STRING, description STRING")
    db = {"patron": people, "notification_output": notices, "bucket_review": reviews, "user_bucket": buckets}
    erased = spark.createDataFrame([(u, 9) for u in (1, 2, 3, 4)], "src_usr BIGINT, dest_usr BIGINT")
    data = ("notification_output", "data")
    assert spark_rows(people_in_texts(db, erased)) == sorted((u, *data, row) for u in (1, 2) for row in (0, 1, 2))
    bo = spark.createDataFrame([(5, 9)], "src_usr BIGINT, dest_usr BIGINT")
    assert spark_rows(people_in_texts(db, bo)) == [
        (5, "bucket_review", "note", 7), (5, *data, 8), (5, "user_bucket", "description", 8), (5, "user_bucket", "name", 8)]


def test_each_library_gets_only_its_own_sheet(spark, library, tmp_path):
    Q.run_stage_purge_candidates(spark, library, str(tmp_path / "staged"))
    target = str(tmp_path / "sheets")
    sheets = Q.run_library_review_sheets(spark, str(tmp_path / "staged"), target)
    rows = {(r["library_name"], r["user_id"]): (r["usrname"], r["last_activity"] and r["last_activity"].year,
                                                r["eligible"], r["shares_address"]) for r in sheets.collect()}
    one = "Branch One"
    assert rows == {(one, 101): ("first", 2015, True, False), (one, 102): ("reader", None, True, False),
                    (one, 103): ("reader", None, True, True), (one, 104): ("reader", None, True, True),
                    (one, 107): ("reader", None, True, False), (one, 999): (None, None, False, False),
                    ("Another Branch", 111): ("reader", None, True, False)}
    folders = {name for name in os.listdir(target) if name.startswith("sheet=")}
    ids = {r["bucket_id"] for r in sheets.collect()}
    assert folders == {f"sheet={i}" for i in ids} and len(ids) == 2
    alone = spark.read.parquet(f"{target}/sheet=10")
    assert {r["user_id"] for r in alone.collect()} == {101, 102, 103, 104, 107, 999}


def test_one_person_is_erased_without_touching_other_months(spark, library, tmp_path):
    report = Q.run_erase_on_request(spark, library, str(tmp_path / "request"), user_id=101)
    month = lambda y, m: ts(y, m, 1).date()
    assert spark_rows(report) == [
        ("billable_xact", month(2014, 1), 1, 1, 0, True),
        ("circulation", month(2014, 1), 1, 0, 0, False), ("circulation", month(2015, 1), 0, 2, 0, True),
        ("circulation", month(2022, 5), 1, 0, 1, True), ("circulation", month(2026, 3), 1, 0, 0, False),
        ("hold_request", month(2014, 1), 0, 1, 0, True), ("hold_request", month(2014, 3), 1, 0, 1, True)]
    before = locate_tables(spark, str(tmp_path / "request" / "months")).files
    after = locate_tables(spark, str(tmp_path / "request" / "erased")).files
    kept = [f for f in before["circulation"] if "2014-01" in f or "2026-03" in f]
    assert set(kept) == set(before["circulation"]) & set(after["circulation"]) and len(kept) == 2
    assert after["org_unit"] == before["org_unit"]
    now = load_tables(spark, str(tmp_path / "request" / "erased"), ["circulation", "patron", "user_bucket"])
    assert {(r["id"], r["circ_staff"]) for r in now["circulation"].collect()} == {(2, 2), (3, 1), (4, 2)}
    assert now["patron"].filter("id = 101").first()["usrname"].startswith("101-PURGED-")
    assert "My list (101)" in {r["name"] for r in now["user_bucket"].collect()}


@pytest.mark.parametrize("user", [1, 999, 107])
def test_a_refused_request_writes_nothing(spark, library, tmp_path, user):
    with pytest.raises(M.ErasureRefusedError):
        M.erase_person(spark, load_tables(spark, library), user, str(tmp_path / "erased"))
    assert not (tmp_path / "erased").exists()


def test_notices_go_when_they_are_five_years_old(spark, tmp_path):
    cutoff = ts(2022, 1, 15)
    times = [ts(2009, 3, 1), ts(2021, 12, 31), cutoff.replace(microsecond=0), cutoff.replace(microsecond=1),
             ts(2022, 1, 31), ts(2022, 2, 1), ts(2026, 12, 31)]
    source = tmp_path / "tables"
    spark.createDataFrame(list(enumerate(times)), "id BIGINT, create_time TIMESTAMP").write.parquet(
        str(source / "notification_output.parquet"))
    target = str(tmp_path / "notices")
    report = Q.run_notification_output_retention(spark, str(source), target, as_of=ts(2027, 1, 15))
    assert [tuple(r)[1:] for r in report.orderBy("month").collect()] == [
        ("dropped", 1, 0), ("dropped", 1, 0), ("trimmed", 3, 2), ("kept", 1, 1), ("kept", 1, 1)]
    left = load_tables(spark, f"{target}/kept", ["notification_output"])["notification_output"]
    assert left.columns == ["id", "create_time"] and sorted(r["id"] for r in left.collect()) == [3, 4, 5, 6]
    none = Q.run_notification_output_retention(spark, str(source), str(tmp_path / "all"), as_of=ts(2040, 1, 1))
    assert none.agg(F.sum("notices_after")).first()[0] == 0


def test_addresses_are_taken_out_of_all_texts(spark):
    people = patrons(spark, [{"id": 1, "email": "Ann.Lee@x.test"}, {"id": 2}])
    texts = [(1, 1, "Dear Ann"), (2, 2, "cc  <ANN.LEE@x.test>;\n ann.lee@x.test.. ok"), (3, None, "xann.lee@x.test"),
             (4, 1, None), (5, 1, "purged"), (6, None, "ann.lee@x.test")]
    buckets = [(1, 7, "for ann.lee@x.test", None), (2, 7, "for purged", "Ann.Lee@x.test, and all"), (3, 7, "for purged  ", None),
               (4, 7, "for Ann.Lee@x.test", None), (5, 8, "for ann.lee@x.test", None), (6, 8, None, None)]
    db = {"patron": people,
          "notification_output": spark.createDataFrame(texts, "id BIGINT, usr BIGINT, data STRING"),
          "bucket_review": spark.createDataFrame([(1, "(ann.lee@x.test)")], "id BIGINT, note STRING"),
          "user_bucket": spark.createDataFrame(buckets, "id BIGINT, owner BIGINT, name STRING, description STRING")}
    erased = spark.createDataFrame([(1, 9)], "src_usr BIGINT, dest_usr BIGINT")
    got = {tuple(r)[:3]: r["new_text"] for r in with_free_names(redacted_texts(db, erased), db["user_bucket"]).collect()}
    assert got == {
        ("notification_output", "data", 1): "purged", ("notification_output", "data", 2): "cc  <purged>;\n purged.. ok",
        ("notification_output", "data", 6): "purged", ("bucket_review", "note", 1): "(purged)",
        ("user_bucket", "description", 2): "purged, and all", ("user_bucket", "name", 1): "for purged ",
        ("user_bucket", "name", 4): "for purged   ", ("user_bucket", "name", 5): "for purged"}


def test_redacted_tables_lie_on_top_of_the_erasure(spark, library, tmp_path):
    for name in os.listdir(library):
        os.symlink(os.path.join(library, name), tmp_path / name)
    notices = [(1, 108, "copy to first@x.test", ts(2026, 1, 1)), (2, 108, "hello", ts(2026, 1, 1))]
    spark.createDataFrame(notices, "id BIGINT, usr BIGINT, data STRING, create_time TIMESTAMP").write.parquet(
        str(tmp_path / "notification_output.parquet"))
    Q.run_stage_purge_candidates(spark, str(tmp_path), str(tmp_path / "staged"))
    changed = Q.run_redact_erased_people(spark, str(tmp_path / "staged"), str(tmp_path / "out"))
    assert spark_rows(changed) == [("bucket_review", "note", 2, "see purged."), ("notification_output", "data", 1, "copy to purged"),
                                   ("user_bucket", "description", 11, "ask purged")]
    after = load_tables(spark, str(tmp_path / "out" / "redacted"), ["notification_output", "user_bucket", "patron"])
    assert spark_rows(after["notification_output"].select("id", "data")) == [(1, "copy to purged"), (2, "hello")]
    assert after["patron"].filter("email = 'first@x.test'").count() == 0


def test_every_change_of_an_erasure_is_explained_and_others_are_not(spark):
    holds = [(1, 10, 10), (2, 9, 10), (3, 9, 9), (3, 9, 9), (4, 9, None), (5, 9, 9)]
    later = [(2, 9, 1), (3, 9, 9), (4, None, 9), (6, 9, 9)]
    schema = "id BIGINT, usr BIGINT, requestor BIGINT"
    rules = [r for r in resolve_rules(["hold_request"]) if r.column in ("usr", "requestor")]
    log = round_change_log({"hold_request": spark.createDataFrame(holds, schema)},
                           {"hold_request": spark.createDataFrame(later, schema)},
                           spark.createDataFrame([(10, 1)], "src_usr BIGINT, dest_usr BIGINT"), rules)
    assert spark_rows(log) == [("hold_request", 1, "deleted", True), ("hold_request", 2, "changed", True),
                               ("hold_request", 3, "changed", False), ("hold_request", 4, "changed", False),
                               ("hold_request", 5, "deleted", False), ("hold_request", 6, "added", False)]


def test_change_log_of_a_whole_erasure(spark, library, tmp_path):
    Q.run_stage_purge_candidates(spark, library, str(tmp_path / "staged"))
    log = Q.run_round_change_log(spark, str(tmp_path / "staged"))
    assert log.filter("NOT explained").count() == 0
    assert {(r["row_id"], r["change"]) for r in log.filter("table_name = 'patron'").collect()} == {
        (101, "changed"), (102, "changed"), (111, "changed")}
