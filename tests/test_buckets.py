"""Staging, review and bucket reports on hand-built bucket tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lethe.operators import buckets as B
from lethe.operators.scripts import change_script_lines, staging_statements
from lethe.plans import staging as S
from lethe.plans.erase import purge_worklist
from lethe.session import new_work_dir

from helpers import patrons, ts

BUCKET = "id BIGINT, owner BIGINT, name STRING, btype STRING, pub BOOLEAN, owning_lib BIGINT, create_time TIMESTAMP"
ITEM = "id BIGINT, bucket BIGINT, target_user BIGINT, create_time TIMESTAMP"
REVIEW = "id BIGINT, bucket BIGINT, target_user BIGINT, decision STRING, staff BIGINT, decided_at TIMESTAMP"
ELIGIBLE = "patron_id BIGINT, home_ou BIGINT, shortname STRING, purge_limit_years INT"
T0 = ts(2026, 1, 1)


@pytest.fixture(scope="module")
def buckets(spark):
    return spark.createDataFrame([
        (1, 1, "Purge Eligible - BR1", "s", False, 4, T0),
        (2, 1, "Purge Eligible - TWIN", "s", False, 8, T0),
        (3, 1, "Purge Eligible - TWIN", "s", False, 8, T0),
        (4, 1, "purge eligible - BR2", "s", False, 5, T0),
        (5, 1, "Purge Eligible -BR2", "s", False, 5, T0),
        (6, 9, None, "s", False, 5, T0),
        (7, 1, "Purge Eligible - BR1 ", "s", False, 4, T0),
        (8, 3, "Reading list", "s", True, 4, T0),
    ], BUCKET)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([
        (10, 1, 500, T0), (11, 1, 500, T0), (12, 1, 501, T0), (13, 7, 501, T0),
        (14, 8, 502, T0), (15, 99, 503, T0), (16, 2, 504, T0),
    ], ITEM)


@pytest.fixture(scope="module")
def eligible(spark):
    return spark.createDataFrame([
        (500, 4, "BR1", 5), (600, 4, "BR1", 5), (601, 5, "BR2", 5), (602, 8, "TWIN", 5),
        (603, 7, "O'NEIL", 5),
    ], ELIGIBLE)


def test_create_buckets_reuses_exact_name_and_rejects_twins(buckets, eligible):
    rows = {r["owning_lib"]: r for r in B.create_buckets(eligible, buckets).collect()}
    assert set(rows) == {4, 5, 7}
    assert rows[4]["id"] == 1 and not rows[4]["created"]
    assert rows[5]["created"] and rows[5]["name"] == "Purge Eligible - BR2"
    assert rows[7]["name"] == "Purge Eligible - O'NEIL"
    new_ids = {rows[5]["id"], rows[7]["id"]}
    assert len(new_ids) == 2 and not new_ids & {1, 2, 3, 4, 5, 6, 7, 8}


def test_fill_buckets_skips_existing_items(buckets, items, eligible):
    got = sorted(tuple(r) for r in B.fill_buckets(eligible, buckets, items).collect())
    assert got == [(4, "Purge Eligible - BR1", 600), (5, "Purge Eligible - BR2", 601),
                   (7, "Purge Eligible - O'NEIL", 603)]


def test_staging_twice_adds_nothing(spark, buckets, items, eligible):
    ub, it = B.staged_tables(eligible, buckets, items)
    assert ub.count() == buckets.count() + 2
    assert it.count() == items.count() + 3
    assert it.select("id").distinct().count() == it.count()
    ub2, it2 = B.staged_tables(eligible, ub, it)
    assert ub2.count() == ub.count() and it2.count() == it.count()
    assert B.fill_buckets(eligible, ub, it).count() == 0


def test_no_bucket_for_library_without_eligible(spark, buckets, items):
    empty = spark.createDataFrame([], ELIGIBLE)
    assert B.create_buckets(empty, buckets).count() == 0
    ub, it = B.staged_tables(empty, buckets, items)
    assert ub.count() == buckets.count() and it.count() == items.count()


def test_review_removal_wins_and_additions_are_marked(spark, buckets, items):
    reviews = spark.createDataFrame([
        (1, 1, 500, "remove", 3, T0), (2, 1, 500, "add", 3, T0 + dt.timedelta(days=1)),
        (3, 1, 777, "add", 3, T0), (4, 1, 777, "add", 3, T0), (5, 8, 502, "remove", 3, T0),
        (6, 99, 503, "remove", 3, T0),
    ], REVIEW)
    got = sorted(tuple(r) for r in B.apply_review(buckets, items, reviews).collect())
    assert got == [(1, 501, False), (1, 777, True), (2, 504, False), (7, 501, False)]
    table = B.reviewed_items_table(buckets, items, reviews)
    assert table.filter((F.col("bucket") == 1) & (F.col("target_user") == 500)).count() == 0
    assert table.filter(F.col("bucket") == 8).count() == 1
    assert table.filter((F.col("bucket") == 1) & (F.col("target_user") == 777)).count() == 1
    counts = {r["bucket_id"]: (r["removed_users"], r["added_users"])
              for r in B.review_exclusions_by_library(buckets, reviews).collect()}
    assert counts == {1: (1, 1)}


def test_bucket_reports(spark, buckets, items):
    org = spark.createDataFrame([(4, "Branch One"), (8, "Twin")], "id BIGINT, name STRING")
    sizes = {r["bucket_id"]: (r["item_rows"], r["distinct_users"], r["library_name"])
             for r in B.bucket_sizes(buckets, items, org).collect()}
    assert sizes == {1: (3, 2, "Branch One"), 2: (1, 1, "Twin"), 3: (0, 0, "Twin"),
                     7: (1, 1, "Branch One")}
    assert B.staged_user_count(buckets, items).first()["total_users"] == 3
    empty = items.limit(0)
    assert B.staged_user_count(buckets, empty).first()["total_users"] == 0
    assert B.approx_staged_user_count(buckets, empty).first()["approx_total_users"] == 0
    kept, kept_items = B.drop_buckets(buckets, items)
    assert sorted(r["id"] for r in kept.collect()) == [4, 5, 6, 8]
    assert sorted(r["id"] for r in kept_items.collect()) == [14, 15]


def test_approx_count_within_five_percent(spark):
    many = spark.range(0, 20000).select(F.lit(1).cast("long").alias("bucket"),
                                        (F.col("id") % 9000).alias("target_user"),
                                        F.col("id").alias("id"))
    one = spark.createDataFrame([(1, 1, "Purge Eligible - X", "s", False, 4, T0)], BUCKET)
    approx = B.approx_staged_user_count(one, many).first()["approx_total_users"]
    assert abs(approx - 9000) <= 0.05 * 9000


def test_staging_script_orders_headers_before_items(spark, buckets, items, eligible):
    ub, _ = B.staged_tables(eligible, buckets, items)
    lines = change_script_lines(staging_statements(eligible)).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, 10))
    headers = [r["statement"] for r in lines[:4]]
    assert headers[0].startswith("INSERT INTO container.user_bucket (owning_lib, owner, name) VALUES (4, 1,")
    assert "'Purge Eligible - O''NEIL'" in headers[2]
    assert lines[4]["statement"].endswith(", 500);") and lines[5]["statement"].endswith(", 600);")
    assert ub.count() == 10


def test_teardown_job_reports_every_purge_bucket(spark, buckets, items):
    result = S.teardown_purge_buckets(spark, {"user_bucket": buckets, "user_bucket_item": items},
                                      new_work_dir(spark, "teardown-test"))
    removed = {r["bucket_id"]: r["items_removed"] for r in result.removed.collect()}
    assert removed == {1: 3, 2: 1, 3: 0, 7: 1}
    assert result.tables["user_bucket_item"].count() == 2


def test_bucket_names_are_quoted_as_sql_literals(spark):
    eligible = spark.createDataFrame([(1, 30, "MCKAY'S", 5), (2, 31, "A\\B", 5)], ELIGIBLE)
    headers = {r["library_id"]: r["statement"]
               for r in staging_statements(eligible).filter("patron_id IS NULL").collect()}
    assert headers[30].endswith("VALUES (30, 1, 'Purge Eligible - MCKAY''S') RETURNING id;")
    assert headers[31].endswith("VALUES (31, 1, E'Purge Eligible - A\\\\B') RETURNING id;")


def test_new_buckets_do_not_adopt_leftover_items(spark, buckets, items, eligible):
    """User 900 is in buckets whose headers are gone; no new bucket may get their ids."""
    left = items.unionByName(spark.createDataFrame([(90, 9, 900, T0), (91, 14, 900, T0), (92, 16, 900, T0)], ITEM))
    ub, it = B.staged_tables(eligible, buckets, left)
    members = sorted(tuple(r) for r in B.existing_purge_pairs(ub, it).select(*B.STAGED_KEYS).distinct().collect())
    assert members == sorted(tuple(r)[:3] for r in B.staged_pairs(eligible, buckets, left).collect())
    assert 900 not in {m[2] for m in members}
    accounts = patrons(spark, [{"id": i} for i in (500, 501, 504, 600, 601, 603, 900)])
    assert 900 not in {r["src_usr"] for r in purge_worklist(ub, it, accounts).collect()}


def test_removal_acts_on_all_buckets_of_a_name(spark, buckets, items):
    twins = items.unionByName(spark.createDataFrame([(17, 3, 504, T0), (18, 3, 505, T0)], ITEM))
    reviews = spark.createDataFrame([(1, 2, 504, "remove", 3, T0), (2, 2, 505, "add", 3, T0),
                                     (3, 3, 506, "add", 3, T0)], REVIEW)
    table = B.reviewed_items_table(buckets, twins, reviews, by_name=True)
    twin = "Purge Eligible - TWIN"
    got = [tuple(r) for r in B.reviewed_pairs(buckets, twins, table).filter("owning_lib = 8").collect()]
    assert sorted(got) == [(8, twin, 505, False), (8, twin, 506, True)]
    assert table.filter("target_user = 504").count() == 0
    assert table.filter("target_user = 505").count() == 1
    accounts = patrons(spark, [{"id": i} for i in (500, 501, 504, 505, 506)])
    assert 504 not in {r["src_usr"] for r in purge_worklist(buckets, table, accounts).collect()}
