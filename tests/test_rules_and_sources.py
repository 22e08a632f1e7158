"""The erasure rule catalog, rule planning over the tables present, and the
column checks of table loading."""

import os

import pytest
from pyspark.sql import functions as F

from lethe.operators import erasure as P
from lethe.plans import queries as Q
from lethe.plans.rules import RULES, MissingTableError, resolve_rules
from lethe.sources.tables import SchemaError, check_db, load_tables

from helpers import spark_rows


def test_catalog_has_every_statement():
    actions = [r.action for r in RULES]
    assert len(RULES) == 87
    assert (actions.count("reassign"), actions.count("delete"), actions.count("rename"),
            actions.count("scrub")) == (50, 24, 9, 4)


def test_optional_report_tables_are_skipped_and_others_fail():
    present = ["patron", "user_bucket"]
    rules = resolve_rules(present, declared=present + ["reporter_report"])
    assert {r.table for r in rules} == {"patron", "user_bucket"}
    with pytest.raises(MissingTableError):
        resolve_rules(present, declared=present + ["actor_card"])
    assert resolve_rules(["reporter_report"])[0].column == "owner"


def test_address_history_deletes_by_id_unless_overridden(spark):
    history = spark.createDataFrame([(5, 9), (9, 5), (7, 7)], "id BIGINT, usr BIGINT")
    subj = spark.createDataFrame([(5, 1)], "src_usr BIGINT, dest_usr BIGINT")
    default = resolve_rules(["auditor_actor_usr_address_history"])
    override = resolve_rules(["auditor_actor_usr_address_history"],
                             delete_key_overrides={"auditor.actor_usr_address_history": "usr"})
    kept = sorted(r["id"] for r in P.erase_table(history, default, subj).collect())
    kept_by_owner = sorted(r["id"] for r in P.erase_table(history, override, subj).collect())
    assert kept == [7, 9] and kept_by_owner == [5, 7]


def test_curbside_notes_are_scrubbed_and_messages_go(spark):
    subj = spark.createDataFrame([(5, 1)], "src_usr BIGINT, dest_usr BIGINT")
    curbside = spark.createDataFrame([(1, 5, "call ahead"), (2, 6, "ring")],
                                     "id BIGINT, patron BIGINT, notes STRING")
    messages = spark.createDataFrame([(1, 5, 5, "t", "m", None), (2, 6, 5, "t", "m", None)],
                                     "id BIGINT, usr BIGINT, editor BIGINT, title STRING, "
                                     "message STRING, read_date TIMESTAMP")
    rules = resolve_rules(["action_curbside", "actor_usr_message"])
    by_table = {t: [r for r in rules if r.table == t] for t in ("action_curbside", "actor_usr_message")}
    c = {r["id"]: r["notes"] for r in P.erase_table(curbside, by_table["action_curbside"], subj).collect()}
    assert c == {1: None, 2: "ring"}
    m = [tuple(r) for r in P.erase_table(messages, by_table["actor_usr_message"], subj).collect()]
    assert m == [(2, 6, 1, "t", "m", None)]


def test_column_checks_name_table_and_column(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "id BIGINT, parent STRING")
    with pytest.raises(SchemaError, match="grp_tree: column parent"):
        check_db({"grp_tree": bad}, ["grp_tree"])
    with pytest.raises(SchemaError, match="org_unit: not present"):
        load_tables(spark, str(tmp_path), ["org_unit"])


USED = [("eligible_patrons", "patron", "deleted"), ("eligible_patrons", "circulation", "target_copy"),
        ("review_round", "bucket_review", "decided_at"), ("library_review_sheets", "org_unit", "name"),
        ("blocked_households", "patron", "billing_address"), ("purge_worklist", "user_bucket", "name")]


@pytest.mark.parametrize("name,table,column", USED)
def test_a_job_needs_only_the_columns_that_it_uses(spark, library, tmp_path, name, table, column):
    for stored in os.listdir(library):
        if stored != f"{table}.parquet":
            os.symlink(os.path.join(library, stored), tmp_path / stored)
    job = getattr(Q, f"run_{name}")
    whole = load_tables(spark, library, [table])[table]
    unused = {"patron": "guardian", "circulation": "circ_lib", "bucket_review": "note", "org_unit": "parent_ou",
              "user_bucket": "description"}[table]
    stored = str(tmp_path / f"{table}.parquet")
    whole.drop(unused).write.parquet(stored)
    assert spark_rows(job(spark, str(tmp_path))) == spark_rows(job(spark, library))
    whole.drop(column).write.mode("overwrite").parquet(stored)
    with pytest.raises(SchemaError, match=f"table {table}: missing column {column}"):
        job(spark, str(tmp_path))


def test_loaded_tables_keep_repeats(spark, odd):
    db = load_tables(spark, odd, ["circulation"])
    circ = db["circulation"]
    assert circ.count() > circ.select("id").distinct().count()
