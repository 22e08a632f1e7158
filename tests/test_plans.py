"""Physical plans of the headline jobs: no nested-loop or cartesian joins,
filters pushed into the Parquet scans, and only the columns used read."""

import pytest

from lethe.plans import queries as Q

JOBS = ["eligible_patrons", "eligibility_breakdown", "shared_address_users", "purge_worklist",
        "reference_violations", "dry_run", "erase_circulation", "staged_not_eligible",
        "bucket_sizes", "apply_review"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_nested_loop_or_cartesian_join(spark, sf0001, name):
    text = plan_text(getattr(Q, f"run_{name}")(spark, sf0001))
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text


def test_eligibility_pushes_filters_and_prunes_columns(spark, sf0001):
    text = plan_text(Q.run_eligible_patrons(spark, sf0001))
    assert "PushedFilters: [IsNotNull(deleted), EqualTo(deleted,true)" in text
    assert "EqualTo(status,3)" in text
    assert "ReadSchema: struct<usr:bigint,target_copy:bigint>" in text
    assert "name_keywords" not in text
