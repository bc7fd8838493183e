"""Plan shapes: no Python UDFs, no cartesian products, no nested-loop joins in the extracts,
and filters and projections pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from segmentkit.config import RunConfig
from segmentkit.operators import profile
from segmentkit.plans import extracts, reports, scoring
from segmentkit.sources.tables import SourceTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return SourceTables(spark, sf_small)


def test_extracts_use_equi_joins_only(tables):
    for build in (extracts.extract_potentials, extracts.extract_payment, extracts.extract_satisfaction,
                  extracts.extract_active_customers):
        plan = plan_of(build(tables, RunConfig()))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (build.__name__, bad)


def test_payments_are_not_shuffled_by_agreement(tables, spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        lines = plan_of(extracts.extract_payment(tables, RunConfig())).splitlines()
    finally:
        spark.conf.set(limit, before)
    shuffled = [below for line, below in zip(lines, lines[1:]) if "hashpartitioning(customer_agreement_id" in line]
    assert shuffled and all("amount" not in below for below in shuffled)


def test_scoring_broadcasts_only_one_row_statistics(tables, spark):
    pot = extracts.extract_potentials(tables, RunConfig())
    scores = scoring.score_providers(pot, extracts.extract_payment(tables, RunConfig()),
                                     extracts.extract_satisfaction(tables, RunConfig()))
    plan = plan_of(scores)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "percentile(" not in plan.replace("percentile_approx", "")


def test_filters_and_columns_reach_the_scan(tables):
    plan = plan_of(extracts.extract_payment(tables, RunConfig()))
    assert "PushedFilters: [IsNull(deleted_at)" in plan
    assert "(payment_due_date#" in plan and ">= 2019-01-01)" in plan
    assert "ReadSchema: struct<id:bigint,deleted_at:timestamp_ntz>" in plan
    calls_scan = [line for line in plan_of(extracts.extract_potentials(tables, RunConfig())).splitlines()
                  if "customer_calls" in line and "ReadSchema" in line]
    assert calls_scan and all("customer_id" in line and "price" not in line for line in calls_scan)


def test_reports_and_profiles_stay_on_the_jvm(tables):
    providers = tables["providers"]
    for df in (reports.duplicate_provider_rows(providers), profile.profile_columns(providers),
               profile.profile_top_values(providers), profile.profile_uncertainty(providers)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
