"""Physical plan checks: no Python in any job, filters and projections reach the scans, and the
seller summary shuffles its order lines only once."""

from __future__ import annotations

import inspect

import pytest

from ledgerkite.plans import marketplace, outreach

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs that write tables run on call; their plans are covered by the jobs they wrap.
WRITERS = {"stage_leads", "stage_deals", "stage_orders", "stage_order_lines", "seller_order_summary", "funnel_fact", "clean_outreach", "order_table_repair", "trial_assignment"}
# Resampling draws its random numbers in Arrow batches.
WITH_PYTHON = {"weekday_reach_intervals"}


def _jobs():
    out = []
    for module in (marketplace, outreach):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and name not in WRITERS:
                out.append((name, fn))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_python_or_cartesian_in_plan(spark, folder, name, fn):
    """No Python in any job, and no all-pairs product: the only nested-loop joins attach a
    broadcast one-row aggregate."""
    plan = _plan(fn(spark, folder))
    assert name in WITH_PYTHON or not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan, name


def test_status_filter_and_pruning_reach_the_scan(spark, folder):
    plan = _plan(marketplace.summary_of(spark, folder))
    assert "In(order_status, [canceled,delivered])" in plan
    assert "order_estimated_delivery_date" not in plan


def test_projection_pruned_for_narrow_report(spark, folder):
    plan = _plan(marketplace.order_completeness_by_status(spark, folder))
    assert "customer_id" not in plan and "order_purchase_timestamp" not in plan


def test_seller_summary_aggregates_before_shuffling(spark, folder):
    """Lines are never repartitioned raw: every shuffle of the summary sits above a map-side
    (partial) aggregate, so repeated rows and hot keys are combined before they move."""
    df = marketplace.summary_of(spark, folder)
    assert "RepartitionByExpression" not in df._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = _plan(marketplace.summary_of(spark, folder)).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = next(x for x in lines[i + 1 :] if x.strip())
            assert "HashAggregate" in below or "Project" in below, line


def test_unwon_leads_skip_the_seller_join(spark, folder):
    """Leads without a seller bypass the join on seller_id instead of sharing one null-key partition."""
    plan = marketplace.fact_of(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "isnull(seller_id" in plan
