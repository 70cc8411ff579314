"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, aggregation and join shapes."""

from __future__ import annotations

from evlog.plans import analytics, feed, log, reconcile, search


def _plan(df) -> str:
    """The physical plan text, with scan metadata (filters, schemas) printed in full."""
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", before)


def _scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan" in line]


def test_period_bound_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(analytics.order_trend(spark, sf001))
    (scan,) = _scans(plan)
    assert "occurred_at" in scan and "<=" in scan and "Core.Order" in scan
    assert "event_id" not in scan.split("Batched")[0]


def test_trend_reads_no_payload(spark, sf001):
    (scan,) = _scans(_plan(analytics.event_trend(spark, sf001)))
    assert "payload" not in scan.split("Batched")[0]


def test_key_lookups_aggregate_without_records(spark, sf001):
    plan = _plan(feed.join_events_to_records(spark, sf001))
    assert "HashAggregate" in plan and "max_by((isnull(order_record" in plan
    assert "SortAggregate" not in plan


def test_no_cartesian_products(spark, sf001):
    for df in (reconcile.reconcile_doc_stores(spark, sf001), reconcile.convergence_verdict(spark, sf001),
               analytics.overview_kpis(spark, sf001), search.order_page_with_total(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _shuffled(df) -> list[str]:
    """Names and types of the columns that each shuffle of the plan carries."""
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.initialPlan())
        if node.nodeName() == "Exchange":
            found.append(node.schema().simpleString())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_recent_tier_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(feed.tiered_record_lookup(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
