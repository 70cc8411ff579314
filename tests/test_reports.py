"""Reports whose SQL form is not an exact row set: KPIs (free-text hints), estimates, repair rounds."""

from __future__ import annotations

from compare import duck
from evlog.plans import analytics, heal, reconcile
from evlog.plans.sql import reference_sql


def test_estimated_entities_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(reference_sql("approx_unique_entities_trend")).fetchall()}
    got = {(r.day, r.entity_type): r.entities for r in analytics.approx_unique_entities_trend(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_repair_rounds_never_add_stale_pairs(spark, sf001):
    rounds = heal.self_heal_until_converged(spark, sf001).orderBy("round").collect()
    left = [r.pairs_left for r in rounds]
    assert left == sorted(left, reverse=True)
    after_one = heal.self_heal_round(spark, sf001)
    assert after_one.count() == rounds[0].pairs_left
    assert after_one.where("NOT stale_before").count() == 0


def test_stale_pairs_agree_with_the_verdict(spark, sf001):
    stale = heal.stale_pairs(heal.load_stores(spark, sf001)).groupBy("target").count().collect()
    verdict = reconcile.convergence_verdict(spark, sf001).collect()
    assert len(verdict) == 4 and {r["target"]: r["count"] for r in stale} == {r.target: r.stale for r in verdict if r.stale}


def test_full_search_pages_and_totals(spark, sf001):
    from pyspark.sql import functions as F
    from evlog.plans import search
    docs = search.order_documents(spark, sf001)
    everything = search.search_order_documents(spark, sf001, q=None, top=5, skip=2).collect()
    assert [r.position for r in everything] == list(range(1, len(everything) + 1))
    assert {r.total for r in everything} == {docs.count()}
    country = docs.groupBy("doc.shippingAddress.country").count().orderBy(F.desc("count")).first()[0]
    some = search.search_order_documents(spark, sf001, q=None, countries=[country], top=0).collect()
    assert len(some) == some[0].total == docs.where(F.col("doc.shippingAddress.country") == country).count()
    short = search.search_order_documents(spark, sf001, q="b2", top=0).collect()
    assert {r.entity_id for r in short} == {r.entity_id for r in search.order_short_word_search(spark, sf001).collect()}


def test_derived_notifications_follow_checks_and_writes(spark, sf001):
    from pyspark.sql import functions as F
    from evlog.plans import feedback, reconcile
    from evlog.sources import read_table
    derived = feedback.derive_feedback(spark, sf001)
    commands = derived.where(F.col("event_type").startswith("command."))
    checks = {r.command_id: r.outcome for r in reconcile.check_command_versions(spark, sf001).collect()}
    assert commands.count() == len(checks)
    assert sorted(r.outcome_code for r in commands.collect()) == sorted(checks.values())
    assert commands.where((F.col("outcome_code") == "ACCEPTED") != (F.col("event_type") == "command.accepted")).count() == 0
    views = derived.where(F.col("event_type").startswith("read.view."))
    docs = read_table(spark, sf001, "store_versions").where((F.col("target") == "DocStore")
                                                           & F.col("stored_version").isNotNull())
    assert views.count() == docs.count()
    assert views.where((F.col("version") == 1) != (F.col("event_type") == "read.view.created")).count() == 0
    assert views.where(F.col("correlation_id").isNotNull() | ~F.col("success")).count() == 0
