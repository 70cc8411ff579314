"""Notifications: deriving them, routing them, matching them to commands, and command statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlog.functions.labels import is_blank
from evlog.functions.time import utc_date
from evlog.plans.reconcile import check_commands
from evlog.sources import read_table

VISIBLE = ["read.view.created", "read.view.updated"]


def correlate(commands: DataFrame, feedback: DataFrame, within_seconds: float = 30) -> DataFrame:
    """Per command: 'failed', 'visible' or 'timeout' by the earliest relevant notification in the window.

    An equi-join on the correlation id with a time-range condition: the range
    bounds what each command can match, so the join never pairs all rows of a
    correlation id with each other.
    """
    fb = feedback.where((F.length(F.trim("correlation_id")) > 0)
                        & (F.col("event_type").isin(*VISIBLE) | (F.col("success") == F.lit(False))))
    fb = fb.select("correlation_id", F.col("at").alias("_at"),
                   (F.col("success") == F.lit(False)).alias("_failure"))
    window_us = int(within_seconds * 1_000_000)
    cmds = commands.select("command_id", "correlation_id", "issued_at")
    hits = cmds.join(fb, "correlation_id", "inner").where(
        (F.col("_at") >= F.col("issued_at"))
        & (F.unix_micros("_at") <= F.unix_micros("issued_at") + F.lit(window_us)))
    # Earliest row wins; on equal times a failure wins.
    first = (hits.groupBy("command_id")
             .agg(F.min_by(F.struct("_at", "_failure"), F.struct("_at", (~F.col("_failure")).alias("_nf")))
                  .alias("m")))
    return (cmds.join(first, "command_id", "left")
            .select("command_id",
                    F.when(F.col("m").isNull(), F.lit("timeout"))
                    .when(F.col("m._failure"), F.lit("failed")).otherwise(F.lit("visible")).alias("outcome"),
                    F.col("m._at").alias("matched_at")))


def correlate_command_feedback(spark: SparkSession, data_dir: str, within_seconds: float = 30) -> DataFrame:
    """Each command matched to the notification that its change became visible, or failed / timed out."""
    return correlate(read_table(spark, data_dir, "commands"), read_table(spark, data_dir, "feedback"), within_seconds)


def derive_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications from command checks (accepted / rejected) and document writes (created / updated)."""
    checked = check_commands(read_table(spark, data_dir, "commands"), read_table(spark, data_dir, "entity_state"))
    ok = F.col("outcome") == "ACCEPTED"
    commands = checked.select(
        "correlation_id", "entity_id",
        F.when(ok, F.lit("command.accepted")).otherwise(F.lit("command.rejected")).alias("event_type"),
        ok.alias("success"), F.col("outcome").alias("outcome_code"),
        F.col("current_version").alias("version"),
        F.when(ok, F.lit("Command accepted")).otherwise(F.lit("Command rejected")).alias("title"),
        F.concat_ws(" ", F.col("command_type"), F.lit("on"), F.col("entity_type"), F.col("entity_id"),
                    F.lower(F.col("outcome"))).alias("message"))
    docs = read_table(spark, data_dir, "store_versions").where(
        (F.col("target") == "DocStore") & F.col("stored_version").isNotNull())
    created = F.col("stored_version") == 1
    views = docs.select(
        F.lit(None).cast("string").alias("correlation_id"), "entity_id",
        F.when(created, F.lit("read.view.created")).otherwise(F.lit("read.view.updated")).alias("event_type"),
        F.lit(True).alias("success"), F.lit("VIEW_WRITTEN").alias("outcome_code"),
        F.col("stored_version").alias("version"),
        F.when(created, F.lit("View created")).otherwise(F.lit("View updated")).alias("title"),
        F.concat_ws(" ", F.col("entity_type"), F.col("entity_id"), F.lit("is readable at version"),
                    F.col("stored_version").cast("string")).alias("message"))
    return commands.unionByName(views)


def route_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (notification, destination group): entity group for updates, correlation or user group."""
    fb = read_table(spark, data_dir, "feedback").where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    entity = F.when((F.length("entity_type") > 0) & (F.length("entity_id") > 0) & (F.col("version") > 1),
                    F.concat(F.lit("entity:"), "entity_type", F.lit(":"), "entity_id"))
    group = F.when(F.length(F.coalesce("correlation_id", F.lit(""))) > 0,
                   F.concat(F.lit("corr:"), "correlation_id")).otherwise(F.concat(F.lit("user:"), "user_id"))
    destinations = F.filter(F.array(entity, group), lambda d: d.isNotNull())
    return fb.select("correlation_id", "user_id", "event_type", "at", F.explode(destinations).alias("destination"))


def command_ops_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per command type: started, succeeded, failed, average latency (ms) and achieved rate (per second)."""
    cmds = read_table(spark, data_dir, "commands")
    latency_ms = (F.unix_micros("finished_at") - F.unix_micros("issued_at")) / F.lit(1000.0)
    out = cmds.groupBy("command_type").agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(F.col("ok") == F.lit(True), 1)).alias("succeeded"),
        F.count(F.when(F.col("ok") == F.lit(False), 1)).alias("failed"),
        F.coalesce(F.avg(latency_ms), F.lit(0.0)).alias("avg_latency_ms"),
        ((F.max(F.unix_micros("issued_at")) - F.min(F.unix_micros("issued_at"))) / F.lit(1_000_000.0)).alias("_span"))
    rate = F.when(F.col("_span") > 0, F.col("started") / F.col("_span")).otherwise(F.lit(0.0))
    return out.select("command_type", "started", "succeeded", "failed", F.col("avg_latency_ms").cast("double"),
                      rate.cast("double").alias("rate_per_second"))


def command_to_view_latency(spark: SparkSession, data_dir: str, within_seconds: float = 30) -> DataFrame:
    """Per day and command type how long commands took to become visible: counts and the 50th, 95th and 99th percentile.

    A percentile is the latency of the command at that rank. Latencies are counted by the second first,
    so only those of one second are ever put in order together.
    """
    seen = (read_table(spark, data_dir, "feedback").where(F.col("event_type").isin(*VISIBLE) & ~is_blank(F.col("correlation_id")))
            .select("correlation_id", "at").distinct())
    commands = read_table(spark, data_dir, "commands").select("command_id", "correlation_id", "command_type", "issued_at")
    first = (commands.join(seen, "correlation_id").where(F.col("at") >= F.col("issued_at"))
             .groupBy("command_id").agg(F.min("at").alias("at")))
    group = ["day", "command_type"]
    latency = F.unix_micros("at") - F.unix_micros("issued_at")
    timed = commands.join(first, "command_id", "left").select(utc_date(F.col("issued_at")).alias("day"), "command_type", latency.alias("us"))
    counts = timed.groupBy(*group).agg(F.count("*").alias("commands"), F.count("us").alias("visible"),
                                       F.count(F.when(F.col("us") <= int(within_seconds * 1_000_000), 1)).alias("within_30s"))

    visible = timed.where("us is not null").withColumn("second", F.floor(F.col("us") / 1_000_000))
    upto = Window.partitionBy(*group).orderBy("second")
    seconds = visible.groupBy(*group, "second").agg(F.count("*").alias("n")).withColumn("last", F.sum("n").over(upto))
    ranks = counts.where("visible > 0").select(*group, F.explode(F.array(F.lit(50), F.lit(95), F.lit(99))).alias("percent"), "visible").withColumn(
        "rank", F.expr("(percent * visible + 99) div 100"))
    wanted = ranks.join(seconds, group).where("rank > last - n and rank <= last").select(*group, "second", "percent", (F.expr("rank - last + n")).alias("place"))
    placed = visible.withColumn("place", F.row_number().over(Window.partitionBy(*group, "second").orderBy("us")))
    found = placed.join(wanted, [*group, "second", "place"]).groupBy(*group).agg(
        *(F.max(F.when(F.col("percent") == p, F.col("us") / 1000)).alias(f"p{p}_ms") for p in (50, 95, 99)))
    return counts.join(found, group, "left")
