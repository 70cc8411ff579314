"""Change-feed jobs: routing, record lookups, dead letters and projections for the stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.operators import projection as P
from evlog.operators import records as R
from evlog.operators.log import earliest_by
from evlog.sources import read_table, schema_of

DEFAULT_NOW = "2026-07-01T00:00:00Z"
DEFAULT_THRESHOLD_SECONDS = 60

FEED_COLUMNS = ["event_id", "entity_id", "entity_type", "event_type", "occurred_at", "targets", "version",
                "arrival_seq"]

# Default column mapping of the flat log row: output column -> (source, type).
DEFAULT_MAPPING = {
    "event_id": ("event.event_id", "string"),
    "event_type": ("event.event_type", "string"),
    "occurred_at": ("event.occurred_at", "timestamp"),
    "entity_id": ("event.entity_id", "string"),
    "entity_version": ("event.version", "int"),
    "customer_email": ("record.customer.email", "string"),
    "shipping_country": ("record.shippingAddress.country", "string"),
    "source": ("const.'feed'", "string"),
}

DEFAULT_DOCUMENT_PATHS = ["customer.email", "shippingAddress.country", "lineItems.sku", "status"]
# Output column names of the default document paths.
DOCUMENT_COLUMN_NAMES = {"customer.email": "customer_email", "shippingAddress.country": "shipping_country",
                         "lineItems.sku": "skus", "status": "status"}


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.live_records(read_table(spark, data_dir, "entity_records"))


def _live_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.live_keys(read_table(spark, data_dir, "entity_records"))


def route_events_to_target(spark: SparkSession, data_dir: str, target: str = "DocStore") -> DataFrame:
    """Messages one store must handle, re-deliveries included."""
    return R.for_target(read_table(spark, data_dir, "thin_events"), target).select(*FEED_COLUMNS)


def join_events_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message paired with the live record of the same type, id and version."""
    feed = read_table(spark, data_dir, "thin_events").select("arrival_seq", "event_id", *R.KEY)
    live = _live_keys(spark, data_dir)
    return feed.join(live, R.KEY, "inner").select("arrival_seq", "event_id", "entity_type", "entity_id", "version",
                                                  "written_seq")


def tiered_record_lookup(spark: SparkSession, data_dir: str, now=DEFAULT_NOW,
                         threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """Which tier answers each message: the recent tier (two newest live versions) unless the message
    is stale, else the archive, else none."""
    feed = read_table(spark, data_dir, "thin_events").select("arrival_seq", "event_id", "occurred_at", *R.KEY)
    live = _live_keys(spark, data_dir).select(*R.KEY)
    recent = R.recent_keys(live).withColumn("_recent", F.lit(True))
    archive = live.withColumn("_archived", F.lit(True))
    stale = R.is_stale(F.col("occurred_at"), now, threshold_seconds)
    joined = feed.join(recent, R.KEY, "left").join(archive, R.KEY, "left")
    tier = (F.when(~stale & F.col("_recent").isNotNull(), F.lit("recent"))
            .when(F.col("_archived").isNotNull(), F.lit("archive")))
    return joined.select("arrival_seq", "event_id", stale.alias("stale"), tier.alias("tier"))


def lookup_misses(feed: DataFrame, live: DataFrame, target: str, now, threshold_seconds: float) -> DataFrame:
    """Dead-letter rows for messages whose key has no live record, with a tier-specific reason."""
    missing = feed.join(live.select(*R.KEY), R.KEY, "left_anti")
    stale = R.is_stale(F.col("occurred_at"), now, threshold_seconds)
    reason = (F.when(stale, F.lit(f"[{target}] Entity not found in long-term cache for stale event"))
              .otherwise(F.lit(f"[{target}] Entity not found in short-term and long-term caches")))
    return missing.select("arrival_seq", "entity_type", "entity_id", F.col("event_type").alias("failed_event_type"),
                          "version", reason.alias("reason"))


def record_lookup_misses(spark: SparkSession, data_dir: str, target: str = "DocStore", now=DEFAULT_NOW,
                         threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """Failure rows for the store's messages whose record cannot be found."""
    feed = R.for_target(read_table(spark, data_dir, "thin_events"), target)
    return lookup_misses(feed, _live_keys(spark, data_dir), target, now, threshold_seconds)


def drop_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event id once: its first delivery."""
    feed = read_table(spark, data_dir, "thin_events")
    return earliest_by(feed, ["event_id"], "arrival_seq").select(*FEED_COLUMNS)


def route_late_events(spark: SparkSession, data_dir: str, now=DEFAULT_NOW,
                      threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """Recent or archive path of every message by its age against the threshold."""
    feed = read_table(spark, data_dir, "thin_events")
    age = R.age_seconds(F.col("occurred_at"), now)
    path = F.when(R.is_stale(F.col("occurred_at"), now, threshold_seconds), "archive").otherwise("recent")
    return feed.select("arrival_seq", "event_id", age.alias("age_seconds"), path.alias("path"))


def _order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "thin_events")
    live = _live(spark, data_dir).where(F.col("order_record").isNotNull()).select(*R.KEY, "order_record")
    return feed.join(live, R.KEY, "inner")


def manifest_row_projection(spark: SparkSession, data_dir: str,
                            mapping: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Messages and their order records mapped to flat rows by a declarative column mapping."""
    mapping = dict(mapping or DEFAULT_MAPPING)
    feed_schema = schema_of("thin_events")
    record_schema = schema_of("entity_records")["order_record"].dataType
    columns = P.compile_mapping(mapping, feed_schema, record_schema, event="m", record="order_record")
    matched = _order_matches(spark, data_dir)
    return matched.select(F.struct(*FEED_COLUMNS).alias("m"), "order_record").select(
        *columns, F.col("m.arrival_seq").alias("arrival_seq"))


def order_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON payload per live order record: sorted keys, status by name, item rows with the order id."""
    live = _live(spark, data_dir).where(F.col("order_record").isNotNull())
    return live.select("entity_id", "version", P.order_payload(F.col("order_record")).alias("payload"))


# Default payload of the order messages that partners receive.
DEFAULT_PAYLOAD = {
    "channel": "const.web",
    "id": "record.orderId",
    "kind": "event.event_type",
    "lines": {"type": "array", "context": "record.lineItems", "items": {
        "order": "record.orderId", "price": {"amount": "item.unitPrice.amount"}, "sku": "item.sku", "version": "event.version"}},
    "shipTo": {"city": "record.shippingAddress.city"},
}


def map_json_payloads(spark: SparkSession, data_dir: str, fields: Mapping | None = None) -> DataFrame:
    """One JSON payload per message with a live order record, built from a declared field map (see `json_payload`)."""
    payload = P.json_payload(fields or DEFAULT_PAYLOAD, schema_of("thin_events"), schema_of("entity_records")["order_record"].dataType,
                             event="m", record="order_record")
    matched = _order_matches(spark, data_dir).select(F.struct(*FEED_COLUMNS).alias("m"), "order_record")
    return matched.select("m.arrival_seq", "m.entity_id", "m.version", payload.alias("payload"))


def project_order_documents(spark: SparkSession, data_dir: str, paths: Sequence[str] | None = None) -> DataFrame:
    """Messages with their order records as strict read documents plus event time and version."""
    paths = list(paths or DEFAULT_DOCUMENT_PATHS)
    record_schema = schema_of("entity_records")["order_record"].dataType
    values = [P.strict_path(record_schema, p).alias(DOCUMENT_COLUMN_NAMES.get(p, p.replace(".", "_")))
              for p in paths]
    matched = _order_matches(spark, data_dir).withColumnRenamed("order_record", "doc")
    return matched.select("arrival_seq", "entity_id", "version", F.col("occurred_at").alias("last_modified"),
                          *values)


# Default field mask of the order record: the fields a search document needs.
DEFAULT_ORDER_MASK = ["orderId", "customer.email", "shippingAddress.country", "lineItems.sku",
                      "lineItems.unitPrice", "tags", "status", "version"]


def masked_order_records(spark: SparkSession, data_dir: str, paths: Sequence[str] | None = None) -> DataFrame:
    """Live order records reduced to a field mask (dotted paths, any case; bare parents keep subtrees)."""
    mask = list(DEFAULT_ORDER_MASK if paths is None else paths)
    record_schema = schema_of("entity_records")["order_record"].dataType
    live = _live(spark, data_dir).where(F.col("order_record").isNotNull())
    return live.select("entity_id", "version", P.apply_mask(F.col("order_record"), record_schema, mask).alias("record"))
