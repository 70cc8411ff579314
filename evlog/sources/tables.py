"""Declared schemas of the platform tables and their batch / stream readers.

Nothing is inferred: every reader passes the declared schema, so a file with a
drifted schema fails at read time instead of silently changing types.
Each table lives as `<name>.parquet` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ADDRESS = "struct<id:string,street:string,city:string,country:string>"
ORDER_RECORD = (
    "struct<orderId:string,customer:struct<customerId:string,email:string,segment:string>,"
    f"shippingAddress:{ADDRESS},"
    "lineItems:array<struct<itemId:string,sku:string,quantity:int,"
    "unitPrice:struct<amount:decimal(18,4),currency:string>>>,"
    "tags:array<struct<value:string>>,status:int,version:int,occuredAt:timestamp>"
)
CATALOG_RECORD = (
    f"struct<catalogId:string,name:string,description:string,address:{ADDRESS},"
    "attachments:array<struct<id:string,fileName:string,url:string>>,version:int,occuredAt:timestamp>"
)

_DDL = {
    "change_log": "event_id string, event_type string, occurred_at timestamp, entity_id string, "
    "entity_type string, entity_version int, payload string, ingest_seq bigint",
    "thin_events": "event_id string, entity_id string, entity_type string, event_type string, "
    "occurred_at timestamp, targets array<string>, version int, arrival_seq bigint",
    "entity_records": f"entity_id string, entity_type string, version int, order_record {ORDER_RECORD}, "
    f"catalog_record {CATALOG_RECORD}, written_seq bigint",
    "domain_events": "event_id string, entity_type string, entity_id string, version int, event_type string, "
    "occurred_at timestamp, event_data string, save_id bigint",
    "snapshots": "snapshot_id string, entity_type string, entity_id string, version int, "
    "snapshot_data string, created_at timestamp",
    "entity_state": "entity_id string, entity_type string, expected_version int, last_event_at timestamp, "
    "reconciled_at timestamp",
    "store_versions": "target string, entity_type string, entity_id string, stored_version int, stored_at timestamp",
    "reconcile_failures": "id bigint, entity_id string, entity_type string, failed_target string, "
    "full_history boolean, failed_at timestamp, dispatched_at timestamp",
    "event_failures": "arrival_seq bigint, entity_type string, entity_id string, failed_event_type string, "
    "failed_at timestamp, error_message string, stack_trace string",
    "commands": "command_id string, correlation_id string, user_id string, command_type string, "
    "entity_type string, entity_id string, expected_version int, issued_at timestamp, "
    "finished_at timestamp, ok boolean",
    "feedback": "correlation_id string, user_id string, event_type string, entity_type string, "
    "entity_id string, success boolean, outcome_code string, title string, message string, "
    "payload string, version int, at timestamp",
}

# Declared schemas as DDL strings; readers take them as they are.
SCHEMAS: dict[str, str] = dict(_DDL)


def schema_of(name: str) -> StructType:
    """The declared schema as a StructType (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one table: every new file named `<name>.parquet*`, or within a folder of that name."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{_path(data_dir, name)}*")
