"""Positions over many rows, and streams over tables that are folders."""

from pyspark.sql import functions as F

from evlog.functions.json import is_uuid, parse, v_int
from evlog.functions.labels import blank_to_unknown
from evlog.operators.scan import TOP_N_LIMIT, first_positions
from evlog.sources.tables import SCHEMAS, read_table, stream_table


def test_positions_are_gapless_on_both_sides_of_the_top_n_limit(spark):
    rows = spark.range(0, 300_000, numPartitions=16).select(F.xxhash64("id").alias("key"), "id")
    for n in (TOP_N_LIMIT, TOP_N_LIMIT + 5, None):
        got = first_positions(rows, ["key"], n).agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
        want = n or 300_000
        assert tuple(got) == (want, want, 1, want)


def test_stream_reads_a_table_that_is_a_folder(spark, sf001, tmp_path):
    read_table(spark, sf001, "thin_events").repartition(3).write.parquet(str(tmp_path / "thin_events.parquet"))
    assert "thin_events" in SCHEMAS
    query = (stream_table(spark, str(tmp_path), "thin_events").writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == read_table(spark, sf001, "thin_events").count()


def test_empty_keys_and_uuids_with_a_line_break(spark):
    row = spark.sql("select '' as empty, '  ' as blank, '3f2504e0-4f89-11d3-9a0c-0305e82c3301\n' as id").select(
        blank_to_unknown(F.col("empty")), blank_to_unknown(F.col("blank")), is_uuid(F.col("id"))).first()
    assert tuple(row) == ("Unknown", "  ", False)


def test_object_that_names_a_key_twice_is_read(spark):
    row = spark.sql('select \'{"version": 1, "version": 2}\' as text').select(v_int(parse(F.col("text")), "$.version")).first()
    assert row[0] == 2
