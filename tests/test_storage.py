"""Tests for table storage, CSV loading and folder ingestion. The malformed files are synthetic."""

import os
from datetime import date, datetime

import pytest

from tests.rough_data import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, settings, table
from wattmill.plans.landing import bronze
from wattmill.plans.landing.folders import FolderIngest
from wattmill.sources import csv_tables, deliveries
from wattmill.sources.lakehouse import Lakehouse
from wattmill.streaming.sinks import register_stream_tables

DAILY_SCHEMA = "key string, day date, value int"
WIND_HEADER = "\ufeffturbine_id,read_at,wind_speed_ms,production_kwh,turbine_state"


def make_landing_lines(spark, files):
    """Build a `landing_lines` DataFrame from a mapping of `folder/file_name` to text lines."""
    lines = [
        dict(
            zip(("folder", "file_name"), path.rsplit("/", 1)),
            line_no=line_no,
            line_text=text,
        )
        for path, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return table(
        spark, "landing_lines", [{**line, "line_id": n} for n, line in enumerate(lines)]
    )


@pytest.mark.parametrize("by_day", [None, "day"])
def test_append_inserts_only_new_keys(spark, tmp_path, by_day):
    initial_rows = [("a", date(2025, 1, 1), 1), (None, None, 2)]
    new_rows = [("b", date(2025, 1, 1), 3), ("a", date(2025, 1, 2), 4)]
    updated_rows = [(key, day, 99) for key, day, _ in initial_rows]
    for rows in ([], initial_rows, updated_rows + new_rows, new_rows, []):
        stored_df = Lakehouse(spark, str(tmp_path)).append_new(
            "gold.days",
            spark.createDataFrame(rows, DAILY_SCHEMA),
            ["key", "day"],
            by_day,
        )
    assert_same_rows(stored_df, initial_rows + new_rows)
    assert_same_rows(
        Lakehouse(spark, str(tmp_path)).read("gold.days"), initial_rows + new_rows
    )


def test_append_recovers_from_partial_write(spark, lakehouse, tmp_path):
    rows = [("a", date(2025, 1, 1), 1), ("b", date(2025, 1, 2), 2)]
    lakehouse.append_new(
        "gold.days", spark.createDataFrame(rows[:1], DAILY_SCHEMA), ["key"], "day"
    )
    (tmp_path / "gold/days/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        lakehouse.read("gold.days")
    stored_df = lakehouse.append_new(
        "gold.days", spark.createDataFrame(rows, DAILY_SCHEMA), ["key"], "day"
    )
    assert_same_rows(stored_df, rows)


def test_replace_days_preserves_other_partitions(spark, lakehouse):
    unchanged_row = ("a", date(2025, 1, 1), 1)
    updated_row = ("b", date(2025, 1, 2), 2)
    for rows in (
        [],
        [unchanged_row, ("a", updated_row[1], 0)],
        [updated_row],
        [updated_row],
        [],
    ):
        stored_df = lakehouse.replace_days(
            "gold.days", spark.createDataFrame(rows, DAILY_SCHEMA), "day"
        )
    assert_same_rows(stored_df, [unchanged_row, updated_row])


def test_append_reads_only_affected_partitions(spark, lakehouse, tmp_path):
    old_df, new_df = [
        spark.createDataFrame([("a", date(2025, 1, day), 1)], DAILY_SCHEMA)
        for day in (1, 2)
    ]
    lakehouse.append_new("gold.days", old_df, ["key", "day"], "day")
    (tmp_path / "gold/days/partition_day=2025-01-01/unreadable.parquet").write_text(
        "no Parquet"
    )
    for _ in range(2):
        lakehouse.append_new("gold.days", new_df, ["key", "day"], "day")
    assert (
        spark.read.parquet(str(tmp_path / "gold/days/partition_day=2025-01-02")).count()
        == 1
    )


def test_empty_partitioned_table_preserves_columns(spark, lakehouse, tmp_path):
    lakehouse.replace(
        "gold.days", spark.createDataFrame([], DAILY_SCHEMA), by_day="day"
    )
    assert Lakehouse(spark, str(tmp_path)).read("gold.days").columns == [
        "key",
        "day",
        "value",
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = (
        "text string, at timestamp, day date, number double, flag boolean, tail string"
    )
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        " ",
        '"',
        '""',
        ",",
        "\r",
        "\n",
        '\\"',
        "\ufeffx",
        "NaN",
    ]
    timestamps = [
        datetime(2025, 1, 3, 8, 15, 0, 123456),
        datetime(1901, 1, 1),
        datetime(9000, 1, 1),
    ]
    numbers = [0.1 + 0.2, -1e-300, 1e21, float("inf"), float("-inf")]
    rows = [
        (
            text,
            timestamps[n % 3],
            timestamps[n % 3].date(),
            numbers[n % 5],
            n % 2 == 0,
            text,
        )
        for n, text in enumerate(texts)
    ]
    null_like_rows = [(None,) * 6, ("", None, None, float("nan"), None, "")]
    export_path = str(tmp_path / "export")
    csv_tables.write_csv(
        spark.createDataFrame(rows + null_like_rows, schema), export_path
    )
    loaded_df = csv_tables.read_csv(spark, export_path, schema).drop("source_file")
    assert sorted(map(tuple, loaded_df.collect()), key=repr) == sorted(
        [(*row, None) for row in rows] + [(None,) * 7] * 2, key=repr
    )


def test_malformed_csv_records_are_quarantined(lakehouse, tmp_path):
    malformed_lines = [
        "2025-01-01 00:15:00,#ERR,5,spot",
        "2025-01-01 00:30:00,80.0",
        "never,1.0,5,spot,more",
    ]
    lines = [
        "quoted_at,price_eur_mwh,volume_mwh,market",
        '2025-01-01 00:00:00,NaN,5,"a, b"',
        *malformed_lines,
    ]
    (tmp_path / "market_prices.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    [stored_df] = csv_tables.load_bronze(lakehouse, str(tmp_path), ["market_prices"])
    assert_same_rows(stored_df, [(datetime(2025, 1, 1), None, 5, "a, b")])
    rejected_rows = lakehouse.read("quarantine.market_prices").collect()
    assert [row.rejected_text.strip() for row in rejected_rows] == malformed_lines


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("\n".join(["id", *map(str, range(5000))]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_tables.read_csv(spark, str(tmp_path / "ids.csv"), "id int")
        partition_ids_df = df.selectExpr("id", "spark_partition_id() AS task")
        id_sum, num_partitions = partition_ids_df.selectExpr(
            "sum(id)", "count(DISTINCT task)"
        ).first()
    assert id_sum == sum(range(5000)) and num_partitions > 10


def test_append_and_compare_counts_outdated_rows(spark, lakehouse):
    day = date(2025, 1, 1)
    for values in ({"a": 1, "b": 2, "c": None}, {"a": 1, "b": 5, "c": 3, "d": 4}):
        df = spark.createDataFrame(
            [(key, day, value) for key, value in values.items()], DAILY_SCHEMA
        )
        stored_df = lakehouse.append_and_compare("gold.days", df, ["key"], "day")
    assert_same_rows(stored_df.drop("day"), [("a", 1), ("b", 2), ("c", None), ("d", 4)])
    assert lakehouse.read("audit.days_outdated").first().outdated_rows == 2


def test_unknown_files_are_ingested_into_one_table_per_file_name(spark, lakehouse):
    names = ["water", "gas", "undeclared", "a b%41:[1]*", "..", ""]
    ingest = FolderIngest(lakehouse, lakehouse.folder("landing.factory"))
    for delivery in ("d1", "d2"):
        files = {f"{delivery}/{name}.csv": ["header", f"{name}!"] for name in names}
        deliveries.write_landing_files(make_landing_lines(spark, files), ingest.root)
        ingest.run()
    for name in names:
        assert_same_rows(ingest.read(name).select("line_text"), [(f"{name}!",)] * 2)
    register_stream_tables(lakehouse)
    water_df = spark.sql("SELECT folder, line_text FROM factory_bronze_water")
    assert_same_rows(water_df, [("factory/d1", "water!"), ("factory/d2", "water!")])


def test_feeds_are_cast_to_schema_and_malformed_lines_quarantined(spark, lakehouse):
    valid_line = "T1,2025-01-06 01:00:00,NaN,2.5,on"
    truncated_line = "T1,2025-01-06 02:00:00"
    files = {
        "a/wind_production.csv": [
            WIND_HEADER,
            valid_line,
            "",
            truncated_line,
            WIND_HEADER,
        ],
        "b/wind_production.csv": [WIND_HEADER],
        "b/faults.csv": ["header only"],
        "b/wind_production.csv.tmp": [WIND_HEADER, valid_line],
    }
    manifest_df = bronze.load_all_feeds(lakehouse, make_landing_lines(spark, files))
    assert_same_rows(
        manifest_df, [("wind_production", 2, 1, 1, 1, 1), ("faults", 1, 0, 0, 0, 0)]
    )
    assert_same_rows(
        lakehouse.read("bronze.wind_production"),
        [(1, "a", "T1", datetime(2025, 1, 6, 1), None, 2.5, "on")],
    )
    assert_same_rows(
        lakehouse.read(bronze.QUARANTINE).select(
            "folder", "line_no", "line_text", "reject_reason"
        ),
        [("a", 4, truncated_line, "bad_shape"), ("a", 5, WIND_HEADER, "bad_value")],
    )


def test_line_numbers_are_preserved_across_part_files_and_input_splits(
    spark, lakehouse, tmp_path
):
    files = {
        "d1/long.csv": [f"line {n}" if n % 9 else "" for n in range(250)],
        "d 2/é.csv": ["h"],
    }
    lines_df = make_landing_lines(spark, files)
    root = lakehouse.folder("landing.all files")
    collected_rows = []
    deliveries.write_landing_files(lines_df, root, lines_per_part=100)
    assert root.child("d1").names() == ["1~long.csv", "2~long.csv", "long.csv"]

    def collect_batch(batch_df, _):
        collected_rows.extend(
            deliveries.add_line_metadata(batch_df, root, lines_per_part=100).collect()
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        deliveries.stream_csv_lines(spark, root).writeStream.foreachBatch(
            collect_batch
        ).trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    part_headers = [("d1", "long.csv", 1, "")] * 2
    expected = lines_df.select("folder", "file_name", "line_no", "line_text").collect()
    assert_same_rows(collected_rows, expected + part_headers)


def test_incremental_ingest_processes_only_new_files(lakehouse, tmp_path):
    delivery_dir = tmp_path / "landing/factory/d1"
    delivery_dir.mkdir(parents=True)
    wind_lines = [
        WIND_HEADER,
        "T1,2025-01-06 01:00:00,4.0,2.5,on",
        "T1,#ERR,4.0,2.5,on",
    ]
    (delivery_dir / "wind_production.csv").write_bytes("\r\n".join(wind_lines).encode())
    (delivery_dir / "photos.gz").write_bytes(b"not compressed at all")
    ingest = FolderIngest(lakehouse, lakehouse.folder("landing.factory"))
    audit = [("factory/d1", ["wind_production.csv"], 1, 1, 2, 100 / 3, "INCOMPLET")]
    assert_same_rows(ingest.run(), audit)

    for name in ("energy_needs", "solar_production"):
        (delivery_dir / f"{name}.csv").write_text("header only\n")
    (delivery_dir / "steam.csv").write_text("bar\n12\n")
    for _ in range(2):
        audit = ingest.run().select("file_count", "data_rows", "audit_status")
        assert_same_rows(audit, [(4, 3, "OK")])
    assert_same_rows(
        ingest.read("wind_production").select("line_no", "turbine_state"), [(2, "on")]
    )
    assert_same_rows(ingest.read("steam").select("line_no", "line_text"), [(2, "12")])
    assert_same_rows(
        ingest.quarantine.read().select("line_no", "line_text"), [(3, wind_lines[2])]
    )


def test_every_file_is_processed_or_skipped_regardless_of_age(lakehouse, tmp_path):
    delivery_dir = tmp_path / "landing/factory/d1"
    delivery_dir.mkdir(parents=True)
    ingest = FolderIngest(lakehouse, lakehouse.folder("landing.factory"))
    non_matching_names = [
        "v",
        "sv",
        "csv",
        "a.tsv",
        "a.cv",
        "acsv",
        "a.CSV",
        "a.csv.1",
        "a.csv v",
    ]
    for name in non_matching_names:
        (delivery_dir / name).write_text("header\nrow\n")
    ingest.run()
    (delivery_dir / "archive.csv").write_text("header\nrow\n")
    os.utime(delivery_dir / "archive.csv", (1e9, 1e9))
    audit_df = ingest.run().select("files_processed", "skipped_files", "data_rows")
    assert_same_rows(audit_df, [(["archive.csv"], len(non_matching_names), 1)])
