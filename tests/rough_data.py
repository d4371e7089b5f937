"""Write copies of the sample tables that are empty, split into parts, or realistically dirty.

All corrupted values below are synthetic test data.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattmill.sources.tables import SCHEMAS, table_path

NON_NULLABLE_COLUMNS = {
    "sites": {"site_id"},
    "maintenance_events": {"site_id", "start_time"},
    "market_prices": {"quoted_at"},
    "weather_hours": {"observed_at"},
    "load_curves": {"meter_id", "reading_date"},
    "meters": {"meter_id"},
    "interventions": {"meter_id"},
    "substations": {"substation_id"},
    "substation_measures": {"substation_id", "reading_date"},
    "flex_assets": {"asset_id", "asset_kind"},
    "meter_labels": {"meter_id"},
    "meter_readings": {"reading_id", "meter_id", "reading_date"},
    "substation_outflows": {"reading_id", "substation_id", "reading_date"},
    "device_events": {
        "event_id",
        "device_kind",
        "device_id",
        "event_time",
        "ingested_at",
    },
}
TABLES_WITH_UNIQUE_KEY = {
    *("sites", "flex_assets", "meters", "meter_labels", "meter_readings"),
    *("substations", "substation_outflows", "device_events"),
}
STREAMING_TABLES = {"site_readings", "device_events", "landing_lines"}
EDGE_CASE_TEXTS = [
    *("", " padded ", 'a "quoted", name', "two\nlines", "cr\r\nlf"),
    *("é😀", "back\\", "#1", "null"),
]
EDGE_CASE_FIELDS = [
    *("", "NaN", "#ERR", " 1", "1e2", "-0.0", "0", "99999999999", "1.5", "true"),
    *(
        "2025-02-30",
        "31/02/2025",
        "2025-01-01 24:00:00",
        '"open',
        '""',
        '"a,""b"""',
        '5" pipe',
    ),
]
EDGE_CASE_FILE_NAMES = [
    "extra.csv",
    "_notes.csv",
    "ENERGY_NEEDS.CSV",
    "a b+c%41:[1]*.csv",
    "old.csv.gz",
]


def _corrupt_value(value, column_type, nullable, rng):
    if nullable and rng.random() < 0.4:
        return None
    if pa.types.is_floating(column_type):
        return rng.choice([float("nan"), 0.0, -(value or 1.0)])
    if pa.types.is_string(column_type):
        return rng.choice([*EDGE_CASE_TEXTS, (value or "").lower()])
    if pa.types.is_timestamp(column_type) and value:
        return value - timedelta(microseconds=rng.randrange(20 * 60 * 10**6))
    return value


def _corrupt_rows(table_name, source, rng):
    rows, has_unique_key = source.to_pylist(), table_name in TABLES_WITH_UNIQUE_KEY
    corruption_rate = 0.1 if len(rows) < 100 else 0.02
    for row in rows:
        for field in list(source.schema)[has_unique_key:]:
            if rng.random() < corruption_rate:
                nullable = field.name not in NON_NULLABLE_COLUMNS.get(table_name, ())
                row[field.name] = _corrupt_value(
                    row[field.name], field.type, nullable, rng
                )
    if table_name == "device_events":
        hot_key_row = next(row for row in rows if (row["irradiance"] or 0) > 200)
        copy_indices = range(len(rows) // 2)
        rows += [
            {**hot_key_row, "event_id": -n, "power_kw": 50.0 * (n % 4)}
            for n in copy_indices
        ]
    elif not has_unique_key:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _corrupt_lines(source, rng):
    lines = source.to_pylist()
    for line in lines:
        text = line["line_text"]
        if rng.random() > 0.15:
            continue
        if line["file_name"].endswith(".jsonl"):
            line["line_text"] = rng.choice(
                [
                    text + " x",
                    text[:-1],
                    f"[{text}]",
                    text.lower(),
                    text.replace("+00:00", ""),
                    "",
                ]
            )
        else:
            fields = text.split(",")
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            line["line_text"] = ",".join(fields)
    extra_locations = [
        {"folder": folder, "file_name": file_name, "line_no": line_no}
        for folder in ("factory/", "factory/../up", "factory/.é x/y")
        for file_name in EDGE_CASE_FILE_NAMES
        for line_no in (2, 5)
    ]
    return lines + [
        {**lines[1], **loc, "line_id": -n} for n, loc in enumerate(extra_locations)
    ]


def write_dirty_copy(source_dir, target_dir, seed=7):
    """Copy the tables, injecting nulls, NaN, edge-case text, malformed lines, duplicates and skew."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        source = pq.read_table(table_path(source_dir, table_name))
        if table_name == "landing_lines":
            rows = _corrupt_lines(source, rng)
        else:
            rows = _corrupt_rows(table_name, source, rng)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema),
            table_path(target_dir, table_name),
        )


def write_empty_copy(source_dir, target_dir):
    """Write an empty copy of each table, preserving its schema."""
    for table_name in SCHEMAS:
        empty_table = pq.read_schema(table_path(source_dir, table_name)).empty_table()
        pq.write_table(empty_table, table_path(target_dir, table_name))


def write_parts(source_dir, target_dir, parts, out_of):
    """Split each streaming table round-robin into `out_of` files and write those listed in `parts`.

    Non-streaming tables are written in full as part 0.
    """
    for table_name in SCHEMAS:
        source = pq.read_table(table_path(source_dir, table_name))
        table_dir = Path(table_path(target_dir, table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        num_parts = out_of if table_name in STREAMING_TABLES else 1
        for part in set(parts) & set(range(num_parts)):
            pq.write_table(source[part::num_parts], table_dir / ".unfinished")
            (table_dir / ".unfinished").rename(table_dir / f"{part}.parquet")
