"""Test strict parsing of timestamps, CSV fields and JSON messages. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from pyspark.sql.functions import array, col, lit

from tests.support import table
from wattmill.functions import times
from wattmill.functions.csv_text import split_fields
from wattmill.sources import feeds, messages


def evaluate(spark, column_fn, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parse_time_accepts_exactly_three_formats(spark):
    timestamp = datetime(2025, 1, 3, 8, 15)
    valid = ["2025-01-03T08:15:00", "2025-01-03 08:15:00", "03/01/2025 08:15:00"]
    invalid = [
        *(
            None,
            "",
            "2025-01-03",
            "2025-1-3 8:15:00",
            "2025-01-03 08:15",
            "03/01/2025T08:15:00",
        ),
        *(" 2025-01-03 08:15:00", "2025-01-03 08:15:00\n", "2025-01-03T08:15:00Z"),
        *("2025-02-29 00:00:00", "01/13/2025 00:00:00", "2025-01-03 24:00:00"),
        *("2025-01-03 08:15:60", "0000-01-01 00:00:00", "٢٠٢٥-01-03 08:15:00"),
    ]
    expected = {**dict.fromkeys(valid, timestamp), **dict.fromkeys(invalid)}
    assert evaluate(spark, times.parse_time, expected) == expected


def test_parse_day_accepts_year_first_and_day_first_formats(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "01/02/2024": date(2024, 2, 1),
        **dict.fromkeys(["29/02/2025", "1/2/2024", "2024-02-01 ", "2024-02", None]),
    }
    assert evaluate(spark, times.parse_day, expected) == expected


def test_parse_zoned_time_converts_to_utc(spark):
    expected = {
        "2025-03-18T13:00:00Z": datetime(2025, 3, 18, 13),
        "2025-03-18T13:00:00.123456789+01:30": datetime(2025, 3, 18, 11, 30, 0, 123456),
        "2025-03-18T23:00:00.5-0200": datetime(2025, 3, 19, 1, 0, 0, 500000),
        "2025-03-18T13:00:00,5Z": datetime(2025, 3, 18, 13, 0, 0, 500000),
        "20250318T130507.25-0100": datetime(2025, 3, 18, 14, 5, 7, 250000),
        **dict.fromkeys(
            [
                "2025-03-18T13:00Z",
                "2025-03-18T15+02",
                "20250318T130000Z",
                "20250318T1400+01",
            ],
            datetime(2025, 3, 18, 13),
        ),
        **dict.fromkeys(["2025-03-18T130000Z", "20250318T13:00Z", "2025-03-18T13:Z"]),
        **dict.fromkeys(
            ["2025-03-18T13:00:00", "2025-03-32T13:00:00Z", "2025-03-18T13:00:00+25"]
        ),
    }
    assert evaluate(spark, times.parse_zoned_time, expected) == expected


def test_floor_and_ceil_align_to_hour_before_and_after_epoch(spark):
    for hour in (datetime(1969, 12, 31, 22), datetime(2025, 1, 1)):
        after_hour = hour + timedelta(microseconds=1)
        bounds = evaluate(
            spark,
            lambda t: array(
                times.floor_time(t, times.HOUR), times.ceil_time(t, times.HOUR)
            ),
            [hour, after_hour],
            "timestamp",
        )
        assert bounds == {hour: [hour, hour], after_hour: [hour, hour + times.HOUR]}


def test_split_fields_round_trips_with_stdlib_csv_writer(spark):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        fields = ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(4)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert evaluate(spark, split_fields, expected) == expected


def test_split_fields_handles_long_lines_and_rejects_malformed_quotes(spark):
    long_line = 'a,"' + 'x,""' * 20_000 + '"'
    expected = {
        long_line: ["a", 'x,"' * 20_000],
        'a,5" pipe': ["a", '5" pipe'],
        **dict.fromkeys([long_line[:-1], 'a,"b', '"a"",b', '"a"b,c']),
    }
    assert evaluate(spark, split_fields, expected) == expected


def test_rejects_records_with_invalid_structure_or_values(spark):
    expected = {
        "D1,500,,2024-01-31": None,
        ',"",,': None,
        'D1,"500",-3,2024-02-29': None,
        **dict.fromkeys(["D1,500,", "D1,500,,,", 'D1,500,,"'], feeds.BAD_SHAPE),
        **dict.fromkeys(
            [
                "D1,1.0,,",
                "D1, 5,,",
                "D1,NaN,,",
                "D1,2147483648,,",
                "D1,,,2024-02-30",
                "D1,,,2024",
            ],
            feeds.BAD_VALUE,
        ),
    }
    metadata = {"file_name": "device_specs.csv", "line_no": 2}
    lines = table(
        spark, "landing_lines", [{**metadata, "line_text": text} for text in expected]
    )
    valid = feeds.valid_records(lines, "device_specs", ["line_text"]).collect()
    rejected = feeds.get_rejected_lines(lines, "device_specs").collect()
    reasons = {row.line_text: row.reject_reason for row in rejected}
    assert reasons | {row.line_text: None for row in valid} == expected
    assert len(valid) + len(rejected) == len(expected)


def test_accepts_only_valid_json_objects_with_device_id_and_timestamp(spark):
    prefix = '{"TurbineId": "T\\u00e9", "Timestamp": "2025-03-18T13:00:00Z"'
    expected_power = {
        prefix + ', "PowerOutputKW": 12}': 12.0,
        " " + prefix + ', "Extra": {"a": [1]}, "PowerOutputKW": -1.5e2} ': -150.0,
        prefix + ', "PowerOutputKW": "12"}': None,
        prefix + ', "PowerOutputKW": true}': None,
        prefix + ', "poweroutputkw": 12}': None,
    }
    rejected = [
        *(
            prefix,
            prefix + "} tail",
            prefix + "}]",
            f"[{prefix}}}]",
            f"{prefix}}},{prefix}}}",
            "null",
            "",
        ),
        prefix + ', "PowerOutputKW": NaN}',
        prefix.replace('"', "'") + "}",
        prefix.replace('"T\\u00e9"', "7") + "}",
        prefix.replace("T\\u00e9", "") + "}",
        prefix.replace("TurbineId", "InverterId") + "}",
        prefix.replace("Z", "") + "}",
    ]
    lines = [
        {"file_name": "wind.jsonl", "line_text": text}
        for text in [*expected_power, *rejected]
    ]
    decoded = messages.decode(
        messages.hub_lines(table(spark, "landing_lines", lines))
    ).collect()
    assert {
        row.line_text: row.PowerOutputKW for row in decoded if row.accepted
    } == expected_power
    assert {row.TurbineId for row in decoded if row.accepted} == {"Té"}
    assert [row.line_text for row in decoded if row.accepted is False] == rejected


def test_kafka_records_are_decoded_like_landing_lines(spark):
    payload = b'{"DigesterId": "D1", "Timestamp": "2025-03-18T13:00:00Z", "pH": 7}'
    records = spark.createDataFrame(
        [
            ("gas", 0, 5, payload),
            ("gas", 1, 5, b"\xff"),
            ("gas", 1, 6, None),
            ("other", 0, 0, payload),
        ],
        "topic string, partition int, offset bigint, value binary",
    ).withColumn("timestamp", lit(datetime(2025, 3, 18, 13, 0, 1)))
    decoded = messages.decode(messages.kafka_to_hub_lines(records, {"gas": "biogas"}))
    results = decoded.select("line_id", "accepted", "pH").collect()
    assert [row.accepted for row in results] == [True, False, False, False]
    assert results[0].pH == 7
    assert len({row.line_id for row in results}) == 4
