"""Tests for codecs and topics. All malformed inputs below are synthetic."""

import json
import os

import pytest
from pyspark.sql.functions import current_timestamp, lit

from holdshort.sources import registry, snapshots
from holdshort.sources.messages import FIELD_COLUMNS, encode, parse
from holdshort.sources.topics import (
    RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from holdshort.streaming.writers import write_to_files
from tests.builders import at, make_df, messages, make_report
from tests.compare import assert_same_rows, to_sorted_rows

VALID_PAYLOADS = [
    "{}",
    '{"latitude": 49, "Latitude": "x"}',
    '{"id": null, "receiver": {"latitude": "x"}}',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[{}]",
    '{"id": "abc"',
    "{'id': 'abc'}",
    '{"velocity": NaN}',
    '{"velocity": "NaN"}',
    '{"velocity": [1]}',
    '{"latitude": "47.5"}',
    '{"onGround": "false"}',
    '{"onGround": 1}',
]
# Raw registry records and their expected fields; None marks a malformed record.
RECORDS = [
    ("abc\tB738\tAUA\t2001", ("abc", "B738", "AUA", "2001")),
    ('""\t\t""\t', (None, None, None, None)),
    ('" A "\t"B ""7"""\t"two\nlines"\t"a\tb"', (" A ", 'B "7"', "two\nlines", "a\tb")),
    ("NULL\t\\N\tends\\\t 1 ", ("NULL", "\\N", "ends\\", " 1 ")),
    ("three\tfields\tonly", None),
    ("five\tfields\tare\ttoo\tmany", None),
]


def test_parse_accepts_only_strict_well_typed_json_objects(spark):
    messages_df = messages(
        spark,
        [make_report(0, payload=text) for text in VALID_PAYLOADS + MALFORMED_PAYLOADS],
    )
    assert to_sorted_rows(parse(messages_df), "seq", "latitude") == [
        (0, None),
        (1, 49.0),
        (2, None),
    ]


def test_encode_parse_round_trip_is_lossless(spark):
    edge_case_report = make_report(0, ' "Ab\\\t', (0.1 + 0.2, -1e-300), callsign="Ž\n")
    reports = [edge_case_report, make_report(1, None, (None, None), on_ground=None)]
    parsed_df = parse(messages(spark, reports))
    round_trip_df = parse(parsed_df.select("seq", "ts", encode().alias("payload")))
    assert to_sorted_rows(round_trip_df, *FIELD_COLUMNS) == to_sorted_rows(
        parsed_df, *FIELD_COLUMNS
    )
    assert to_sorted_rows(round_trip_df, "id", "latitude") == [
        (None, None),
        (' "Ab\\\t', 0.1 + 0.2),
    ]


def test_snapshot_unpacking_is_all_or_nothing(spark):
    valid_body = json.dumps(
        {
            "time": "ignored",
            "states": [
                {"id": "a", "location": {"lat": 1, "lon": 2}},
                None,
                {"id": "a"},
            ],
        }
    )
    invalid_bodies = [
        valid_body[:-2],
        '{"states": [{}, {"location": {"lat": "1"}}]}',
        '{"states": [{}, 1]}',
        '{"states": null}',
        None,
    ]
    polls = [
        (1, 200, valid_body),
        (1, 200, valid_body),
        (2, 429, valid_body),
        (3, None, valid_body),
    ]
    polls += [
        (snapshot_id, 200, body)
        for snapshot_id, body in enumerate(invalid_bodies, start=4)
    ]
    polls_df = make_df(
        spark,
        [(snapshot_id, 1, at(0), status, body) for snapshot_id, status, body in polls],
        "poll_snapshots",
    )
    records = to_sorted_rows(
        snapshots.unpack(snapshots.deduplicate_successful_polls(polls_df)),
        "snapshot_id",
        "record_no",
        "id",
        "location",
    )
    assert records == [
        (1, 1, "a", {"lat": 1.0, "lon": 2.0}),
        (1, 2, None, None),
        (1, 3, "a", None),
    ]


def test_registry_line_parsing_follows_quoting_rules(spark):
    long_field_case = (
        '"' + 'x""' * 20_000 + '"\ta\tb\tc',
        ('x"' * 20_000, "a", "b", "c"),
    )
    malformed_cases = [
        (text, None)
        for text in (
            'a"b\tb\tc\td',
            '"a"b\tb\tc\td',
            '"open\tb\tc\td',
            "a\tb\tc\td\n",
            "",
        )
    ]
    cases = [*RECORDS, long_field_case, *malformed_cases]
    header = (-1, "file", 1, "the\theader\tis\tskipped")
    lines_df = make_df(
        spark,
        [header, *((n, "file", n + 2, text) for n, (text, _) in enumerate(cases))],
        "registry_lines",
    )
    parsed_rows = to_sorted_rows(
        registry.parse_lines(lines_df), "line_id", "well_formed", *registry.COLUMNS
    )
    assert parsed_rows == [
        (n, bool(fields), *(fields or [None] * 4))
        for n, (_, fields) in enumerate(cases)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_registry_read_files_matches_parse_lines_across_input_splits(
    spark, tmp_path, line_end
):
    invalid_quote_cases = [
        'a"b\tb\tc\td',
        '"a"b\tb\tc\td',
        '"open\tb\tc\td',
        "after\tan\topen\tquote",
    ]
    multiline_cases = [
        'a\tb\tc\t"ends with a break\n"',
        '"\nw\tx\ty\tz\n"\t"and\nmore"\tc\td',
    ]
    raw_lines = [
        "\t".join(registry.COLUMNS),
        *invalid_quote_cases,
        *(text for text, _ in RECORDS),
        *multiline_cases,
        invalid_quote_cases[2],
    ]
    for name in ("first.tsv", "second.tsv"):
        (tmp_path / name).write_text(line_end.join(raw_lines) + line_end, newline="")
    lines_df = make_df(
        spark,
        [(n, "file", n, text) for n, text in enumerate(raw_lines, start=1)] * 2,
        "registry_lines",
    )
    small_split_session = spark.newSession()
    columns = ["well_formed", *registry.COLUMNS, "line_text"]
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 50)
    file_records_df = registry.read_files(small_split_session, str(tmp_path))
    assert_same_rows(
        file_records_df.select(*columns),
        registry.parse_lines(lines_df).select(*columns),
    )
    assert file_records_df.filter("well_formed").select("icao24").count() == 14


def test_streams_new_file_with_old_modification_time(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    for name, file_times in (("new", None), ("moved in", (1, 1))):
        (tmp_path / "landed" / name).write_text(name)
        os.utime(tmp_path / "landed" / name, file_times)
        polls_df = snapshots.stream_polls(spark, str(tmp_path / "landed"), "json")
        write_to_files(polls_df, str(tmp_path / "read")).awaitTermination()
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "read")), "body") == [
        ("moved in",),
        ("new",),
    ]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_folder_topic_publish_is_lossless_and_idempotent(spark, tmp_path, file_format):
    topic = FolderTopic(str(tmp_path / "topic"), file_format)
    assert topic.end(spark) is None
    messages_df = messages(
        spark,
        [
            make_report(0.000001),
            make_report(1, payload=None),
            make_report(2, payload=""),
        ],
    )
    for _ in range(2):
        topic.publish(messages_df, "first")
    assert_same_rows(topic.read(spark), messages_df)
    assert topic.end(spark) == 2


def test_topic_end_offset_includes_files_from_other_producers(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages(spark, [make_report(0)], first_seq=50).write.parquet(
        str(tmp_path / "recorded")
    )
    assert topic.end(spark) == 50
    topic.publish(messages(spark, [make_report(0)], first_seq=7), "lower")
    assert topic.end(spark) == 50
    topic.publish(messages(spark, [make_report(0)], first_seq=90), "higher")
    assert topic.end(spark) == 90


def test_kafka_records_without_headers_get_unique_seq_and_broker_timestamp(spark):
    rows = [
        (b"key", b"{}", partition, offset, at(0), None)
        for offset in (7, 8)
        for partition in (0, 2)
    ]
    messages_df = from_kafka_records(make_df(spark, rows, RECORD_SCHEMA))
    seqs = [row.seq for row in messages_df.collect()]
    assert seqs == sorted(set(seqs))
    assert to_sorted_rows(messages_df.drop("seq").distinct()) == [
        (at(0), 0, "key", "{}"),
        (at(0), 2, "key", "{}"),
    ]


def test_kafka_round_trip_preserves_timestamp_and_order(spark):
    messages_df = messages(
        spark,
        [
            make_report(0.000001),
            make_report(-5, payload=None),
            make_report(9, payload="é"),
        ],
        first_seq=-1,
    )
    records_df = to_kafka_records(messages_df).withColumns(
        {"offset": lit(77), "timestamp": current_timestamp()}
    )
    assert_same_rows(from_kafka_records(records_df), messages_df)
    options = KafkaTopic(
        "broker.example.com:9092", messages_per_core=10
    ).source_options(cores=4, after=None)
    assert options["includeHeaders"] and options["maxOffsetsPerTrigger"] == 40
