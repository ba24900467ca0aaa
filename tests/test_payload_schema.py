"""Tests for JSON payload schema discovery, using synthetic and deliberately malformed messages."""

import json
import random
from collections import defaultdict

from logflow.jobs.profiling import discover_payload_schema
from logflow.sources.data_folder import read_table
from tests.support import add_tables, at_minute, record, rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
JSON_TYPE_NAMES |= {int: "integer", float: "number"}


def values(value, path="$"):
    yield path, JSON_TYPE_NAMES[type(value)]
    for item in value if isinstance(value, list) else ():
        yield from values(item, f"{path}/*")
    for name, member in value.items() if isinstance(value, dict) else ():
        yield from values(
            member, f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        )


def reference_payload_schema(records):
    """Compute the expected schema by parsing every message with Python's ``json`` module."""
    timestamps_by_field = defaultdict(list)
    for topic, _, _, _, payload, _, timestamp in set(records):
        try:
            fields = set(
                values(json.loads(payload.decode(errors="replace"), parse_constant=int))
            )
        except (AttributeError, ValueError):
            fields = {("$", "absent" if payload is None else "invalid")}
        for path, json_type in fields:
            timestamps_by_field[topic, path, json_type].append(timestamp)
    return sorted(
        (*key, len(times), min(times), max(times))
        for key, times in timestamps_by_field.items()
    )


def run_schema_discovery(spark, data_dir, records):
    return rows(
        discover_payload_schema(spark, add_tables(data_dir, log_records=records))
    )


def test_reports_paths_types_and_timestamps(spark, tmp_path):
    nested_payload = b' {"a/~": [1, 2e0, {"\\u0042": null}], "x": {"gone": 1}, "x": 1.0, "\\ud800": ""}\n'
    records = [
        record(n, value=value)
        for n, value in enumerate([nested_payload, b'{"x":-0.5}', None, b""])
    ]
    assert run_schema_discovery(spark, tmp_path, records + records[:1]) == [
        (
            "a",
            path,
            json_type,
            count,
            at_minute(first_minute),
            at_minute(first_minute + count - 1),
        )
        for path, json_type, count, first_minute in [
            ("$", "absent", 1, 2),
            ("$", "invalid", 1, 3),
            ("$", "object", 2, 0),
            ("$/a~1~0", "array", 1, 0),
            ("$/a~1~0/*", "integer", 1, 0),
            ("$/a~1~0/*", "number", 1, 0),
            ("$/a~1~0/*", "object", 1, 0),
            ("$/a~1~0/*/B", "null", 1, 0),
            ("$/x", "number", 2, 0),
            ("$/�", "string", 1, 0),
        ]
    ]


def test_matches_strict_parser_on_malformed_and_extreme_messages(spark, tmp_path):
    rng = random.Random(1)
    valid_json = r'{"a":[0,-1.5E+3,true,"x\":\\"],"":{"b" : null,"c":[[]]},"d":"é","a":10}'.encode()
    messages = [
        b"NaN",
        b"01",
        b"1.",
        b".5",
        b"1 2",
        b"[1,]",
        b"'a'",
        b"\xef\xbb\xbf1",
        b'"\t"',
    ]
    messages += [
        b"9" * 400,
        b"1e999",
        b'"\xff"',
        b"[" * 300 + b"]" * 300,
        b"truefalse",
        b" ",
    ]
    messages += [json.dumps({"long": "é\n" * 100_000, "many": [1] * 50_000}).encode()]
    for _ in range(1_500):
        position = rng.randrange(len(valid_json))
        byte = rng.choice(b'{}[]:,"\\ \n0.e-\xff')
        messages.append(
            valid_json[:position]
            + bytes([byte])
            + valid_json[position + rng.randrange(3) :]
        )
    records = [record(n, str(n), value=message) for n, message in enumerate(messages)]
    assert run_schema_discovery(spark, tmp_path, records) == reference_payload_schema(
        records
    )


def test_nesting_depth_is_unlimited(spark, tmp_path):
    records = [
        record(0, value=b"[" * 3_000 + b"]" * 3_000),
        record(1, "open", value=b"[" * 50_000),
    ]
    schema_df = discover_payload_schema(
        spark, add_tables(tmp_path, log_records=records)
    )
    assert rows(schema_df.groupBy("json_type").count()) == [
        ("array", 3_000),
        ("invalid", 1),
    ]


def test_job_matches_reference_implementation(spark, sample_dir):
    records = rows(read_table(spark, sample_dir, "log_records"))
    assert rows(discover_payload_schema(spark, sample_dir)) == reference_payload_schema(
        records
    )
