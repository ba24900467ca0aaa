"""Tests for payload decoding and parsing, using Python's built-in decoders as the reference.

The corrupted bytes and malformed JSON are synthetic test data.
"""

import json
import random
import zlib

from logflow.functions.payloads import (
    payload_checksum,
    message_text,
    format_record_line,
)
from logflow.jobs.consuming import map_messages
from logflow.sources.data_folder import read_table
from tests.support import add_tables, record, rows

_EDGE_BYTES = (
    b"\x00A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc1\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
)

_INVALID_INTEGERS = ['"5"', "5.0", "5e0", "05", "+5", "true", "NaN", "[5]"]
_INVALID_JSON = ["NaN", "'a'", '"\t"', '"\\x"', "1.", "[1,]", "tru"]
_TRAILING_GARBAGE = ["x", "{}", ",{}", ",1", "]", "}", "]}", '],"a":[']
_MESSAGES = [
    '{"device":"d","wh":5}',
    ' {"wh" : -5 , "x":[1,{"wh":2}], "device":"\\u00e9\\n"}\n',
    '{"device":"","wh":-0}',
    '{"device":"d","wh":9223372036854775807}',
    '{"device":"d","wh":-9223372036854775808}',
    '{"device":"d","wh":9223372036854775808}',
    '{"device":"d","wh":"x","wh":7}',
    '{"device":"d","wh":7,"wh":null}',
    '{"device":1,"wh":7,"device":"last"}',
    '{"device":{"a":1,"a":2},"wh":7,"device":"last"}',
    '{"device":"d","wh":7,"other":{"a":1,"a":2}}',
    '{"d\\u0065vice":"d","wh":7,"corrupt":"x","ours":"y"}',
    '{"device":5,"wh":5}',
    '{"device":"d","WH":5}',
    *(f'{{"device":"d","wh":{wh}}}' for wh in _INVALID_INTEGERS),
    *(f'{{"device":"d","wh":5,"x":{x}}}' for x in _INVALID_JSON),
    *(f'{{"device":"d","wh":5}}{tail}' for tail in _TRAILING_GARBAGE),
    '{"device":"d","wh":5},{"ours":true}]}',
    '{"device":"~5","wh":5,"long":"' + '\\"x' * 50_000 + '"}',
    '[{"device":"d","wh":5}]',
    "{'device':'d','wh':5}",
    '{"device":"d","wh":5,}',
    '\ufeff{"device":"d","wh":5}',
    "null",
    "5",
    "",
]


def _reference_parse_reading(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload.decode("utf-8", "replace"), parse_constant=reject_constant
        )
        device, wh = parsed["device"], parsed["wh"]
    except (ValueError, LookupError, TypeError, AttributeError):
        return False, None, None
    is_valid = type(device) is str and type(wh) is int and -(2**63) <= wh < 2**63
    return (True, device, wh) if is_valid else (False, None, None)


def _corrupt_text(rng, payload):
    position = rng.randrange(len(payload) + 1)
    inserted_bytes = bytes(rng.choices(b'{}[]",:\\ 01e.-\n\xff', k=rng.randrange(3)))
    return (
        payload[:position]
        + inserted_bytes
        + payload[position + rng.choice([0, 0, 1, 2, 99]) :]
    )


def test_arbitrary_bytes_decode_with_standard_unicode_replacement(spark, tmp_path):
    rng = random.Random(0)
    payloads = [
        bytes(rng.choices(_EDGE_BYTES, k=rng.randrange(7))) for _ in range(5000)
    ]
    data_dir = add_tables(
        tmp_path, log_records=[record(n, value=v) for n, v in enumerate(payloads)]
    )
    decoded_df = read_table(spark, data_dir, "log_records").select(
        "msg_offset", message_text(), payload_checksum()
    )
    expected = [
        (n, v.decode("utf-8", "replace"), zlib.crc32(v)) for n, v in enumerate(payloads)
    ]
    assert rows(decoded_df) == expected


def test_format_record_line_does_not_escape_payload(spark, tmp_path):
    expected_lines = {
        "你好".encode(): "(a,你好)",
        b"x,y)\n": "(a,x,y)\n)",
        b"a\xffb": "(a,a�b)",
        b"": "(a,)",
        None: "(a,null)",
    }
    data_dir = add_tables(
        tmp_path, log_records=[record(n, value=v) for n, v in enumerate(expected_lines)]
    )
    formatted_df = read_table(spark, data_dir, "log_records").select(
        "msg_offset", format_record_line()
    )
    assert rows(formatted_df) == list(enumerate(expected_lines.values()))


def test_reading_validation_matches_strict_parser(spark, tmp_path):
    rng = random.Random(0)
    payloads = [None, *(text.encode() for text in _MESSAGES)]
    payloads += [_corrupt_text(rng, rng.choice(payloads[1:13])) for _ in range(4000)]
    records = [
        record(n, "meter.readings", value=value) for n, value in enumerate(payloads)
    ]
    data_dir = add_tables(tmp_path, log_records=[*records, *records[:9], record(0)])
    output_dir = tmp_path / "out"

    mapped_df = map_messages(spark, data_dir, str(output_dir)).drop(
        "topic", "partition_id"
    )
    assert [(payloads[n], *rest) for n, *rest in rows(mapped_df)] == [
        (v, *_reference_parse_reading(v)) for v in payloads
    ]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "msg_offset", "msg_value"
    )
    assert rows(quarantine_df) == [
        (n, v) for n, v in enumerate(payloads) if not _reference_parse_reading(v)[0]
    ]
    # The committed offset also advances past invalid records, so a second run adds no rows.
    assert map_messages(spark, data_dir, str(output_dir)).count() == len(payloads)
