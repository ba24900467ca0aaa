"""Infer the schema of JSON messages.

Built-in Spark functions reduce each message to its shape: its tokens, with string and number values
stripped. Messages with the same structure share a shape, so the log is aggregated by shape first
and only the distinct shapes are parsed by a small Python UDF.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import sums
from logflow.functions.payloads import message_text
from logflow.operators.records import select_distinct_records

# JSON tokens as defined by RFC 8259. The capture groups are the parts kept in a shape.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING_CONTENT = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_VERBATIM_TOKEN = (
    rf'([\[\]{{}}:,]|true|false|null|"{_STRING_CONTENT}"(?={_WHITESPACE}:))'
)
_STRING = rf'("){_STRING_CONTENT}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:(\.)[0-9]++)?+(?:([eE])[+-]?[0-9]++)?+"
_TOKEN = f"{_WHITESPACE}(?:{_VERBATIM_TOKEN}|{_STRING}|{_NUMBER}){_WHITESPACE}"


def infer_payload_schema(log: DataFrame) -> DataFrame:
    """Return the record count and first and last append time per topic, ``path`` and ``json_type``.

    The root path is ``$``. An object member appends ``/`` and its key, escaping ``~`` as ``~0`` and
    ``/`` as ``~1``, and an array element appends ``/*``. For duplicate keys, the last value is used.
    The types are object, array, string, boolean, null, integer and number. A null message is
    reported as absent, and one that is not exactly one strict JSON document as invalid.
    """
    time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    records = select_distinct_records(
        log, "appended_at", extract_json_shape(message_text()).alias("shape")
    )
    return (
        records.withColumns(
            dict.fromkeys(("first_at", "last_at"), F.col("appended_at"))
        )
        .groupBy("topic", "shape")
        .agg(F.count("*").alias("records"), *time_bounds)
        .select("*", F.inline(_extract_path_types("shape")))
        .groupBy("topic", "path", "json_type")
        .agg(*sums("records"), *time_bounds)
    )


def extract_json_shape(text: Column) -> Column:
    """Return one line per JSON token, or an empty string if the text cannot be tokenized.

    Keys are kept. String values are reduced to a quote, and numbers to their decimal point and ``e``.
    """
    shape = F.regexp_replace(text, _TOKEN, "$1$2$3$4\n")
    return F.when(text.rlike(rf"\A(?:{_TOKEN})++\z"), shape).when(text.isNotNull(), "")


def _extract_path_types(shape_col: str) -> Column:
    # Nested functions are serialized with the task, so executors do not need this library installed.
    placeholders = {'"': '""', "": "0"} | dict.fromkeys(
        (".", "e", "E", ".e", ".E"), "0.0"
    )
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    json_types |= {int: "integer", float: "number"}

    def parse_containers(shape: str) -> list:
        """Parse each object and array separately, then the root. Integer ``n`` refers to the nth one."""
        parsed, stack = [], [[]]
        for token in shape.split("\n")[:-1]:
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(placeholders.get(token, token))
            if token in ("]", "}") and len(stack) > 1:
                parsed.append(json.loads(" ".join(stack.pop())))
                stack[-1].append(str(len(parsed)))
        [root_tokens] = stack
        return [*parsed, json.loads(" ".join(root_tokens))]

    def collect_path_types(shape: str | None) -> list[tuple[str, str]]:
        if shape is None:
            return [("$", "absent")]
        try:
            containers = parse_containers(shape)
        except ValueError:
            return [("$", "invalid")]
        pending = [("$", containers[-1])]
        path_types = set()
        while pending:
            path, value = pending.pop()
            if type(value) is int and value:
                value = containers[value - 1]
            path_types.add((path, json_types[type(value)]))
            if isinstance(value, list):
                pending += ((f"{path}/*", item) for item in value)
            elif isinstance(value, dict):
                for key, member in value.items():
                    # Replace unpaired surrogates, which are not valid characters.
                    key = key.encode("utf-16", "surrogatepass").decode(
                        "utf-16", "replace"
                    )
                    pending.append(
                        (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", member)
                    )
        return list(path_types)

    return F.udf(
        collect_path_types,
        "array<struct<path: string, json_type: string>>",
        useArrow=True,
    )(shape_col)
