"""Strict parsers for cases where Spark's casts and JSON reader are too permissive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The pattern captures a JSON string after its opening quote; the marker is prepended to it.
_STRING_TAIL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "~"


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits. Whitespace, fractions and overflow yield null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON object fields into a struct for ``get_json_string`` and ``get_json_integer``.

    The struct is null unless the text is exactly one well-formed object. Spark's reader returns
    ``5`` and ``"5"`` as the same string and ignores anything after the first value, so the text is
    preprocessed in two ways. First, every string is prefixed with a marker. Second, the text is
    wrapped in an array whose second and last element must be a sentinel. The sentinel's key has no
    marker, so the input cannot spoof it.

    Returns a generator column, which stops the optimizer from repeating the parse for every use.
    """
    marked = F.regexp_replace(text, _STRING_TAIL_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"ours":true}]}'))
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}` STRING" for name in field_names)
    schema = f"items ARRAY<STRUCT<{fields_ddl}, ours BOOLEAN>>, corrupt STRING"

    def extract_valid_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["corrupt"].isNull() & (F.size(items) == 2) & F.get(items, 1)["ours"]
        )
        return F.when(is_valid, F.get(items, 0))

    return F.explode(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STANDARD_JSON)), extract_valid_object
        )
    )


def get_json_string(fields: Column, name: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    value = fields[_STRING_MARKER + name]
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def get_json_integer(fields: Column, name: str) -> Column:
    """Return the field's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return parse_strict_integer(fields[_STRING_MARKER + name], "long")
