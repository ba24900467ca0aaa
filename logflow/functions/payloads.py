"""Expressions over a record's raw bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8. Each invalid sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def key_text() -> Column:
    """Decode the record's key as UTF-8."""
    return decode_utf8("msg_key").alias("key_text")


def message_text() -> Column:
    """Decode the record's value as UTF-8."""
    return decode_utf8("msg_value").alias("message")


def format_record_line() -> Column:
    """Format the record as ``(topic,message)`` without escaping. A null value becomes ``null``."""
    text = F.coalesce(decode_utf8("msg_value"), F.lit("null"))
    return F.concat(F.lit("("), "topic", F.lit(","), text, F.lit(")")).alias("line")


def payload_bytes() -> Column:
    """Return the length of the value in bytes, or 0 if it is null."""
    return or_zero(F.octet_length("msg_value")).cast("long").alias("payload_bytes")


def payload_checksum() -> Column:
    """Return the value's unsigned CRC-32, or 0 if null. Its sum is independent of row order."""
    return or_zero(F.crc32("msg_value")).alias("checksum")


def sql_string_literal(text: str) -> str:
    """Return ``text`` as a hex-encoded SQL literal, unaffected by quoting and escape settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
