"""Text tokenization using built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of digits, a-z and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_terms(text: Column | str) -> Column:
    """Tokenize text, dropping ASCII punctuation and lowercasing A-Z. Null gives an empty array."""
    valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(ascii_lower(valid_text), F.lit(TERM_PATTERN), 0)
