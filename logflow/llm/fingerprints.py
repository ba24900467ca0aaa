"""Document fingerprinting with a homomorphic multiset hash, using built-in Spark functions.

Each paragraph is hashed to a vector of 64 lanes, and a text's fingerprint is the sum of its
paragraph vectors modulo 2 ** 32 (based on Bellare and Micciancio's lattice hash, 1997). The
fingerprint therefore ignores paragraph order but reflects multiplicity, and it can be updated
incrementally after an insertion or deletion without reading the rest of the text.

A paragraph's lanes are small signed integers, so a document's sums rarely overflow. The sums are
then also a random projection of its paragraph counts, so text similarity can be estimated from two
fingerprints. The hash protects against accidental collisions, not adversarial ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_LANES = 64
_PARAGRAPH_BITS = 16
_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4
_LINE_BREAKS = r"[\r\n]+"


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text as an array of lanes.

    Paragraphs are split on line breaks, and empty ones are ignored. Returns all zeros if the text
    is null or has no paragraphs.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), _LINE_BREAKS), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(lanes: Column, digest: Column) -> Column:
        unused_bits = 64 - _PARAGRAPH_BITS
        return F.transform(
            lanes,
            lambda total, i: total + F.shiftright(F.xxhash64(i, digest), unused_bits),
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), NUM_LANES)
    return F.aggregate(
        digests, zeros, add_digest, lambda lanes: F.transform(lanes, _signed_modulo)
    )


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's fingerprint.

    Identical texts get identical fingerprints. Each row is hashed in full and independently, even
    if it is very long or duplicated. Empty input produces empty output.
    """
    return docs.withColumn(output_col, fingerprint(text_col))


def insert_paragraphs(lanes: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return F.zip_with(lanes, fingerprint(text), lambda a, b: _signed_modulo(a + b))


def delete_paragraphs(lanes: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after deleting the paragraphs of ``text``."""
    return F.zip_with(lanes, fingerprint(text), lambda a, b: _signed_modulo(a - b))


def aggregate_fingerprints(lanes: Column | str) -> Column:
    """Aggregate the fingerprints of a group, such as a source or a release, into one.

    Partial aggregation runs before the shuffle, so groups can be any size. Returns all zeros for
    empty input.
    """
    sums = (F.sum(F.get(lanes, i).cast("decimal(28, 0)")) for i in range(NUM_LANES))
    residues = (
        F.coalesce(F.pmod(total, 1 << _LANE_BITS), F.lit(0)).cast("long")
        for total in sums
    )
    return F.array(*map(_signed_modulo, residues))


def estimate_similarity(a: Column | str, b: Column | str) -> Column:
    """Estimate the paragraph overlap of two fingerprints, from 0 to 1. Equal ones score exactly 1.

    For texts without repeated paragraphs this estimates the Dice coefficient, with a standard
    error of at most 0.125. Returns null if either fingerprint is null.
    """

    def dot_product(x: Column | str, y: Column | str) -> Column:
        terms = F.zip_with(x, y, lambda p, q: p.cast("double") * q)
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    dice = F.try_divide(2 * dot_product(a, b), dot_product(a, a) + dot_product(b, b))
    return (
        F.when(F.equal_null(a, b) & F.isnotnull(a), 1.0)
        .when(dice < 0, 0.0)
        .otherwise(dice)
    )


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as 512 hexadecimal digits."""
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(
            F.hex(lane.bitwiseAND((1 << _LANE_BITS) - 1)), _LANE_DIGITS, "0"
        ),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(f"(.{{{_LANE_DIGITS}}})"))
    return F.transform(
        hex_lanes, lambda lane: _signed_modulo(F.conv(lane, 16, 10).cast("long"))
    )


def _signed_modulo(number: Column) -> Column:
    """Reduce modulo ``2 ** _LANE_BITS`` to the signed residue closest to zero."""
    return F.shiftright(F.shiftleft(number, 64 - _LANE_BITS), 64 - _LANE_BITS)
