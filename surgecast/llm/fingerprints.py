"""Document fingerprints based on a homomorphic multiset hash, using only Spark SQL functions.

Each paragraph hashes to a wide vector of signed 16-bit integers (lanes), and a text's fingerprint
is their element-wise sum modulo 2**32. It is therefore independent of paragraph order, sensitive to
repeat counts, and can be updated incrementally by subtracting and adding only edited paragraphs.
Vectors of different paragraphs are nearly orthogonal, so fingerprints can also estimate the overlap
between texts. The hash resists accidental collisions but is not cryptographically secure.

Every function builds a row-level column expression and needs no shuffle. Empty tables, duplicate
rows and other column names need no special handling, and texts are never truncated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    concat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from surgecast.llm.support.columns import text_or_empty, bind_once

LANES = 64
_MODULUS = 1 << 32


def fingerprint(text: str | Column, lanes: int = LANES) -> Column:
    """Compute the multiset hash of a text's paragraphs (its non-empty lines).

    Null or empty text has no paragraphs and hashes to all zeros.
    """
    paragraphs = array_remove(split(text_or_empty(text), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def sum_lane(hashes: Column, lane: Column) -> Column:
        return aggregate(
            hashes,
            lit(0).cast("long"),
            lambda acc, digest: acc + shiftright(xxhash64(lane, digest), 48),
            _reduce_modulo,
        )

    lane_indices = sequence(lit(0), lit(lanes - 1))
    return bind_once(
        digests, lambda hashes: transform(lane_indices, lambda i: sum_lane(hashes, i))
    )


def combine_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of both texts' paragraphs combined, or null if either is null."""
    return zip_with(left, right, lambda a, b: _reduce_modulo(a + b))


def subtract_fingerprint(base: Column, removed: Column) -> Column:
    """Subtract the ``removed`` paragraphs' fingerprint from ``base``; null if either is null."""
    return zip_with(base, removed, lambda a, b: _reduce_modulo(a - b))


def replace_suffix(
    base: Column,
    text: Column,
    prefix_length: Column,
    suffix: Column,
    lanes: int = LANES,
) -> Column:
    """Incrementally update ``base``, the fingerprint of ``text``, for a replaced suffix.

    The new text is the first ``prefix_length`` characters followed by ``suffix``. Paragraphs before
    the one containing the truncation point are not rehashed.
    """
    text = text_or_empty(text)
    partial_paragraph = substring_index(F.left(text, prefix_length), "\n", -1)
    removed = fingerprint(
        concat(partial_paragraph, substr(text, prefix_length + 1)), lanes
    )
    added = fingerprint(concat(partial_paragraph, text_or_empty(suffix)), lanes)
    return combine_fingerprints(subtract_fingerprint(base, removed), added)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph-level Jaccard similarity (0 to 1) from two fingerprints.

    Uses the Tanimoto coefficient of the vectors. The result is exactly 1 for equal fingerprints,
    including those of two empty texts, and otherwise has a standard error of about
    ``0.5 / sqrt(lanes)``.
    """

    def compute_tanimoto(pairs: Column) -> Column:
        dot = aggregate(pairs, lit(0.0), lambda acc, p: acc + p.a * p.b)
        sq_dist = aggregate(
            pairs, lit(0.0), lambda acc, p: acc + (p.a - p.b) * (p.a - p.b)
        )
        return when(sq_dist == 0, 1.0).otherwise(
            greatest(dot / (dot + sq_dist), lit(0.0))
        )

    def to_signed_pair(a: Column, b: Column) -> Column:
        return struct(_to_signed(a).alias("a"), _to_signed(b).alias("b"))

    both_present = left.isNotNull() & right.isNotNull()
    return when(
        both_present, bind_once(zip_with(left, right, to_signed_pair), compute_tanimoto)
    )


def to_hex(vector: Column) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per lane."""
    return lower(array_join(transform(vector, lambda n: lpad(F.hex(n), 8, "0")), ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    lanes = regexp_extract_all(hex_string, lit(".{8}"), 0)
    return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))


def _reduce_modulo(lane: Column) -> Column:
    return pmod(lane, lit(_MODULUS))


def _to_signed(lane: Column) -> Column:
    return (_reduce_modulo(lane + _MODULUS // 2) - _MODULUS // 2).cast("double")
