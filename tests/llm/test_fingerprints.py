"""Tests for the algebraic properties of the multiset hash."""

import pytest
from pyspark.sql.functions import coalesce, col, concat, concat_ws, left, length, lit

from surgecast.llm.fingerprints import (
    LANES,
    combine_fingerprints,
    fingerprint,
    from_hex,
    estimate_similarity,
    subtract_fingerprint,
    replace_suffix,
    to_hex,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, collect_tuples


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_fingerprint_depends_on_content_and_multiplicity_but_not_order(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\nb", "a\nB", "ab", None, "", "\n"]
    docs = make_documents_df(spark, [(n, text, None) for n, text in enumerate(texts)])
    digests = [
        digest
        for (digest,) in collect_tuples(
            docs.select(to_hex(fingerprint("text")).alias("hex"))
        )
    ]
    assert digests[0] == digests[1] and len(set(digests[1:6])) == 5
    assert digests[5:] == ["0" * 8 * LANES] * 3
    assert docs.limit(0).select(fingerprint("text")).collect() == []


def test_incremental_updates_match_full_rehash(spark):
    text = coalesce("text", lit(""))
    suffix = lit("end\nof\nit")
    original = col("own")
    prefix_length = (length(text) * 0.6).cast("int")
    appended = fingerprint(concat_ws("\n", text, suffix))
    edited = fingerprint(concat(left(text, prefix_length), suffix))
    invariants = {
        "insert": combine_fingerprints(original, fingerprint(suffix)) == appended,
        "delete": subtract_fingerprint(appended, fingerprint(suffix)) == original,
        "edit": replace_suffix(original, col("text"), prefix_length, suffix) == edited,
        "round_trip": from_hex(to_hex(original)) == original,
        "like_itself": estimate_similarity(original, original) == 1,
    }
    docs = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "own", fingerprint("text")
    )
    result = docs.select(
        *[invariant.alias(name) for name, invariant in invariants.items()]
    )
    assert set(collect_tuples(result)) == {(True,) * len(invariants)}
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_similarity_approximates_paragraph_jaccard_index(spark):
    offsets = (0, 10, 50, 100)
    docs = make_documents_df(
        spark, [(n, make_paragraphs(range(n, n + 100)), None) for n in offsets]
    )
    similarity = estimate_similarity(
        fingerprint("text", 1024), fingerprint(lit(make_paragraphs(range(100))), 1024)
    )
    estimates = [
        value for (value,) in collect_tuples(docs.select(similarity.alias("likeness")))
    ]
    assert estimates == pytest.approx(
        [(100 - n) / (100 + n) for n in offsets], abs=0.06
    )
