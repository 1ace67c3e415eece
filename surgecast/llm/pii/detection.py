"""Detect and mask PII in a DataFrame of texts.

Patterns match PII with a fixed format. A skip-chain CRF adds names, secrets and other numbers: it
uses each token's context and links repeated mentions, so that a name introduced once by ``Dr.`` is
also detected where it later appears without a cue. No shuffle is required.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from surgecast.llm.pii.crf import Tagger, tag_texts, train
from surgecast.llm.pii.examples import generate_synthetic_examples
from surgecast.llm.pii.patterns import Span, find_pattern_spans
from surgecast.llm.support.arrays import slices_by_bytes, to_strings

MAX_EXAMPLES = 5_000
_CHUNK_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@cache
def default_tagger() -> Tagger:
    """Return a tagger for ``name``, ``secret`` and ``number``, trained on synthetic examples."""
    return train(*generate_synthetic_examples())


def fit_tagger(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    text_col: str = "text",
    spans_col: str = "spans",
) -> Tagger:
    """Train on at most ``max_examples`` rows, sampled by hash, with ``(kind, start, end)`` spans.

    Rows with a null text or null spans are ignored. A tagger trained without spans detects nothing.
    """
    rows = annotated.select(text_col, spans_col).dropna()
    sample = rows.orderBy(xxhash64(text_col, spans_col)).limit(max_examples).collect()
    spans = [
        [Span(s["kind"], s["start"], s["end"]) for s in doc_spans]
        for _, doc_spans in sample
    ]
    return train([text for text, _ in sample], spans)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Add ``spans_col``: the ``(kind, start, end)`` of each PII span, with offsets in code points.

    Spans are sorted by start, with ties ordered email, ip, card, phone. All pattern spans are kept,
    even if they overlap; tagger spans are added unless contained in a pattern span.

    A null or empty text has no spans, and a very long text is tagged whole, as one graph. Rows are
    processed independently, so duplicates are preserved and empty input gives an empty result. An
    existing ``spans_col`` column is overwritten.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(batch: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_spans(batch, tagger)], _SPANS_TYPE
        )

    return docs.withColumn(spans_col, find_spans(col(text_col).cast("string")))


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, text_col: str = "text"
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans merge into one mask, labelled with the first span's kind. Null texts stay
    null; texts without PII and all other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_or_null(batch: pa.Array) -> pa.Array:
        results = _detect_spans(batch, tagger)
        return pa.array(
            [_mask_spans(*result) if result[1] else None for result in results],
            pa.string(),
        )

    text = col(text_col).cast("string")
    return docs.withColumn(text_col, coalesce(mask_or_null(text), text))


def _detect_spans(batch: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[Span]]]:
    for rows in slices_by_bytes(batch, _CHUNK_BYTES):
        texts = to_strings(batch[rows])
        for text, tagger_spans in zip(texts, tag_texts(tagger, texts)):
            yield text, _merge_spans(find_pattern_spans(text), tagger_spans)


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    merged = []
    pattern_span_set = set(pattern_spans)
    covered_until = 0
    for span in sorted(
        dict.fromkeys(pattern_spans + tagger_spans), key=lambda span: span.start
    ):
        if span in pattern_span_set or span.end > covered_until:
            merged.append(span)
            covered_until = max(covered_until, span.end)
    return merged


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, pos = [], 0
    for kind, start, end in spans:
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join(parts) + text[pos:]
