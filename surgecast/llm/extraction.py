"""Main text extraction from web pages using maximum subsequence segmentation.

Each page is tokenized into words and tags. A word scores the probability that words in its zone
belong to the article. A tag is penalized by ``TAG_COST`` times the probability that it does not.
A linear scan finds the highest-scoring span. Probabilities are estimated from labelled pages.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from surgecast.llm.markup import INLINE_TAGS, PROSE_TAGS, Token, tokenize_html
from surgecast.llm.support.arrays import to_strings

TAG_COST = 3.25
_PRIOR_TOKENS = 20
_PRIOR_BY_ZONE = {"article": 0.99, "page": 0.95}
_DEFAULT_PRIOR = 0.01
_KNOWN_TAGS = (
    INLINE_TAGS | PROSE_TAGS | {"", "article", "div", "header", "main", "section"}
)

Weights = Mapping[tuple[str, str], float]
"""Probability that a token is article content, by (zone, tag name). Words use the empty name."""


def learn_weights(
    pages: DataFrame, html_col: str = "html", article_col: str | None = None
) -> Weights:
    """Estimate from labelled pages the probability that each token type is article content.

    Labels come from the reference text in ``article_col``, falling back to the page's ``article``
    or ``main`` element. Unlabelled and null pages are ignored. Rare and unseen token types are
    smoothed towards a prior, so empty input still gives usable weights. There are at most a
    thousand token types, regardless of the input.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        content_counts = Counter()
        for batch in batches:
            for html, article in zip(
                to_strings(batch["html"]), to_strings(batch["article"])
            ):
                for token, is_content in _label_tokens(tokenize_html(html), article):
                    key, count = _token_key(token), 1 if token.name else token.n_words
                    total_counts[key] += count
                    content_counts[key] += count * is_content
        if total_counts:
            rows = [
                (*key, total_counts[key], content_counts[key]) for key in total_counts
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["zone", "name", "seen", "inside"]
            )

    reference_text = col(article_col) if article_col else lit("")
    counts = (
        pages.select(col(html_col).alias("html"), reference_text.alias("article"))
        .mapInArrow(count_tokens, "zone string, name string, seen long, inside long")
        .groupBy("zone", "name")
        .sum("seen", "inside")
    )
    return {
        (zone, name): (n_content + _PRIOR_TOKENS * _prior(zone, name))
        / (n_total + _PRIOR_TOKENS)
        for zone, name, n_total, n_content in counts.collect()
    }


def extract_main_text(
    pages: DataFrame, weights: Weights, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add ``text_col`` with the article's whitespace-normalized blocks, separated by blank lines.

    Null or empty pages and pages without an article yield an empty string. Pages are processed in
    linear time without truncation, and malformed HTML is parsed on a best-effort basis. Ties go to
    the earliest span. Rows are processed independently, so duplicates are preserved and empty input
    gives an empty result. An existing ``text_col`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in to_strings(batch)],
            pa.string(),
        )

    return pages.withColumn(text_col, extract(col(html_col).cast("string")))


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring span, with embedded boilerplate removed."""
    tokens = tokenize_html(html)
    probs = [weights.get(key) or _prior(*key) for key in map(_token_key, tokens)]
    scores = [
        TAG_COST * (prob - 1) if token.name else prob * token.n_words
        for token, prob in zip(tokens, probs)
    ]
    content = [
        tokens[i] for i in max_sum_subarray(scores) if tokens[i].name or probs[i] >= 0.5
    ]
    blocks = (
        " ".join(
            "".join(" " if token.name == "br" else token.text for token in run).split()
        )
        for _, run in groupby(content, lambda token: token.flows)
    )
    return "\n\n".join(block for block in blocks if block)


def max_sum_subarray(scores: list[float]) -> range:
    """Return the index range of the first maximum-sum subarray; empty if no score is positive."""
    best_span = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_total:
            best_span, best_total = range(start, i + 1), total
    return best_span


def _token_key(token: Token) -> tuple[str, str]:
    return token.zone, token.name if token.name in _KNOWN_TAGS else "other"


def _prior(zone: str, name: str) -> float:
    if zone == "page" and name and name not in INLINE_TAGS and name not in PROSE_TAGS:
        return _DEFAULT_PRIOR
    if zone == "page" and name == "a":
        return 0.5
    return _PRIOR_BY_ZONE.get(zone, _DEFAULT_PRIOR)


def _label_tokens(tokens: list[Token], article: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_content)`` pairs. A tag is content if it is between two article runs."""
    if article:
        content_indices = _find_matching_runs(tokens, "".join(article.split()))
    else:
        content_indices = {
            i for i, t in enumerate(tokens) if t.n_words and t.zone == "article"
        }
    if content_indices:
        content_span = range(min(content_indices), max(content_indices))
        for i, token in enumerate(tokens):
            yield token, i in (content_span if token.name else content_indices)


def _find_matching_runs(tokens: list[Token], target: str) -> set[int]:
    """Return the indices of text runs that match the whitespace-free ``target`` in page order."""
    indices, offset = set(), 0
    for i, token in enumerate(tokens):
        run = "".join(token.text.split())
        if run and target.startswith(run, offset):
            indices.add(i)
            offset += len(run)
    return indices
