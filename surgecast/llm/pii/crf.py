"""Skip-chain conditional random field (CRF) inference and training by loopy belief propagation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from surgecast.llm.pii.graph import EDGE_KINDS, N_FEATURES, Graph, build_graph
from surgecast.llm.pii.patterns import Span

SWEEPS = 5


class Tagger(NamedTuple):
    """CRF log potentials: emissions per label and feature, couplings per edge kind and label pair.

    Label 0 means non-PII, and label ``n`` is ``kinds[n - 1]``.
    """

    kinds: tuple[str, ...]
    emissions: np.ndarray
    couplings: np.ndarray


def tag_texts(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Return each text's PII spans, merging adjacent tokens with the same predicted label."""
    graph = build_graph(texts)
    labels = propagate_beliefs(tagger, graph)[0].argmax(axis=0)
    left, right = graph.edges[0]
    continues_span = np.zeros(len(labels), bool)
    continues_span[right] = labels[left] == labels[right]

    spans: list[list[Span]] = [[] for _ in texts]
    for node in np.flatnonzero(labels):
        doc_spans = spans[graph.doc[node]]
        start = (
            doc_spans.pop().start if continues_span[node] else int(graph.start[node])
        )
        text = texts[graph.doc[node]]
        end = int(graph.end[node])
        # Include the "(" when a span continues past a parenthesised prefix, such as an area code.
        if (
            continues_span[node]
            and text[start - 1 : start] == "("
            and text[graph.end[node - 1]] == ")"
        ):
            start -= 1
        doc_spans.append(Span(tagger.kinds[labels[node] - 1], start, end))
    return spans


def propagate_beliefs(
    tagger: Tagger, graph: Graph, sweeps: int = SWEEPS
) -> tuple[np.ndarray, list]:
    """Run synchronous sum-product message passing for a fixed number of sweeps.

    Returns each node's label probabilities and, per edge kind, the cavity distributions of both
    endpoints (their beliefs excluding that edge). Incoming messages of the same kind and direction
    are averaged, so that many repeats of a name without a cue cannot outweigh the one mention that
    introduces it.
    """
    unary = sum(tagger.emissions.take(feature, axis=1) for feature in graph.features)
    n_nodes = unary.shape[1]
    endpoints = [nodes for edges in graph.edges for nodes in edges]
    inv_degrees = [
        (1 / np.bincount(nodes)[nodes]).astype(unary.dtype) for nodes in endpoints
    ]
    pairwise = [
        matrix
        for forward in np.exp(tagger.couplings)
        for matrix in (forward, forward.T)
    ]

    beliefs, messages = unary, [0] * len(endpoints)
    for _ in range(sweeps):
        cavities = [
            _softmax(beliefs.take(nodes, axis=1) - m)
            for nodes, m in zip(endpoints, messages)
        ]
        messages = [
            inv_degrees[i] * np.log(pairwise[i] @ cavities[i ^ 1])
            for i in range(len(endpoints))
        ]
        beliefs = unary.copy()
        for nodes, incoming in zip(endpoints, messages):
            for belief, message in zip(beliefs, incoming):
                belief += np.bincount(nodes, message, n_nodes)
    return _softmax(beliefs), list(zip(cavities[::2], cavities[1::2]))


def train(
    texts: list[str],
    spans: Sequence[Sequence[Span]],
    steps: int = 60,
    l2_penalty: float = 0.1,
) -> Tagger:
    """Fit a tagger by maximising the likelihood of the annotated spans.

    Uses Adam with a linearly decaying learning rate, and beliefs as approximate marginals.
    """
    graph = build_graph(texts)
    kinds = tuple(sorted({span.kind for doc_spans in spans for span in doc_spans}))
    targets = np.eye(len(kinds) + 1, dtype=np.float32)[
        :, _node_labels(graph, spans, kinds)
    ]
    emissions = np.zeros((len(targets), N_FEATURES), np.float32)
    couplings = np.zeros((len(EDGE_KINDS), len(targets), len(targets)), np.float32)
    tagger = Tagger(kinds, emissions, couplings)
    first_moments = [0.0, 0.0]
    second_moments = [0.0, 0.0]
    # Edges only reward matching labels, and only "next mention" edges may reward a non-PII match.
    is_pii = np.arange(len(targets)) > 0
    coupling_masks = [np.diag(is_pii | (kind == "next mention")) for kind in EDGE_KINDS]

    for learning_rate in np.linspace(0.5, 0, steps, endpoint=False):
        beliefs, cavities = propagate_beliefs(tagger, graph)
        residuals = np.tile(targets - beliefs, len(graph.features))
        emission_grad = [
            np.bincount(graph.features.ravel(), row, N_FEATURES) for row in residuals
        ]
        coupling_grad = [
            targets[:, left] @ targets[:, right].T
            - _expected_pair_counts(np.exp(coupling), *cavity_pair)
            for (left, right), coupling, cavity_pair in zip(
                graph.edges, couplings, cavities
            )
        ]
        coupling_grad = np.multiply(coupling_grad, coupling_masks)
        for i, (weights, data_grad) in enumerate(
            [(emissions, emission_grad), (couplings, coupling_grad)]
        ):
            gradient = np.array(data_grad) - l2_penalty * weights
            first_moments[i] = 0.7 * first_moments[i] + 0.3 * gradient
            second_moments[i] = 0.7 * second_moments[i] + 0.3 * gradient**2
            weights += learning_rate * first_moments[i] / np.sqrt(second_moments[i] + 1)
    return tagger


def _node_labels(
    graph: Graph, spans: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    labels = np.zeros(len(graph.doc), np.intp)
    doc_bounds = np.searchsorted(graph.doc, np.arange(len(spans) + 1))
    for doc_spans, first, last in zip(spans, doc_bounds, doc_bounds[1:]):
        for kind, start, end in doc_spans:
            in_span = (graph.start[first:last] >= start) & (
                graph.end[first:last] <= end
            )
            labels[first:last][in_span] = kinds.index(kind) + 1
    return labels


def _expected_pair_counts(
    potentials: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    normalizers = (left * (potentials @ right)).sum(axis=0)
    return potentials * ((left / normalizers) @ right.T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return exp_scores / exp_scores.sum(axis=0)
