"""Tokenization, feature extraction and edge construction for the skip-chain CRF.

Tokens are runs of letters and digits. A plain lowercase word that does not follow a cue word is
always labelled non-PII, so it gets no node and only contributes to its neighbours' features.
"""

import unicodedata
from functools import reduce
from typing import NamedTuple

import numpy as np

from surgecast.llm.pii.patterns import is_card_number
from surgecast.llm.support.arrays import concat_ranges, counts_to_offsets, splitmix64

N_FEATURES = 1 << 15
EDGE_KINDS = ("next token", "next mention", "introduced mention")

# Cue words that signal PII in English, German, French and Spanish, plus common given names.
CUES = {
    "title": "mr mrs ms miss dr prof sir madam herr frau monsieur madame mme señor señora sra",
    "naming": "name named dear regards sincerely signed contact heisse heiße appelle llamo nombre",
    "secret": "password passwd passphrase token secret key apikey bearer passwort contraseña",
    "number": "phone tel telephone mobile fax call ssn passport account iban telefon teléfono",
    "given": (
        "alice ana andrew anna barbara bob carlos carmen charles chen daniel david elena elizabeth "
        "emily emma fatima françois hans ivan james jane jean jennifer jessica john jorge josé "
        "joseph juan julia jürgen karen laura linda lisa luis maria marie mary matthew michael "
        "mohammed olga patricia paul pedro peter pierre priya richard robert sarah sophie susan "
        "thomas ursula wei william wolfgang"
    ),
}
_GIVEN_NAME_CUE = 1 + list(CUES).index("given")
_LUHN_VALID_CUE = 1 + len(CUES)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NEWLINE = 8
_OTHER = 16
_STOP = 32
_COMMA = 64
_TOKEN_CHAR_MASK = _LOWER | _UPPER | _DIGIT
_PUNCTUATION_FLAGS = {
    "\n": _NEWLINE,
    ".!?": _STOP,
    ",;": _COMMA,
    ":=": 128,
    "\"'": 256,
    "-_": 512,
    "()": 1024,
}
_LENGTH_CLASS = np.digitize(np.arange(25), (2, 3, 4, 5, 7, 10, 14, 24))


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and case/accent folding tables for the Basic Multilingual Plane."""
    flag_by_char = {
        mark: flag for group, flag in _PUNCTUATION_FLAGS.items() for mark in group
    }
    classes = np.zeros(1 << 16, np.uint16)
    folded = np.zeros(1 << 16, np.uint16)
    for code, char in enumerate(map(chr, range(1 << 16))):
        if char.isalnum():
            classes[code] = (
                _UPPER if char.isupper() else _DIGIT if char.isdigit() else _LOWER
            )
            folded[code] = ord(unicodedata.normalize("NFD", char.lower())[0]) & 0xFFFF
        else:
            classes[code] = flag_by_char.get(char, 0 if char.isspace() else _OTHER)
    return classes, folded


_CLASSES, _FOLDED = _build_character_tables()
_POSITION_MULTIPLIERS = splitmix64(np.arange(1, 65, dtype=np.uint64))


class Graph(NamedTuple):
    """CRF graph: document index, span and features per node, and endpoint arrays per edge kind."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


class _Tokens(NamedTuple):
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    shape: np.ndarray
    gap_before: np.ndarray
    spelling: np.ndarray


def _tokenize(texts: list[str]) -> _Tokens:
    joined = "\n" + "\n".join(texts) + "\n"
    codes = np.minimum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), 0xFFFF)
    classes = _CLASSES[codes]
    in_token = classes & _TOKEN_CHAR_MASK > 0
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    run_flags = np.bitwise_or.reduceat(classes, np.concatenate([[0], boundaries]))

    doc_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
    doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, doc_starts)))
    gap_flags = np.where(np.diff(doc, prepend=-1), _NEWLINE, run_flags[:-1:2])
    char_hashes = (
        _FOLDED[codes[in_token]] * _POSITION_MULTIPLIERS[concat_ranges(0, lengths) & 63]
    )
    token_hashes = np.add.reduceat(char_hashes, counts_to_offsets(lengths)[:-1])
    shapes = run_flags[1::2] + 8 * (classes[starts] == _UPPER)
    return _Tokens(
        doc, starts - doc_starts[doc], lengths, shapes, gap_flags, token_hashes
    )


_CUE_TOKENS = _tokenize(list(CUES.values()))


def build_graph(texts: list[str]) -> Graph:
    """Build the CRF graph for a batch of texts. Features and edges never cross documents."""
    tokens = _tokenize(texts)
    cues = _find_cues(tokens, texts)
    is_node = tokens.shape != _LOWER
    for distance in (0, 1, 2):
        cue_idx = np.flatnonzero(cues[: len(cues) - distance])
        is_node[
            cue_idx[tokens.doc[cue_idx + distance] == tokens.doc[cue_idx]] + distance
        ] = True
    nodes = np.flatnonzero(is_node)
    doc = tokens.doc[nodes]

    def get_shifted(values: np.ndarray, shift: int) -> np.ndarray:
        idx = np.clip(nodes + shift, 0, len(values) - 1)
        return np.where(
            (idx == nodes + shift) & (tokens.doc[idx] == doc), values[idx], 0
        )

    prev_shape, shape, next_shape = (
        get_shifted(tokens.shape, shift) for shift in (-1, 0, 1)
    )
    lengths = [
        _LENGTH_CLASS[np.minimum(get_shifted(tokens.length, shift), 24)]
        for shift in (-1, 0, 1)
    ]
    lag_cues = [get_shifted(cues, -distance) for distance in range(4)]
    gap_before = tokens.gap_before[nodes]
    gap_after = get_shifted(tokens.gap_before, 1)
    hashes = tokens.spelling[nodes]
    is_repeated = (hashes == get_shifted(tokens.spelling, -1)) | (
        hashes == get_shifted(tokens.spelling, 1)
    )
    starts_name = (
        (lag_cues[0] == _GIVEN_NAME_CUE)
        & (gap_after == 0)
        & (next_shape == shape)
        & ~is_repeated
    )
    left_context = 2 * prev_shape + (gap_before == 0)
    is_numeric_pair = [
        (other == _DIGIT) & (shape == _DIGIT) for other in (prev_shape, next_shape)
    ]
    # A template whose first part is 0 does not apply to the token, and its other parts are ignored.
    templates = [
        [shape, lengths[1]],
        [shape, gap_before],
        [is_repeated],
        [prev_shape & _UPPER, left_context],
        [lag_cues[0]],
        [lag_cues[0], next_shape, gap_after == 0],
        [lag_cues[1], lengths[1]],
        [starts_name],
        [lag_cues[1]],
        [lag_cues[1], gap_before],
        [lag_cues[2], left_context],
        [lag_cues[3], left_context],
        [is_numeric_pair[0], lengths[0], lengths[1], gap_before],
        [is_numeric_pair[1], lengths[2], lengths[1], gap_after],
        [is_numeric_pair[0] & is_numeric_pair[1], *lengths],
    ]
    features = [np.zeros(len(nodes), np.intp)]
    features += [_hash_feature(i, shape, *parts) for i, parts in enumerate(templates)]

    start = tokens.start[nodes]
    end = tokens.start[nodes] + tokens.length[nodes]
    ends_sentence = (gap_before[1:] & _STOP > 0) & (start[1:] - end[:-1] > 1)
    breaks_chain = ends_sentence | (gap_before[1:] & (_NEWLINE | _COMMA) > 0)
    adjacent = np.flatnonzero((np.diff(nodes) == 1) & ~breaks_chain)
    is_keyword_cue = [(kind > 0) & (kind < _GIVEN_NAME_CUE) for kind in lag_cues]
    continues_entity = (
        is_keyword_cue[2] | is_keyword_cue[3] | (lag_cues[1] == _GIVEN_NAME_CUE)
    ) & (gap_before == 0)
    is_cued = (starts_name | is_keyword_cue[1] | continues_entity) & ~is_repeated
    edges = [(adjacent, adjacent + 1), *_build_skip_edges(doc, hashes, is_cued)]
    return Graph(doc, start, end, np.array(features), edges)


def _find_cues(tokens: _Tokens, texts: list[str]) -> np.ndarray:
    order = np.argsort(_CUE_TOKENS.spelling)
    cue_hashes = _CUE_TOKENS.spelling[order]
    cue_kinds = _CUE_TOKENS.doc[order] + 1
    lookup_idx = np.searchsorted(cue_hashes[:-1], tokens.spelling)
    cues = np.where(cue_hashes[lookup_idx] == tokens.spelling, cue_kinds[lookup_idx], 0)
    cues[(cues == _GIVEN_NAME_CUE) & (tokens.shape == _LOWER)] = 0
    for i in np.flatnonzero((tokens.shape == _DIGIT) & (tokens.length >= 14)):
        start = tokens.start[i]
        end = tokens.start[i] + tokens.length[i]
        if is_card_number(texts[tokens.doc[i]][start:end]):
            cues[i] = _LUHN_VALID_CUE
    return cues


def _hash_feature(
    template_id: int, shape: np.ndarray, first: np.ndarray, *rest: np.ndarray
) -> np.ndarray:
    parts = (shape, first, *(part * (first > 0) for part in rest))
    key = reduce(
        lambda acc, part: acc * 2053 + part.astype(np.uint64), parts, template_id + 1
    )
    return (splitmix64(key) % N_FEATURES).astype(np.intp)


def _build_skip_edges(doc: np.ndarray, token_hashes: np.ndarray, is_cued: np.ndarray):
    """Link each mention of a word to its first cued mention, or to the next one if none is cued.

    Matching ignores case and accents. The edge count is linear in the number of mentions.
    """
    order = np.lexsort((token_hashes, doc))
    is_first_mention = np.ones(len(order), bool)
    is_first_mention[1:] = (np.diff(doc[order]) != 0) | (
        np.diff(token_hashes[order]) != 0
    )
    word_ids = np.cumsum(is_first_mention) - 1

    first_cued = np.full(len(order), len(order))
    np.minimum.at(first_cued, word_ids[is_cued[order]], order[is_cued[order]])
    anchors = first_cued[word_ids]
    links_to_anchor = (anchors < len(order)) & (anchors != order)
    repeats = np.flatnonzero(~is_first_mention & (anchors == len(order)))
    return (order[repeats - 1], order[repeats]), (
        anchors[links_to_anchor],
        order[links_to_anchor],
    )
