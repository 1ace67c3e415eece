"""Synthetic training data for the default tagger, for users without annotated data.

All people, numbers and secrets are fictitious, generated from random letters and digits. An entity
is introduced by a cue and may recur without one, mixed with hard negatives: places, dates, amounts
and checksums that resemble PII.
"""

import random
import string
from itertools import filterfalse

from surgecast.llm.pii.graph import CUES
from surgecast.llm.pii.patterns import Span, is_card_number

_COMMON_WORDS = "the of and to in is that for it as with was on be by der die und le la de que el".split()
_NUMBER_FORMATS = ("###-###-####", "(###) ###-####", "###.###.####", "###-##-####")
_CUED_NUMBER_FORMATS = (
    "#########",
    "##########",
    "#### ######",
    "## ## ## ## ##",
    "X########",
)
_NON_PII_FORMATS = (
    *("#" * length for length in (1, 2, 3, 4, 5)),
    *("#.#", "##.##", "#,###", "###,###", "####-##-##", "##:##", "##/##/####"),
    *("####-####", "###-###", "#.#.#"),
    *("#" * length for length in (9, 10, 13, 16)),
    *("v#", "B##", "#### #### #### ####", "####-####-####-####", "###.###.###.###"),
    *("(####)", "##th"),
)
_NON_PII_PHRASES = (
    *("Dear Customer,", "the key to success", "a token of thanks", "the secret garden"),
    *("Contact Us", "the name of the game", "take into account that", "call it a day"),
    *("Key Points", "Sir, please", "the password is wrong", "the key is that"),
    *("Account Settings", "we miss them", "Name and date"),
)

Segment = tuple[str, str | None]


def generate_synthetic_examples(
    count: int = 900, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate ``count`` texts and the PII spans in each."""
    rng = random.Random(seed)
    texts, spans = [], []
    for _ in range(count):
        text, doc_spans = "", []
        for segment_text, kind in _generate_document(rng):
            if kind:
                doc_spans.append(Span(kind, len(text), len(text) + len(segment_text)))
            text += segment_text
        texts.append(text)
        spans.append(doc_spans)
    return texts, spans


def _generate_document(rng: random.Random) -> list[Segment]:
    generators = rng.choices(
        (
            _generate_name_mentions,
            _generate_secret_mentions,
            _generate_number_mentions,
            _generate_hard_negatives,
        ),
        (3, 2, 2, 8),
        k=rng.randint(1, 5),
    )
    phrases = [phrase for generate in generators for phrase in generate(rng)]
    # Use a given name as filler: many are ordinary words in some language, so one alone is not PII.
    vocabulary = [
        _random_cue(rng, "given"),
        *rng.sample(_COMMON_WORDS, 4),
        *(_random_word(rng) for _ in range(10)),
    ]
    phrases += [[(rng.choice(vocabulary), None)] for _ in range(30 + 3 * len(phrases))]
    rng.shuffle(phrases)

    segments, sep = [], "\n"
    for (text, kind), *rest in phrases:
        capitalize = sep not in (" ", ", ") and kind != "secret"
        sep = rng.choices(
            (" ", ", ", ". ", ".\n", "!! ", " | ", "## "), (72, 6, 14, 4, 1, 1, 1)
        )[0]
        segments += [
            (text[0].upper() + text[1:] if capitalize else text, kind),
            *rest,
            (sep, None),
        ]
    return segments


def _generate_name_mentions(rng: random.Random) -> list[list[Segment]]:
    known_given = _random_cue(rng, "given").title()
    random_given = _random_word(rng).title()
    family = _random_word(rng).title()
    given = rng.choice((known_given, random_given))
    title = _random_cue(rng, "title").title() + rng.choice((". ", " "))
    naming_cue = _random_cue(rng, "naming") + rng.choice(
        (" ", ": ", " is ", ", ", ",\n")
    )
    prefix, name = rng.choice(
        [
            (title, family),
            (title, f"{given} {family}"),
            (naming_cue, f"{given} {family}"),
        ]
        + [(naming_cue, given), *[("", f"{known_given} {family}")] * 2]
    )
    variants = (
        name,
        name.split()[0],
        *[name.split()[-1]] * 4,
        name.split()[-1].upper(),
    )
    repeats = [
        [(rng.choice(variants), "name")] for _ in range(rng.choice((0, 1, 1, 2, 4, 9)))
    ]
    return [[(prefix, None), (name, "name")] if prefix else [(name, "name")], *repeats]


def _generate_secret_mentions(rng: random.Random) -> list[list[Segment]]:
    value = rng.choice(
        (
            _random_checksum(rng),
            _random_checksum(rng),
            _random_word(rng) + _random_digits(rng, "##"),
        )
    )
    prefix, suffix = rng.choice(
        [
            (' = "', '"'),
            ('": "', '"'),
            ("='", "'"),
            (": ", ""),
            ("=", ""),
            (" is ", ""),
            (" ", ""),
        ]
    )
    cued_mention = [
        (_random_cue(rng, "secret") + prefix, None),
        (value, "secret"),
        (suffix, None),
    ]
    return [cued_mention] + [[(value, "secret")]] * rng.choice((0, 0, 1, 2))


def _generate_number_mentions(rng: random.Random) -> list[list[Segment]]:
    if rng.random() < 0.2:
        payload = _random_digits(rng, "#" * rng.randint(13, 18))
        return [
            [
                (
                    next(
                        payload + d
                        for d in string.digits
                        if is_card_number(payload + d)
                    ),
                    "number",
                )
            ]
        ]
    if rng.random() < 0.5:
        return [[(_random_digits(rng, rng.choice(_NUMBER_FORMATS)), "number")]]
    value = _random_digits(rng, rng.choice(_NUMBER_FORMATS + _CUED_NUMBER_FORMATS))
    prefix = _random_cue(rng, "number") + rng.choice(
        (" ", ": ", " number ", " no. ", " me at ")
    )
    return [[(prefix, None), (value, "number")]] + [[(value, "number")]] * rng.choice(
        (0, 1, 2)
    )


def _generate_hard_negatives(rng: random.Random) -> list[list[Segment]]:
    words = [_random_word(rng) for _ in range(rng.randint(1, 4))]
    numbers = [
        _random_digits(rng, template) for template in rng.sample(_NON_PII_FORMATS, 4)
    ]
    text = rng.choice(
        [
            " ".join(words).title(),
            words[0].title(),
            " ".join(words).upper(),
            _random_checksum(rng),
        ]
        + [
            "!! ".join(words).upper(),
            rng.choice((" ", ". ", ", ")).join([words[0].title()] * 6),
        ]
        + [rng.choice(_NON_PII_PHRASES), *filterfalse(is_card_number, numbers)]
    )
    return [[(text, None)]] * rng.choice((1, 1, 1, 2, 3, 8))


def _random_cue(rng: random.Random, kind: str) -> str:
    return rng.choice(CUES[kind].split())


def _random_word(rng: random.Random) -> str:
    length = rng.choice((1, 2, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 9, 11, 15))
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def _random_checksum(rng: random.Random) -> str:
    alphabet = (
        rng.choice(("abcdef", string.ascii_letters, string.ascii_uppercase))
        + string.digits
    )
    return "".join(rng.choices(alphabet, k=rng.choice((12, 20, 32, 40, 64))))


def _random_digits(rng: random.Random, template: str) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
