"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "id key _key _range size _size rank part _repeat _row a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "th er on an re in ou ea st nd ly ti".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences and lines of random words, with shorter words occurring more often."""
    parts, separator = [], "\n"
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        parts.append(word if separator in (" ", ", ") else word.title())
        parts.append(
            separator := rng.choices((" ", ", ", ". ", ".\n"), (84, 6, 8, 2))[0]
        )
    return "".join(parts[:-1]) + "."


def make_edge_case_rows(n_plain: int = 40, long_words: int = 30_000) -> list[tuple]:
    """Build regular documents plus nulls, blanks, unusual whitespace, long text and duplicates."""
    rng = random.Random(5)
    rows = [
        (n, generate_prose(rng, rng.randint(20, 200)), f"s{n % 4}")
        for n in range(n_plain)
    ]
    return rows + [
        (1000, None, "s0"),
        (1001, "", "s1"),
        (1002, " \t\r\n\x0b\x0c ", None),
        (1003, " Ünï\xa0côde 　 𝒳 \x1c it's  <|endoftext|> \n\n Ω ", None),
        (1004, generate_prose(rng, long_words), "s2"),
        (1005, rows[0][1], "s3"),
        (-(1 << 63), "one", "s3"),
        ((1 << 63) - 1, "ONE", "s3"),
        (None, generate_prose(rng, 30), None),
        rows[1],
    ]


def make_documents_df(spark, rows: list[tuple], clashing: bool = True):
    """Create a documents DataFrame, optionally with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def collect_tuples(df, *columns) -> list[tuple]:
    table = df.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )
