"""Helpers for building small synthetic test corpora."""

import random

from tests.support import make_df

SYLLABLES = [
    "ba",
    "ko",
    "ri",
    "ten",
    "mu",
    "sha",
    "lo",
    "vi",
    "der",
    "an",
    "pé",
    "zu",
    "ning",
    "ost",
    "el",
    "qui",
]

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Ünïcode 漢字 😀   and\x00nul"),
    (6, "the same row twice over, word for word"),
    (6, "the same row twice over, word for word"),
    (7, "one id with a first text"),
    (7, "and with quite another second text here"),
    (None, "a row that has no id at all"),
    (-8, "x" * 300_000),
    (2**62, "long text " * 120_000),
]

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = [
    "digest",
    "score",
    "size",
    "tile",
    "document",
    "count",
    "length",
    "offset",
    "hash",
    "_salt",
    "a.b",
]


def documents(spark, *rows):
    return make_df(spark, "doc_id bigint, text string", *rows)


def make_numbered_documents(spark, texts):
    return documents(spark, *enumerate(texts))


def make_edge_case_documents(spark):
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with extra columns to test name collisions."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CLASHING_NAMES)
    rows = [
        (*row, *(None if i % 2 else name for name in CLASHING_NAMES))
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    return make_df(spark, f"doc_id bigint, text string, {extra_ddl}", *rows)


def words(rng: random.Random, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count):
    return " ".join(
        word + ("." if rng.random() < 0.1 else "") for word in words(rng, word_count)
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
