"""Synthetic test documents, including edge cases."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "salt",
    "doc",
    "hash",
    "key",
    "count",
    "score",
    "fingerprint",
    "piece",
    "length",
    "ids",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "th an er on ing ly é"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "one TWO"),
    (6, "The same line,\ntwice over."),
    (6, "The same line,\ntwice over."),
    (7, "The  same line, twice over. "),
    (None, "a row that has no id"),
    (None, "One"),
    (8, "two texts under one id"),
    (
        8,
        "ÉCOLE İstanbul 東京 😀\u00a0no\u2003break \x00 \x1c <|endoftext|> it's 12,345  \n\n  end",
    ),
    (-(2**62), "1234 ... !!!"),
    (2**62, generate_text(1, 20_000)),
    (9, "z" * 3000),
]


def documents(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from tuples, padding missing fields with nulls and adding the conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(padded, DOCUMENTS_SCHEMA).coalesce(num_partitions)
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def in_order(rows) -> list[tuple]:
    """Sorted as ``tests.compare.tuples`` sorts."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
