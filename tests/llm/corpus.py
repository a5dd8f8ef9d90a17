"""Synthetic corpora and shared helpers for the tests."""

import random

SCHEMA = "doc_id long, text string"

# Null and duplicate ids, duplicate rows, and null, empty, whitespace-only or non-ASCII texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, "a row without an id"),
    (None, None),
    (9004, "one id with two texts"),
    (9004, "and here is the other text"),
    (9005, "this whole row comes twice over"),
    (9005, "this whole row comes twice over"),
    (9006, "Ünï çödé ÉÉ 漢字 😀\x00 İ ſ x"),
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sa té vo zu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def with_extra_columns(df, *names: str):
    """Add string columns whose value is the column name, including one that needs quoting."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in (*names, "a.b c")))


def preserves_extra_columns(rows, *names: str) -> bool:
    return all(row[name] == name for row in rows for name in (*names, "a.b c"))
