import random
import re
from collections import defaultdict

import pytest

from shelfrank.llm.repeats import remove_repeats, repeat_groups
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    apply_random_edits,
    sort_rows,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)


def make_repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(rng, 120)
    intra_doc_repeat = generate_text(rng, 90)
    at_threshold, too_short, split_text = (rng.randbytes(200).hex() for _ in range(3))
    texts = [
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, passage, 1) for _ in range(20)),
        *[generate_text(rng, 100)] * 30,
        f"{intra_doc_repeat} | {intra_doc_repeat}",
        *(
            part.join(brackets)
            for part in (at_threshold, too_short[1:])
            for brackets in ("<>", "[]")
        ),
        split_text,
        split_text[:200],
        split_text[200:],
        *("z" * 400, "y" * 401, "ab" * 3000, "né " * 99 + "!"),
        f"{generate_text(rng, 40_000)} {passage}",
    ]
    duplicate_row = (777, generate_text(rng, 90))
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        duplicate_row,
        duplicate_row,
        (None, passage),
        (777, passage),
    ]


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 1 << 17), (400, 2000), (7, 1 << 14)]
)
def test_removal_matches_brute_force(spark, length, shard_bytes):
    rows = make_repetitive_rows()
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "owner", "own_owner", "KEPT"
    )
    actual = remove_repeats(docs, length, shard_bytes).collect()
    expected = remove_duplicate_substrings([text for _, text in rows], length)
    assert sort_rows(
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in actual
    ) == sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
    assert preserves_extra_columns(actual, "owner", "own_owner")


def test_groups_contain_maximal_repeats_with_all_occurrences(spark):
    rng = random.Random(2)
    long_repeat = rng.randbytes(1500).hex()
    nested = rng.randbytes(600).hex()
    texts = [
        f"<{long_repeat}>",
        f"[{long_repeat}] ({long_repeat})",
        f"<{nested}>",
        f"[{nested}]",
        f"({nested[:450]})",
    ]
    docs = spark.createDataFrame([*enumerate(texts), *EDGE_CASE_ROWS], SCHEMA)
    groups = defaultdict(list)
    for row in repeat_groups(docs).collect():
        groups[row.group_id].append(row)

    substrings = set()
    for rows in groups.values():
        (substring,) = {texts[row.doc_id][row.start : row.end] for row in rows}
        occurrences = [
            (i, m.start())
            for i, text in enumerate(texts)
            for m in re.finditer(substring, text)
        ]
        assert sorted((row.doc_id, row.start) for row in rows) == occurrences
        assert {row.n_occurrences for row in rows} == {len(occurrences)}
        substrings.add(substring)
    assert {long_repeat, nested[:450]} <= substrings


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
