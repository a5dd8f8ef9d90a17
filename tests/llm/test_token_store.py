import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfrank.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    sort_rows,
    generate_text,
    with_extra_columns,
)


def test_reads_token_ids_in_order_and_by_range(spark, tmp_path, tokenizer_file):
    rng = random.Random(9)
    rows = [
        (rng.randrange(-50, 500), generate_text(rng, rng.randint(1, 300)))
        for _ in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (40, generate_text(rng, 50_000))]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "part", "tie", "start"
    )
    store = TokenStore.write(docs, str(tmp_path), tokenizer_file, 2, 5000, 60_000)

    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert sort_rows(zip((row.doc_id for row in stored), ids)) == sort_rows(
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_doc_ids, None, None]
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        list(map(len, ids))
    ).tolist()

    stream = sum(ids, [])
    for start, stop in [
        (0, 1),
        (4321, 30_000),
        (len(stream) - 7, len(stream) + 7),
        (50, 50),
    ]:
        chunks = sorted(store.tokens(start, stop).collect())
        assert sum((chunk.ids for chunk in chunks), []) == stream[start:stop]
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * len(
        stream
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        TokenStore.write(docs, str(tmp_path), tokenizer_file, 2).documents().collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs, str(tmp_path), tokenizer_file, 2)
