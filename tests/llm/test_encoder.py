"""Tests that synthetic texts without spaces are encoded in small chunks with identical token ids."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import encoder

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *"aZs09'/+é漢²",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "\t",
    "\x1c",
    "\x00",
    " ",
]


def encode_and_record_calls(
    tokenizer_file: str, texts: list[str]
) -> tuple[list[int], list[str]]:
    calls = []

    class SpyEncoder(encoder.Encoder):
        def _ids(self, text: str) -> list[int]:
            calls.append(text)
            return super()._ids(text)

    ids, _ = SpyEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8"), EOS_TOKEN_ID
    ).encode(pa.array(texts))
    return ids.tolist(), calls


def encode_unchunked(tokenizer_file: str, texts: list[str]) -> list[int]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [token for encoding in encodings for token in (*encoding.ids, EOS_TOKEN_ID)]


@pytest.mark.parametrize("call_bytes", [2, 3, 50])
def test_chunking_preserves_token_ids(tokenizer_file, monkeypatch, call_bytes):
    monkeypatch.setattr(encoder, "_CALL_BYTES", call_bytes)
    rng = random.Random(18)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200)))
        for fragments in (FRAGMENTS, [*FRAGMENTS, " ", "\n"])
        for _ in range(200)
    ]
    assert encode_and_record_calls(tokenizer_file, texts)[0] == encode_unchunked(
        tokenizer_file, texts
    )


def test_tokenizes_base64_in_small_chunks(tokenizer_file):
    blob = base64.b64encode(random.Random(19).randbytes(300_000)).decode()
    texts = [
        blob,
        "\n".join(blob[start : start + 4000] for start in range(0, len(blob), 4000)),
    ]
    ids, calls = encode_and_record_calls(tokenizer_file, texts)
    assert ids == encode_unchunked(tokenizer_file, texts)
    assert max(map(len, calls)) < 50_000
