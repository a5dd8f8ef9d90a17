"""Tests that per-shard data structures match their reference definitions."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm.encoder import Encoder
from shelfrank.llm.fm_index import FMIndex
from shelfrank.llm.grammar import Grammar
from shelfrank.llm.suffixes import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from shelfrank.llm.toxicity import find_maximal_segments
from shelfrank.llm.words import LETTERS, NON_SPACE, Words
from tests.llm.brute_force import split_on_whitespace

fast_settings = settings(deadline=None, max_examples=200, database=None)
symbol_lists = st.lists(st.integers(0, 2), min_size=1, max_size=60)
_FRAGMENTS = [*"aAé漢😀1.' \n\t  \u0085　\x1c\x00", "  ", " the", "'s", "<|endoftext|>"]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join), min_size=1
)


@fast_settings
@given(texts)
def test_word_splitting_matches_regex(batch):
    non_space_words, letter_words = (
        Words.of(pa.array(batch, pa.string()), a) for a in (NON_SPACE, LETTERS)
    )
    for row, text in enumerate(batch):
        codes = non_space_words.codes[
            non_space_words.offsets[row] : non_space_words.offsets[row + 1]
        ]
        assert non_space_words.vocabulary.take(
            codes
        ).to_pylist() == split_on_whitespace(text)
        positions = np.arange(letter_words.offsets[row], letter_words.offsets[row + 1])
        spans = [list(match.span()) for match in regex.finditer(r"\p{L}+", text or "")]
        assert letter_words.char_spans(positions, positions + 1).T.tolist() == spans


@fast_settings
@given(symbol_lists, st.sampled_from([1, 10**9]))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, scale):
    array = np.array(symbols) * scale
    suffix_array = build_suffix_array(array)
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert build_lcp_array(array, suffix_array).tolist() == expected_lcp


@fast_settings
@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
def test_maximal_repeats_include_all_occurrences(text, min_length):
    symbols = np.frombuffer(text.encode(), np.uint8)
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    preceding = np.append(symbols, 0)[suffix_array - 1]
    actual = {
        text[suffix_array[first] :][:length]: sorted(suffix_array[first:stop])
        for length, first, stop in find_maximal_repeats(lcp, preceding, min_length)
    }
    expected, padded = {}, f"^{text}$"
    for substring in {
        text[i:j]
        for i in range(len(text))
        for j in range(i + min_length, len(text) + 1)
    }:
        starts = [match.start() for match in re.finditer(f"(?={substring})", text)]
        if all(
            len({padded[start + offset] for start in starts}) > 1
            for offset in (0, len(substring) + 1)
        ):
            expected[substring] = starts
    assert actual == expected


@fast_settings
@given(
    symbol_lists,
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), min_size=1),
)
def test_fm_index_locates_all_occurrences(symbols, phrases):
    text = [1, 2, 3, *(symbol + 1 for symbol in symbols * 3), 0]
    padded = np.array([phrase + [0] * (4 - len(phrase)) for phrase in phrases])
    matches = FMIndex(np.array(text)).find(
        padded, np.array([len(phrase) for phrase in phrases])
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@fast_settings
@given(symbol_lists, st.integers(1, 200), st.data())
def test_grammar_round_trips_and_extracts_any_range(symbols, n_repeats, data):
    noise = np.random.default_rng(n_repeats).integers(0, 9, 5 * n_repeats)
    ids = np.concatenate([np.array(symbols * n_repeats) * 40_000, noise])
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert np.array_equal(grammar.expand(), ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert np.array_equal(grammar.extract(start, stop), ids[start:stop])


@pytest.mark.parametrize("period", [1, 50, 70_000])
def test_grammar_compresses_periodic_ids(period):
    ids = np.arange(560_000) % period
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert np.array_equal(grammar.expand(), ids)
    assert len(grammar.sequence) < len(ids) / 20


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_file):
    tokenizer_json = Path(tokenizer_file).with_name(request.param).read_text()
    return Encoder(tokenizer_json, end_id=2), Tokenizer.from_str(tokenizer_json)


@fast_settings
@given(texts)
def test_encoder_matches_tokenizer(encoders, batch):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in batch
    ]
    ids, counts = encoder.encode(pa.array(batch, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@fast_settings
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    def find_segments_recursively(low, high):
        spans = [
            (i, j, sum(scores[i:j]))
            for i in range(low, high)
            for j in range(i + 1, high + 1)
        ]
        best = max(
            spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0)
        )
        if best[2] <= 0:
            return []
        return [
            *find_segments_recursively(low, best[0]),
            best,
            *find_segments_recursively(best[1], high),
        ]

    assert find_maximal_segments(np.array(scores, float)) == find_segments_recursively(
        0, len(scores)
    )
