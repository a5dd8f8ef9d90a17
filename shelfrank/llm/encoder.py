"""Encode batches of texts as token ids using a ``tokenizers`` definition."""

import json
import os
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfrank.llm.arrays import concat_ranges, find_run_starts
from shelfrank.llm.words import Texts, find_indices

_MAX_CACHED_PIECES = 2_000_000
_PIECES_PER_CALL = 512
# The tokenizer uses on the order of a hundred bytes of memory per input byte in a call.
_CALL_BYTES = 1 << 14
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A plain byte-level tokenizer never merges a space or newline with the preceding word, so texts
    are split at those boundaries and each distinct piece is encoded once and cached. Very long
    pieces, such as encoded data, are also split where a run of letters or digits ends. Other
    tokenizers encode each text whole.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The library's cache outlives its tokenizer and would leak memory in a reused worker.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._end_id = end_id
        config = json.loads(definition)
        self._by_piece = _splits_before_spaces(config)
        self._ends_run = _build_run_boundary_table(
            [token["content"] for token in config["added_tokens"]]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the count per text."""
        if not self._by_piece:
            encoded = [
                self._ids(text or "") + [self._end_id] for text in batch.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        texts = Texts.of(batch)
        spaces = np.flatnonzero(_is_space(texts.data[1:])) + 1
        boundaries = np.concatenate(
            [spaces[_follows_word(texts.data, spaces)], texts.offsets]
        )
        # Duplicate each text's end offset to create an empty placeholder piece for the end id.
        boundaries = np.sort(
            np.concatenate([boundaries, texts.offsets[1:]]), kind="stable"
        )
        boundaries = self._with_long_pieces_cut(texts.data, boundaries)
        ends = texts.offsets[1:]
        tie_ranks = np.arange(len(ends)) - np.searchsorted(ends, ends)
        end_pieces = np.searchsorted(boundaries, ends) + tie_ranks

        pieces = texts.between(boundaries).dictionary_encode()
        cache_indices = self._entries(pieces.dictionary)
        codes = pieces.indices.to_numpy().astype(np.int64)
        starts = self._offsets[cache_indices]
        starts, counts = (
            starts[codes],
            (self._offsets[cache_indices + 1] - starts)[codes],
        )
        starts[end_pieces], counts[end_pieces] = 0, 1
        tokens_per_text = np.diff(np.cumsum(counts)[end_pieces], prepend=0)
        return self._memo_ids[concat_ranges(starts, counts)], tokens_per_text

    def _with_long_pieces_cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        splits = []
        for piece in np.flatnonzero(np.diff(offsets) > _CALL_BYTES):
            for start in range(
                offsets[piece] + _CALL_BYTES, offsets[piece + 1], _CALL_BYTES
            ):
                chunk = data[start : min(start + _CALL_BYTES, offsets[piece + 1])]
                run_ends = np.flatnonzero(self._ends_run[chunk[:-1], chunk[1:]])
                splits.extend(start + 1 + run_ends[:1])
        return (
            np.insert(offsets, np.searchsorted(offsets, splits), splits)
            if splits
            else offsets
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._pieces = pa.chunked_array([], pa.large_string())
        self._offsets = np.ones(1, np.int64)
        self._memo_ids = np.array([self._end_id], np.uint32)

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if len(self._pieces) > _MAX_CACHED_PIECES:
            self._forget()
        matches = find_indices(self._pieces, pieces)
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = pieces.take(misses)
            ids, ends = self._encode_pieces(Texts.of(new_pieces))
            self._pieces = pa.chunked_array([*self._pieces.chunks, new_pieces])
            self._offsets = np.concatenate([self._offsets, ends + len(self._memo_ids)])
            self._memo_ids = np.concatenate([self._memo_ids, ids])
        return cache_indices

    def _encode_pieces(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each piece's end offset, batching tokenizer calls where safe."""
        data = np.append(pieces.data, np.uint8(0))
        offsets = pieces.offsets
        can_concat = _is_space(data[offsets]) & _follows_word(data, offsets)
        can_concat[::_PIECES_PER_CALL] = can_concat[
            find_run_starts(offsets // _CALL_BYTES)
        ] = False
        chunks = pieces.between(offsets[~can_concat]).to_pylist()
        ids = np.concatenate([np.array(self._ids(text), np.uint32) for text in chunks])
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], "right"
        )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    prev_bytes = data[positions - 1]
    follows_word = prev_bytes > ord(" ")
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    follows_word[multibyte] = ~np.isin(
        data[positions[multibyte] - 2], _MULTIBYTE_SPACE_BYTES
    )
    return follows_word


def _build_run_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs between which a run of letters or digits must end."""
    is_boundary = np.zeros((256, 256), bool)
    for char_class in (string.ascii_letters, string.digits):
        class_bytes = list(char_class.encode())
        is_boundary[np.ix_(class_bytes, np.setdiff1d(np.arange(128), class_bytes))] = (
            True
        )
    for token in added_tokens:
        data = np.frombuffer(token.encode(), np.uint8)
        is_boundary[data[:-1], data[1:]] = False
    return is_boundary


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
