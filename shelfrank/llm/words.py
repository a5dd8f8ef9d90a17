"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.arrays import slice_by_size

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Alphabet:
    """The set of characters treated as word characters.

    ``categories`` lists the major Unicode categories accepted for non-ASCII characters. If it is
    unset, all non-ASCII characters are accepted, and only A to Z are lowercased.
    """

    ascii: str
    categories: str | None = None

    def mask(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the UTF-8 bytes that are part of a word."""
        table = bytes(byte >= 0x80 or chr(byte) in self.ascii for byte in range(256))
        in_word = np.frombuffer(bytearray(data).translate(table), bool)
        if self.categories:
            non_ascii = np.flatnonzero(data >= 0x80)
            points = code_points(
                data[non_ascii].tobytes().decode(errors="surrogateescape")
            )
            unique_points, inverse = np.unique(points, return_inverse=True)
            chars = [chr(point) for point in unique_points]
            is_word_char = np.array(
                [unicodedata.category(c)[0] in self.categories for c in chars], bool
            )
            byte_lengths = np.array(
                [len(c.encode(errors="surrogateescape")) for c in chars], int
            )
            in_word[non_ascii] = np.repeat(is_word_char[inverse], byte_lengths[inverse])
        return in_word

    def lower(self, words: pa.Array) -> pa.Array:
        return pc.utf8_lower(words) if self.categories else pc.ascii_lower(words)


NON_SPACE = Alphabet(
    "".join(c for c in map(chr, range(128)) if c not in string.whitespace)
)
NON_PUNCTUATION = Alphabet(string.ascii_letters + string.digits)
LETTERS = Alphabet(string.ascii_letters, "LM")
LETTERS_AND_DIGITS = Alphabet(string.ascii_letters + string.digits, "LMN")


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in one contiguous byte array. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def word_bounds(self, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word."""
        in_word = alphabet.mask(self.data)
        is_boundary = np.ones(len(in_word) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        return (
            np.flatnonzero(in_word & is_boundary[:-1]),
            np.flatnonzero(in_word & is_boundary[1:]) + 1,
        )

    def between(self, boundaries: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the strings between consecutive byte offsets."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)

    def char_positions(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the given texts."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[text_indices]
        n_skipped = np.searchsorted(continuation_bytes, positions) - np.searchsorted(
            continuation_bytes, text_starts
        )
        return positions - text_starts - n_skipped


@dataclass(frozen=True)
class Words:
    """A batch of texts as lowercased, dictionary-encoded words.

    The words of text i are ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``.
    """

    texts: Texts
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array, alphabet: Alphabet) -> "Words":
        texts = Texts.of(batch)
        starts, ends = texts.word_bounds(alphabet)
        words_and_gaps = texts.between(
            np.append(np.column_stack([starts, ends]), len(texts.data))
        )
        raw_words = words_and_gaps.take(
            np.arange(0, 2 * len(starts), 2)
        ).dictionary_encode()
        lowercased = alphabet.lower(raw_words.dictionary).dictionary_encode()
        codes = lowercased.indices.take(raw_words.indices).to_numpy().astype(np.int64)
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            texts, lowercased.dictionary.cast(pa.string()), codes, offsets, starts, ends
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def char_spans(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> np.ndarray:
        """Convert word ranges to start and end code point offsets within their texts."""
        positions = np.stack([self.starts[start_indices], self.ends[stop_indices - 1]])
        return self.texts.char_positions(positions, self.owners(start_indices))


def count_words(batch: pa.Array, alphabet: Alphabet) -> pa.Array:
    texts = Texts.of(batch)
    starts, _ = texts.word_bounds(alphabet)
    return pa.array(np.diff(np.searchsorted(starts, texts.offsets)))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices by byte size to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]
