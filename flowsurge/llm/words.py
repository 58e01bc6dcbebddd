"""Tokenize batches of texts into words and word n-grams, represented as arrays of 64-bit hashes."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Inclusive code point ranges of the Chinese and Japanese Unicode blocks.
CJK_BLOCKS = (
    (0x3000, 0x312F),
    (0x31A0, 0x31FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x1AFF0, 0x1B16F),
    (0x20000, 0x3FFFF),
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays in text order.

    Attributes:
        hashes: Hash of each word.
        starts: Start offset of each word within its text.
        ends: Exclusive end offset of each word within its text.
        owners: Index of the text that contains each word.
        bounds: Word offsets per text; text ``i`` spans ``bounds[i]:bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> slice:
        """Return the slice that selects the words of one text."""
        return slice(self.bounds[text_idx], self.bounds[text_idx + 1])

    def ngram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word n-gram that lies within a single text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and signed hash of every n-gram."""
        starts = self.ngram_starts(size)
        return starts, ngram_hashes(self.hashes, size)[starts].view(np.int64)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising. Offsets are in UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return _build_words(
        data,
        *find_true_runs(in_word),
        lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Offsets are in code points."""
    codes, offsets = code_points(lower_case(texts))
    return _build_words(
        codes, *find_true_runs(character_class("isalnum")[codes]), offsets
    )


def tokenize_cjk_aware(texts: pa.Array) -> Words:
    """Like :func:`tokenize_alphanumeric`, but treat each Chinese or Japanese character as a word."""
    codes, offsets = code_points(lower_case(texts))
    in_word = character_class("isalnum")[codes]
    is_cjk = _cjk_mask()[codes]
    in_non_cjk_word = in_word & ~is_cjk
    starts = np.flatnonzero(in_word & ~(in_non_cjk_word & np.roll(in_non_cjk_word, 1)))
    ends = (
        np.flatnonzero(in_word & ~(in_non_cjk_word & np.roll(in_non_cjk_word, -1))) + 1
    )
    return _build_words(codes, starts, ends, offsets)


def lower_case(texts: pa.Array) -> list[str]:
    """Lowercase texts, preserving character offsets."""
    return pc.utf8_lower(texts).to_pylist()


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the texts' start offsets."""
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) + 1 for text in texts])


@cache
def character_class(test: str) -> np.ndarray:
    """Build a lookup table, indexed by code point, for a string predicate such as ``isalpha``."""
    return getattr(np.char, test)(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return run_bounds[::2], run_bounds[1::2]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes into a single hash."""
    for step in doubling_steps(size):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def doubling_steps(size: int) -> list[int]:
    """Return the shifts for combining an array with itself until each entry covers ``size`` elements."""
    return [
        min(1 << power, size - (1 << power)) for power in range((size - 1).bit_length())
    ]


@cache
def _cjk_mask() -> np.ndarray:
    is_cjk = np.zeros(sys.maxunicode + 1, bool)
    for first, last in CJK_BLOCKS:
        is_cjk[first : last + 1] = True
    return is_cjk


def _build_words(
    code_units: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> Words:
    bounds = np.searchsorted(starts, offsets)
    text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes = _hash_spans(
        code_units.tobytes(), starts * code_units.itemsize, ends * code_units.itemsize
    )
    return Words(
        hashes,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
        text_indices,
        bounds,
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans, eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + 8 * np.arange(
        offsets[-1]
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - positions
    chunks = uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64), offsets[:-1]
    )
