"""Normalize leetspeak, inserted separators and repeated letters with a noisy channel model.

Each character in a candidate span can be kept, replaced with a letter it resembles, or deleted.
The Viterbi algorithm finds the lowest-cost decoding: the channel model penalizes each obfuscation,
and a character language model trained on the corpus penalizes unlikely spellings. All costs are
negative log probabilities.
"""

import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, batch_column, map_partitions
from flowsurge.llm.documents import sanitize_text
from flowsurge.llm.words import character_class, code_points, lower_case, find_true_runs

# The alphabet has 32 symbols: 0 for non-letters, a to z with accents stripped, and five buckets
# for other letters. The model predicts a symbol from up to three preceding symbols in the same
# word, so it has about a million entries regardless of corpus size.
SYMBOL_BITS, ORDER = 5, 4
SYMBOLS = 1 << SYMBOL_BITS
LATIN = len(string.ascii_lowercase)
CONTEXTS = SYMBOLS ** (ORDER - 1)

# Maps digits, special characters and Cyrillic homoglyphs to the letters they commonly replace.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "і": "i",
}
# Separators inserted between letters, including the soft hyphen and zero-width characters.
SEPARATOR_CHARS = " *-._~\u00ad\u200b\u200c\u200d"
VOWELS = "aeiou"

# Channel costs for a literal non-letter, a substituted letter, an inserted separator, the first
# redundant repeat of a character, and each additional repeat.
SIGN_COST = 3.0
DISGUISE_COST = 4.0
SPACER_COST = 2.0
REPEAT_COST = 5.0
STRETCH_COST = 1.0
# Decoding cache limits per Python worker: maximum entries and maximum span length in characters.
REMEMBERED_STRETCHES = 1 << 17
REMEMBERED_LENGTH = 32


class Deobfuscator:
    """Deobfuscates text using a character language model.

    Args:
        costs: The cost of each symbol given its context, indexed by the packed n-gram.
    """

    def __init__(self, costs: np.ndarray) -> None:
        self.costs = costs

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self.costs,)

    def restore(self, texts: pa.Array) -> list[str]:
        """Lowercase the texts and replace each candidate span with its most likely decoding."""
        lowercased = lower_case(texts)
        codes, offsets = code_points(lowercased)
        starts, ends = self._suspect_stretches(codes, offsets)
        bounds = np.searchsorted(starts, offsets)
        restored = []
        for text, offset, first, last in zip(lowercased, offsets, bounds, bounds[1:]):
            spans = (
                np.column_stack([starts[first:last], ends[first:last]]) - offset
            ).tolist()
            segments, position = [], 0
            for start, end in spans:
                decode = (
                    self._remembered
                    if end - start <= REMEMBERED_LENGTH
                    else self.decode
                )
                segments += text[position:start], decode(text[start:end])
                position = end
            restored.append("".join([*segments, text[position:]]))
        return restored

    def decode(self, text: str) -> str:
        """Return the lowest-cost decoding of a lowercase, whitespace-delimited span of text."""
        costs = self.costs.data
        # Maps each context to its best path's cost and outputs (a linked list in reverse order).
        paths: dict[int, tuple] = {0: (0.0, None)}
        for arcs in build_lattice(text):
            next_paths: dict[int, tuple] = {}
            for context, (cost, backpointer) in paths.items():
                for output, symbol, channel_cost in arcs:
                    state, total = context, cost + channel_cost
                    if output:
                        ngram = context * SYMBOLS + symbol
                        state, total = ngram % CONTEXTS if symbol else 0, total + costs[
                            ngram
                        ]
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = total, (output, backpointer)
            paths = next_paths
        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + costs[state * SYMBOLS])
        ]
        outputs = []
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))

    @cached_property
    def _remembered(self) -> Callable[[str], str]:
        return lru_cache(REMEMBERED_STRETCHES)(self.decode)

    def _suspect_stretches(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find spans of possibly obfuscated words and runs of three or more spaced-out characters."""
        symbols = _symbol_table()[codes]
        is_latin = (symbols > 0) & (symbols <= LATIN)
        prev_is_latin = np.roll(is_latin, 1)
        next_is_latin = np.roll(is_latin, -1)
        in_word = ~character_class("isspace")[codes]
        is_suspect = _character_mask("".join(HOMOGLYPHS))[codes] & (
            prev_is_latin | next_is_latin
        )
        is_suspect |= (
            _character_mask(SEPARATOR_CHARS)[codes]
            & prev_is_latin
            & next_is_latin
            & in_word
        )
        repeats = np.flatnonzero((codes == np.roll(codes, 1)) & (symbols > 0))
        is_unlikely = self.costs[_pack_ngrams(symbols)[repeats]] > REPEAT_COST
        is_suspect[repeats[is_unlikely | (codes[repeats] == codes[repeats - 2])]] = True

        is_single_char = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
        is_gap = (
            (codes == ord(" "))
            & np.roll(is_single_char, 1)
            & np.roll(is_single_char, -1)
        )
        is_gap[offsets[1:] - 1] = False
        is_gap &= np.roll(is_gap, 2) | np.roll(is_gap, -2)
        starts, ends = find_true_runs(in_word | is_gap)
        span_indices = np.unique(
            np.searchsorted(ends, np.flatnonzero(is_suspect | is_gap), side="right")
        )
        return starts[span_indices], ends[span_indices]


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train a character n-gram model on the ``text`` column with Witten-Bell smoothing.

    An empty corpus produces a uniform distribution over symbols.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            codes, _ = code_points(lower_case(batch["text"]))
            np.add.at(counts, _pack_ngrams(_symbol_table()[codes]), 1)
        yield {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}

    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = map_partitions(texts_df, count_ngrams, "gram long, count long")
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    counts = counts.reshape([SYMBOLS] * ORDER)
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for num_summed_axes in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_summed_axes)))
        num_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    return Deobfuscator(-np.log(probs).astype(np.float32).ravel())


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated ``text`` (empty for nulls)."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(deobfuscator)
    restored = batch_column(
        lambda texts: broadcast_model.value.restore(texts), "string", sanitize_text()
    )
    return docs.withColumn("restored", restored)


def build_lattice(text: str) -> Iterator[tuple[tuple[str, int, float], ...]]:
    """Yield each character's lattice arcs as (output, symbol, channel cost) tuples."""
    previous, repeats = "", 0
    for character in text:
        repeats = min(repeats + 1, 2) if character == previous else 0
        previous = character
        yield _lattice_arcs(character, repeats)


@cache
def _lattice_arcs(character: str, repeats: int) -> tuple[tuple[str, int, float], ...]:
    output_costs = {
        character: 0.0 if character.isalpha() or character == " " else SIGN_COST
    }
    substitutions = (
        VOWELS if character == "*" and not repeats else HOMOGLYPHS.get(character, "")
    )
    output_costs.update(dict.fromkeys(substitutions, DISGUISE_COST))
    if character in SEPARATOR_CHARS:
        output_costs[""] = SPACER_COST
    elif repeats:
        output_costs[""] = REPEAT_COST if repeats == 1 else STRETCH_COST
    return tuple(
        (output, int(_symbol_table()[ord(output or " ")]), cost)
        for output, cost in output_costs.items()
    )


def _pack_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Bit-pack each symbol with its left context in the word. The last symbol must be a non-letter."""
    ngrams, in_word = symbols.astype(np.int32), True
    for distance in range(1, ORDER):
        prev_symbols = np.roll(symbols, distance) * in_word
        ngrams |= prev_symbols.astype(np.int32) << SYMBOL_BITS * distance
        in_word = prev_symbols > 0
    return ngrams


@cache
def _symbol_table() -> np.ndarray:
    """Build a lookup table from code point to model symbol."""
    is_letter = character_class("isalpha")
    buckets = np.arange(LATIN + 1, SYMBOLS, dtype=np.uint8)
    table = np.resize(buckets, len(is_letter)) * is_letter
    for code in np.flatnonzero(is_letter[: ord("ỿ") + 1]):
        base = unicodedata.normalize("NFD", chr(code))[0]
        if base in string.ascii_lowercase:
            table[code] = string.ascii_lowercase.index(base) + 1
    return table


@cache
def _character_mask(characters: str) -> np.ndarray:
    """Build a boolean mask over all code points that is true for ``characters``."""
    table = np.zeros_like(character_class("isalpha"))
    table[[ord(character) for character in characters]] = True
    return table
