"""Shingle sets, MinHash signatures, and candidate verification within one tile.

Verification follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012): signatures are compared a batch at a time, a pair is pruned as soon as
it is unlikely to reach the threshold, and the remaining pairs are compared exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsurge.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    tokenize_whitespace,
)

# A signature stores only one byte of each minimum, so different minima occasionally collide.
COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability ``(1 - t ** rows) ** bands``.
    That is 8 in a million by default, and falls steeply above it. Lower thresholds need fewer rows.

    Attributes:
        shingle_words: The number of words per shingle.
        min_percent: The minimum Jaccard similarity of near duplicates' shingle sets, in percent.
        bands: The number of bands per signature. Documents that match in any band are candidates.
        rows: The number of hashes per band.
        batch: The number of hashes compared between two checks of the posterior.
        miss_probability: The posterior probability of a match, summed over all checks, below which
            a candidate is pruned.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    rows: int = 8
    batch: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows, self.batch) < 1:
            raise ValueError("Shingles, bands, rows and batches cannot be empty")
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie inside their ranges"
            )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """Each batch of hashes, with the cumulative matches a pair needs to avoid being pruned.

        With a uniform prior and ``m`` matches in ``n`` hashes, the probability of a true rate of
        at least ``p`` equals that of at most ``m`` successes in ``n + 1`` trials at rate ``p``.
        """
        similarity = self.min_percent / 100
        num_hashes = self.bands * self.rows
        match_rate = similarity + (1 - similarity) * COLLISION_PROBABILITY
        starts = range(0, num_hashes, self.batch)
        batches = [
            slice(start, min(start + self.batch, num_hashes)) for start in starts
        ]
        batch_miss_probability = self.miss_probability / len(batches)
        return [
            (
                batch,
                int(
                    np.searchsorted(
                        _binomial_cdf(batch.stop + 1, match_rate),
                        batch_miss_probability,
                    )
                ),
            )
            for batch in batches
        ]

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return indices of ``candidates`` that may still reach the threshold after all batches."""
        remaining = np.arange(len(candidates))
        match_counts = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.looks:
            match_counts += (candidates[remaining, batch] == signature[batch]).sum(
                axis=1
            )
            keep_mask = match_counts >= min_matches
            remaining = remaining[keep_mask]
            match_counts = match_counts[keep_mask]
        return remaining

    def is_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty shingle sets meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts under ``size`` words get one."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    ngrams = ngram_hashes(words.hashes, size).view(np.int64)
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            sorted_hashes = np.sort(ngrams[start : end - size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                ngram_hashes(words.hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            )
    return sets


def minhash_signatures(sets: Sequence[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return one byte of each set's minimum under each of ``num_hashes`` permutations."""
    non_empty_indices = [index for index, shingles in enumerate(sets) if len(shingles)]
    starts = lengths_to_offsets([len(sets[index]) for index in non_empty_indices])[:-1]
    values = np.concatenate(sets).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    minima = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
    )
    signatures = np.zeros((len(sets), num_hashes), np.uint8)
    signatures[non_empty_indices] = mix64(minima.T.astype(np.uint64)).astype(np.uint8)
    return signatures


def find_tile_edges(
    tile: pa.Table, rule: NearDuplicateRule
) -> Iterator[tuple[int, int]]:
    """Yield near-duplicate edges between a tile's probe and non-probe rows, as ``label`` pairs.

    Rows that are already connected are not compared, so there are fewer edges than rows.
    """
    labels = tile["label"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    packed = b"".join(tile["signature"].to_pylist())
    hashes = np.frombuffer(packed, np.uint8).reshape(len(tile), -1)
    bands = np.frombuffer(packed, f"S{rule.rows}").reshape(len(tile), -1)
    sets = [
        np.frombuffer(shingles, np.int64) for shingles in tile["shingles"].to_pylist()
    ]
    for probe in np.flatnonzero(is_probe):
        unconnected = np.flatnonzero(~is_probe & (labels != labels[probe]))
        candidates = unconnected[(bands[unconnected] == bands[probe]).any(axis=1)]
        for candidate in candidates[rule.survivors(hashes[probe], hashes[candidates])]:
            if labels[candidate] != labels[probe] and rule.is_link(
                sets[probe], sets[candidate]
            ):
                yield int(labels[probe]), int(labels[candidate])
                labels[labels == labels[candidate]] = labels[probe]


def _binomial_cdf(trials: int, rate: float) -> np.ndarray:
    successes = np.arange(trials + 1)
    log_factorials = np.array([math.lgamma(count + 1) for count in successes])
    log_coefficients = log_factorials[-1] - log_factorials - log_factorials[::-1]
    log_probs = successes * math.log(rate) + (trials - successes) * math.log1p(-rate)
    return np.cumsum(np.exp(log_coefficients + log_probs))
