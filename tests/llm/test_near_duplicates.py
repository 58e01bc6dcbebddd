import itertools
import random
from collections import Counter

import numpy as np

from flowsurge.llm.minhash import NearDuplicateRule, minhash_signatures
from flowsurge.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tests.llm.corpora import (
    collect_multiset,
    documents,
    replace_words,
    random_words,
    split_on_whitespace,
)

BIGRAM_RULE = NearDuplicateRule(shingle_words=2)


def brute_force_near_duplicates(rows):
    shingles = {
        doc_id: set(itertools.pairwise(split_on_whitespace(text)))
        for doc_id, text in rows
    }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if clusters[a] != clusters[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    )


def make_signature_pairs(shared, own, count):
    """Build MinHash signatures for set pairs with ``shared`` common and ``own`` unique items each."""
    hashes = np.random.default_rng(1).integers(
        -(2**63), 2**63, (count, shared + 2 * own)
    )
    return minhash_signatures(hashes[:, own:], 512), minhash_signatures(
        hashes[:, :-own], 512
    )


def test_lsh_retains_pairs_at_threshold_and_prunes_dissimilar_pairs():
    left, right = make_signature_pairs(shared=80, own=10, count=3_000)
    assert abs((left == right).mean() - 0.8) < 0.005
    assert (
        (left == right)
        .reshape(-1, BIGRAM_RULE.bands, BIGRAM_RULE.rows)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert all(len(BIGRAM_RULE.survivors(a, b[None])) for a, b in zip(left, right))
    left, right = make_signature_pairs(shared=60, own=20, count=300)
    assert not any(len(BIGRAM_RULE.survivors(a, b[None])) for a, b in zip(left, right))


def test_higher_miss_probability_prunes_more():
    aggressive_rule = NearDuplicateRule(miss_probability=0.01)
    assert all(
        low < high
        for (_, low), (_, high) in zip(
            BIGRAM_RULE.looks, aggressive_rule.looks, strict=True
        )
    )


def test_matches_brute_force_for_chains_and_large_clusters_with_small_tiles():
    rng = random.Random(3)
    base = random_words(1, 100)
    chain = [random_words(2, 100)]
    variants = [
        replace_words(base, rng.sample(range(100), rng.randint(0, 9)), n)
        for n in range(150)
    ]
    # Each of these is similar to one variant, which may itself be dissimilar to the others.
    derived_variants = [
        replace_words(words, rng.sample(range(100), 4), "cousin")
        for words in variants[:60]
    ]
    for step in range(25):
        chain.append(replace_words(chain[-1], rng.sample(range(100), 4), step))
    texts = [
        " ".join(words)
        for words in [*variants, *derived_variants, *chain, *[base] * 50]
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_near_duplicates(documents(rows), BIGRAM_RULE, tile_shingles=20_000)
    assert collect_multiset(result) == brute_force_near_duplicates(rows)


def test_handles_edge_case_rows_and_exact_threshold():
    six_words = random_words(1, 6)
    long_doc = random_words(2, 100_000)
    rows = [
        (1, " ".join(six_words), 5, 1),
        (2, " ".join(six_words[:5]).upper(), 4, 1),
        (3, " ".join(six_words[:4]), 3, 3),
        (4, None, 0, 4),
        (5, None, 0, 5),
        (6, " \n", 0, 6),
        (7, "Word", 1, 7),
        (8, "\tword ", 1, 7),
        (8, "\tword ", 1, 7),
        (8, "second text", 1, 7),
        (9, "second text", 1, 7),
        (10, "É", 1, 10),
        (11, "é", 1, 11),
        (None, "word", 1, None),
        (12, " ".join(long_doc), 99_999, 12),
        (13, " ".join(long_doc[9_000:]), 90_999, 12),
        (14, " ".join(long_doc[:50_000] + random_words(3, 50_000)), 99_999, 14),
    ]
    result = find_near_duplicates(documents(row[:2] for row in rows), BIGRAM_RULE)
    assert collect_multiset(result) == Counter(
        (doc_id, n_shingles, cluster_id, doc_id == cluster_id)
        for doc_id, _, n_shingles, cluster_id in rows
    )


def test_keeps_one_document_per_cluster_and_preserves_columns():
    words = random_words(1, 200)
    original = (1, " ".join(words))
    near_duplicate = (2, " ".join(replace_words(words, [100])))
    unique_rows = [
        (3, " ".join(replace_words(words, range(0, 200, 25)))),
        (4, None),
        (None, "text"),
    ]
    deduplicated = remove_near_duplicates(
        documents([original, original, near_duplicate, *unique_rows])
    )
    assert collect_multiset(deduplicated) == collect_multiset(
        documents([original, *unique_rows])
    )


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(documents([])).isEmpty()
