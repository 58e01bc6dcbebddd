import random
from collections import Counter

import pytest

from flowsurge.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    replace_words,
    random_words,
    split_on_whitespace,
)


def brute_force_substring_dedup(rows, window):
    """Compute the expected (doc_id, n_words, n_removed, text) rows by indexing every window."""

    def sliding_windows(text):
        words = split_on_whitespace(text)
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in sliding_windows(text if doc_id is not None else ""):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, text in rows:
        removed_positions = set()
        for start, ngram in sliding_windows(text if doc_id is not None else ""):
            if min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        words = split_on_whitespace(text)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results[
            doc_id, len(words), len(removed_positions), " ".join(remaining_words)
        ] += 1
    return results


def parsed(rows, window, **options):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in remove_repeated_passages(
            documents(rows), window, **options
        ).collect()
    )


@pytest.mark.parametrize(("window", "block_size"), [(1, 2), (9, 4), (12, 512)])
def test_matches_brute_force_on_repetitive_random_texts(window, block_size):
    rng = random.Random(window)
    doc_ids = [None, *range(-20, 100)]
    texts = (
        rng.choices(["a", "A", "é"], [6, 3, 2], k=rng.randint(0, 70))
        for _ in range(150)
    )
    rows = [(rng.choice(doc_ids), " ".join(words)) for words in texts]
    rows += [*rows[:5], (200, None)]
    assert parsed(rows, window, block_size=block_size) == brute_force_substring_dedup(
        rows, window
    )


def test_matches_brute_force_on_long_frequent_and_identically_edited_passages(
    as_if_large,
):
    long_doc = random_words(1, 30_000)
    shared_passage = random_words(2, 120)
    # Around the edit, documents 6 and 7 match each other but not the original in document 5.
    edited_text = " ".join(replace_words(shared_passage, [60]))
    rows = [
        (1, " ".join(long_doc)),
        (2, " ".join(replace_words(long_doc, range(0, 30_000, 777)))),
        (3, "echo " * 3_000),
        (4, "echo " * 60),
        (5, " ".join(shared_passage)),
        (6, edited_text),
        (7, edited_text),
        *(
            (doc_id, " ".join(random_words(doc_id, 30) + shared_passage))
            for doc_id in range(10, 200)
        ),
    ]
    assert parsed(rows, 50) == brute_force_substring_dedup(rows, 50)


def test_removal_requires_full_window_and_preserves_remaining_whitespace():
    passage = random_words(1, 50)
    rows = [
        (1, " ".join(passage * 2)),
        (2, "Before.\n\n" + "\t".join(passage) + "  After \xa0 it."),
        (3, " ".join(passage[:49])),
        (4, ""),
    ]
    results = remove_repeated_passages(documents(rows)).orderBy("doc_id").collect()
    remaining_text = "Before.\n\nAfter \xa0 it."
    assert [row.text for row in results] == [rows[0][1], remaining_text, rows[2][1], ""]
    assert [row.spans for row in results] == [[], [(1, 51)], [], []]


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(documents([])).isEmpty()
