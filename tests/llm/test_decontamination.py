import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsurge.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    find_contamination,
    remove_contaminated,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    replace_words,
    random_words,
    table,
    with_conflicting_columns,
)

ITEM = random_words(1, 30)
OTHER_ITEM = random_words(2, 60)
SHORT_ITEM = random_words(3, 5)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def benchmark(*items):
    rows = [(item_id, words and " ".join(words)) for item_id, words in items]
    return with_conflicting_columns(table("item_id long, text string", rows))


def embed_in_random_text(seed, words, before=40):
    return " ".join(
        [*random_words(100 + seed, before), *words, *random_words(5_000 + seed, 40)]
    )


def reference_local_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, database=None)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_local_alignment_score(item, passage)
        == reference_local_alignment_score(item, passage[start:end])
    )


def test_detects_exact_edited_and_partial_copies_but_not_incidental_overlaps():
    uppercase_text = "😀 " + ", ".join(ITEM).upper() + "!"
    docs = documents(
        [
            (1, uppercase_text),
            (1, uppercase_text),
            (2, embed_in_random_text(2, replace_words(ITEM, range(4, 26, 5)))),
            (
                3,
                embed_in_random_text(
                    3, [*ITEM[:10], "inserted", "words", *ITEM[10:20], *ITEM[21:]]
                ),
            ),
            (4, embed_in_random_text(4, OTHER_ITEM[20:33])),
            (5, embed_in_random_text(5, OTHER_ITEM[20:32])),
            (6, embed_in_random_text(6, ITEM[::-1])),
            (7, embed_in_random_text(7, SHORT_ITEM, before=150_000)),
            (8, embed_in_random_text(8, SHORT_ITEM[:4])),
            (9, " ".join(ITEM * 2)),
            (None, " ".join(SHORT_ITEM)),
            (10, None),
            (11, ""),
        ]
    )
    edge_case_items = [(0, ITEM), (None, SHORT_ITEM), (3, None), (4, [""])]
    items = benchmark((0, ITEM), (1, OTHER_ITEM), *edge_case_items)
    leaks = {
        (row.doc_id, row.item_id): row
        for row in find_contamination(docs, items).collect()
    }
    assert {pair: row.score for pair, row in leaks.items()} == {
        (1, 0): 30,
        (2, 0): 25 - 5 / 2,
        (3, 0): 29 - 3 / 2,
        (4, 1): 13,
        (7, None): 5,
        (9, 0): 30,
        (None, None): 5,
    }
    assert (leaks[1, 0].similarity, leaks[1, 0].start, leaks[1, 0].end) == (
        1,
        2,
        len(uppercase_text) - 1,
    )
    assert leaks[9, 0].start == 0


def test_removes_documents_containing_frequent_edited_item_or_templated_item():
    template = random_words(4, 7)
    questions = [
        (10 + index, template + random_words(900 + index, 12)) for index in range(30)
    ]
    passages = [replace_words(ITEM, range(4, 30, 5)), template, []] * 30 + [
        questions[3][1]
    ]
    docs = documents(
        (index, embed_in_random_text(index, words))
        for index, words in enumerate(passages)
    )
    decontaminated = remove_contaminated(docs, benchmark((0, ITEM), *questions))
    assert collect_multiset(decontaminated) == collect_multiset(
        docs.filter("doc_id % 3 != 0")
    )


def test_detects_copy_with_every_fourth_word_replaced_regardless_of_document_frequency():
    # The edited copies are synthetic test data.
    edited_item = replace_words(ITEM, range(3, 30, 4))
    texts = [
        embed_in_random_text(index, edited_item, before=index) for index in range(12)
    ]
    leaks = find_contamination(
        documents(enumerate(texts)), benchmark((0, ITEM))
    ).collect()
    actual = {
        row.doc_id: (row.score, texts[row.doc_id][row.start : row.end]) for row in leaks
    }
    assert actual == dict.fromkeys(range(12), (23 - 7 / 2, " ".join(edited_item)))


def test_reports_shared_passage_for_every_matching_item():
    questions = [(index, ITEM + random_words(900 + index, 12)) for index in range(21)]
    passages = [ITEM, questions[3][1], ITEM[:12]]
    docs = documents(
        (index, embed_in_random_text(index, words))
        for index, words in enumerate(passages)
    )
    leaks = find_contamination(docs, benchmark(*questions)).collect()
    expected = {(doc_id, item_id): 30 for doc_id in (0, 1) for item_id in range(21)} | {
        (1, 3): 42
    }
    assert {(row.doc_id, row.item_id): row.score for row in leaks} == expected


def test_items_too_short_for_two_seeds_are_detected_by_full_match():
    items = [(1, ITEM[:1]), (2, ITEM[1:3]), (3, ITEM[3:6])]
    rows = [(size, embed_in_random_text(size, words)) for size, words in items]
    docs = documents([*rows, (4, ITEM[0]), (5, ITEM[1]), (6, " ".join(ITEM[2:5]))])
    actual = collect_multiset(
        find_contamination(docs, benchmark(*items)), "doc_id", "item_id", "score"
    )
    assert actual == dict.fromkeys([(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 1, 1)], 1)


def test_unspaced_scripts_are_compared_by_character():
    # The questions and their edited copy are synthetic test data.
    chinese = "河水在2021年涨了多少米，哪座桥被关闭了"
    japanese = "どの橋がいつまで通れませんか"
    edited = chinese.replace("米", "尺")
    texts = [
        f"请问{chinese}呢",
        f"请问{edited}呢",
        f"では{japanese}と聞いた",
        "河水在夜里涨了",
    ]
    leaks = find_contamination(
        documents(enumerate(texts)), benchmark((0, [chinese]), (1, [japanese]))
    )
    actual = {
        row[:2]: texts[row.doc_id][row.start : row.end] for row in leaks.collect()
    }
    assert actual == {(0, 0): chinese, (1, 0): edited, (2, 1): japanese}


def test_detects_copies_without_an_intact_trigram():
    # The edited copies are synthetic test data.
    replaced = replace_words(ITEM, range(2, 30, 3))
    deleted = [word for i, word in enumerate(ITEM) if i % 3 != 2]
    inserted = [word for i in range(0, 30, 2) for word in (*ITEM[i : i + 2], "and")]
    half_replaced = replace_words(OTHER_ITEM, range(1, 60, 2))
    unevenly_replaced = replace_words(OTHER_ITEM, [*range(2, 60, 5), *range(4, 60, 5)])
    passages = [replaced, deleted, inserted, half_replaced, unevenly_replaced]
    docs = documents(
        (index, embed_in_random_text(index, words))
        for index, words in enumerate(passages)
    )
    leaks = find_contamination(docs, benchmark((0, ITEM), (1, OTHER_ITEM))).collect()
    assert {row.doc_id: row.score for row in leaks} == {
        0: 15.5,
        1: 15.5,
        2: 23,
        3: 15.5,
        4: 24.5,
    }


def test_empty_corpus_or_benchmark_returns_no_rows():
    docs = documents([(1, " ".join(ITEM))])
    assert find_contamination(docs, benchmark()).isEmpty()
    assert find_contamination(documents([]), benchmark((0, ITEM))).isEmpty()
