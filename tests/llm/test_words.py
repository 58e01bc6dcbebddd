import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsurge.llm import words
from flowsurge.llm.bloom import BloomFilter
from tests.llm.corpora import split_on_whitespace

TEXTS = st.lists(
    st.text("ab\0é😀 \t\n\x0b\x1c\xa0", max_size=60), min_size=1, max_size=5
)


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    tokenized = words.tokenize_whitespace(pa.array(texts))
    ngrams = [
        tuple(doc_words[start : start + size])
        for doc_words in map(split_on_whitespace, texts)
        for start in range(len(doc_words) - size + 1)
    ]
    hashes = tokenized.ngrams(size)[1].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation_and_uses_code_point_offsets():
    tokenized = words.tokenize_alphanumeric(
        pa.array(["😀 Über—“all” 42", "", "über all, 42!"])
    )
    assert tokenized.bounds.tolist() == [0, 3, 3, 6]
    assert tokenized.hashes[:3].tolist() == tokenized.hashes[3:].tolist()
    assert list(zip(tokenized.starts[:3], tokenized.ends[:3])) == [
        (2, 6),
        (8, 11),
        (13, 15),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(0, 10_000, 2))
    assert bloom_filter.may_hold(np.arange(0, 10_000, 2)).all()
    assert bloom_filter.may_hold(np.arange(1, 200_000, 2)).mean() < 0.001
