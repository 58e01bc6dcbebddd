"""Test each pipeline stage in isolation, on edge-case rows that upstream stages would drop."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowsurge.llm.queries import WORD_TOKENIZER, tokenizer_path
from tests.llm.corpora import (
    collect_multiset,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_credentials import ACCESS
from tests.llm.test_queries import DOCUMENTS

COLUMNS = "doc_id", "text", "lang", "source", "n_chars"
BENCHMARK_ITEM = " ".join(random_words(0, 30))


def random_text(seed, count=200):
    return " ".join(random_words(seed, count))


# The access key in the long text is fake test data.
ROWS = {
    "plain": (1, random_text(1), "en", "a.example.test", len(random_text(1))),
    "repeat": (1, random_text(1), "en", "a.example.test", len(random_text(1))),
    "copy": (2, random_text(1), None, None, None),
    "same id": (1, random_text(2), "", "", -1),
    "no id": (None, f"{random_text(3)} {BENCHMARK_ITEM}", "en", None, None),
    "empty": (3, "", "en", "a.example.test", 0),
    "no text": (4, None, "en", "a.example.test", 7),
    "all null": (None,) * 5,
    "long": (
        5,
        f"{random_text(4, 60_000)} {BENCHMARK_ITEM} {ACCESS}",
        "en",
        "b.example.test",
        None,
    ),
}


@pytest.fixture(scope="module")
def apply(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    items = table(
        "item_id long, text string",
        [(0, BENCHMARK_ITEM), (0, BENCHMARK_ITEM), (None, None), (1, "")],
    )
    with_conflicting_columns(items).write.parquet(f"{tables_dir}/benchmark.parquet")
    docs = with_conflicting_columns(table(DOCUMENTS, ROWS.values()))
    return lambda name: dict(corpus_pipeline.STAGES)[name](spark, docs, str(tables_dir))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", {"empty", "no text", "all null"}),
        ("near_dedup", {"repeat", "copy"}),
        ("decontamination", {"no id", "long"}),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_others(apply, stage, dropped):
    expected = Counter(row for name, row in ROWS.items() if name not in dropped)
    assert collect_multiset(apply(stage), *COLUMNS) == expected


def test_secret_scan_preserves_rows_and_recomputes_n_chars(apply):
    expected = Counter()
    for doc_id, text, lang, source, _ in ROWS.values():
        redacted = text and text.replace(ACCESS, "[REDACTED]")
        expected[
            doc_id, redacted, lang, source, None if text is None else len(redacted)
        ] += 1
    assert collect_multiset(apply("secret_scan"), *COLUMNS) == expected


def test_bpe_preserves_rows_and_treats_null_text_as_empty(apply):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text, *_ in ROWS.values():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id,
            len(token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        ] += 1
    assert collect_multiset(apply("bpe"), "doc_id", "n_tokens", "decoded") == expected
