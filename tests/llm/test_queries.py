"""Test the corpus queries and pipeline against the sample tables."""

import hashlib
import html
import re
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowsurge.llm import queries, queries_sql
from flowsurge.llm.documents import read_table
from flowsurge.llm.language import identify_languages, train_language_model
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_multiset,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_credentials import ACCESS, find_strong_spans

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return read_table(spark, data_dir, "documents")


@pytest.mark.parametrize(
    "name", ["substring_dedup", "embedding_neighbours", "near_duplicates"]
)
def test_query_matches_sql(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, data_dir, getattr(queries_sql, name.upper()))


def test_token_counts_match_reference_tokenizer(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    counts = {
        row.doc_id: row for row in queries.token_counts(spark, data_dir).collect()
    }
    for doc in docs.collect():
        n_tokens = len(tokenizer.encode(doc.text, add_special_tokens=False))
        assert counts[doc.doc_id][1:] == (
            len(doc.text.encode()),
            n_tokens,
            n_tokens > 1024,
        )


def test_bpe_round_trip_matches_reference_tokenizer(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    digests = {
        row.doc_id: row for row in queries.bpe_round_trip(spark, data_dir).collect()
    }
    for doc in docs.collect():
        token_ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        assert digests[doc.doc_id][1:] == (
            len(token_ids),
            sha256(packed),
            sha256(decoded),
        )


def test_secret_scan_matches_reference_regex_search(spark, data_dir, docs):
    results = {
        row.doc_id: row for row in queries.secret_scan(spark, data_dir).collect()
    }
    for doc in docs.collect():
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_strong_spans(doc.text)
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert results[doc.doc_id][1:] == (
            *counts,
            sha256(serialized_spans.encode()),
            serialized_spans,
        )


def test_main_text_matches_article_element_content(spark, data_dir):
    results = {row.page_id: row for row in queries.main_text(spark, data_dir).collect()}
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert results[page.page_id][1:] == (page.url, text, len(text))


def test_benchmark_leaks_include_all_exact_matches_and_share_an_ngram(
    spark, data_dir, docs
):
    def collect_normalized_texts(df):
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.lower()))
            for row in df.collect()
        }

    texts = collect_normalized_texts(docs)
    items = collect_normalized_texts(read_table(spark, data_dir, "benchmark"))
    leaks = set(
        collect_multiset(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id")
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert exact_matches and exact_matches <= leaks
    for doc_id, item_id in leaks:
        ngrams = re.findall(r"(?=\b((?:\w+ ){7}\w+))", items[item_id])
        assert any(ngram in texts[doc_id] for ngram in ngrams)


def test_detects_toxicity_in_held_out_documents(spark, large_data_dir):
    scored = queries.toxicity_scores(spark, large_data_dir).filter("held_out")
    labelled = scored.join(read_table(spark, large_data_dir, "labels"), "doc_id")
    confusion_matrix = collect_multiset(labelled, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 10 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_identifies_languages_of_held_out_documents(docs):
    model = train_language_model(docs.filter("doc_id % 3 = 0"))
    predictions = identify_languages(
        docs.filter("doc_id % 3 != 0").drop("lang"), model, "source"
    )
    is_correct = (F.col("language") == F.col("lang")) & F.col("accepted")
    assert (
        predictions.join(docs, "doc_id").agg(F.avg(is_correct.cast("int"))).first()[0]
        > 0.98
    )


def test_language_id_covers_documents_and_pages(spark, data_dir, docs):
    pages = read_table(spark, data_dir, "pages")
    predictions = queries.language_id(spark, data_dir).join(pages, "page_id", "left")
    matches_url_language = F.col("language") == F.split_part(
        "url", F.lit("/"), F.lit(4)
    )
    counts = predictions.agg(
        F.count("doc_id"), F.count("page_id"), F.count_if(matches_url_language)
    ).first()
    assert counts[:2] == (docs.count(), pages.count()) and counts[2] > 0.97 * counts[1]


def test_pipeline_applies_every_stage(spark, docs, tmp_path):
    english_lines = docs.filter("lang = 'en'").select(
        F.explode(F.split("text", "\n")).alias("line")
    )
    prose = english_lines.filter(
        "length(line) > 700 and line rlike '^[A-Za-z ,.]+$'"
    ).distinct()
    clean, duplicated, contaminated, secret_context, item = sorted(
        row.line for row in prose.collect()
    )[::10][:5]
    rows = [
        (1, clean),
        (1, clean),
        (2, "12345 67890"),
        (3, None),
        (4, duplicated),
        (5, " ".join(replace_words(duplicated.split(), [50]))),
        (6, f"{contaminated} {item[:200]}"),
        (7, f"{secret_context} {ACCESS}"),
    ]
    corpus = table(DOCUMENTS, [(*row, "en", None, None) for row in rows])
    with_conflicting_columns(corpus).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = table("item_id long, text string", [(0, item[:200])])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    results = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[:2] for row in results] == [
        (1, clean),
        (4, duplicated),
        (7, f"{secret_context} [REDACTED]"),
    ]
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    for row in results:
        assert row.token_ids == tokenizer.encode(row.text).ids and row.n_chars == len(
            row.text
        )


def test_every_pipeline_stage_handles_empty_input(spark, data_dir):
    empty_df = table(DOCUMENTS, [])
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, empty_df, data_dir)
        assert result.isEmpty() and result.dtypes[:5] == empty_df.dtypes
