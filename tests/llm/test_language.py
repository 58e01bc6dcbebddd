import pytest
from pyspark.sql import functions as F

from flowsurge.llm.language import (
    FusionRule,
    declared_language,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import collect_multiset, table, with_conflicting_columns

ENGLISH = "the weather was fine and the children played by the old house"
GERMAN = "die kinder spielten nicht weil das wetter schlecht geworden ist"
# Valid in both languages, so only the URL or declared language can disambiguate it.
AMBIGUOUS_TEXT = "hotel"


def examples(rows):
    return with_conflicting_columns(table("lang string, text string", rows))


def pages(rows):
    return with_conflicting_columns(
        table("doc_id long, text string, url string, tag string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", f"{ENGLISH} {AMBIGUOUS_TEXT}"),
        ("de", f"{GERMAN} {AMBIGUOUS_TEXT}"),
    ] * 30
    return train_language_model(examples([*rows, (None, "x"), ("", "x"), ("en", None)]))


def test_classifies_long_texts_by_content_and_short_texts_by_metadata(model):
    host_prior_rows = [
        (-1, GERMAN, "https://a.rhein.test/1", None),
        (-1, ENGLISH, "thames.test", None),
    ]
    cases = [
        (ENGLISH, "http://a.rhein.test/2", "de", "en"),
        (AMBIGUOUS_TEXT, "HTTP://user@A.Rhein.test:80/", None, "de"),
        (AMBIGUOUS_TEXT, "https://new.rhein.test", None, "de"),
        (AMBIGUOUS_TEXT, "https://new.thames.test?x", None, "en"),
        (AMBIGUOUS_TEXT, "https://one.example.de", None, "de"),
        (AMBIGUOUS_TEXT, "https://example.co.uk", None, "en"),
        (AMBIGUOUS_TEXT, "https://two.example", "DE-at", "de"),
        (AMBIGUOUS_TEXT, "https://three.invalid", "en", "en"),
        (f"{ENGLISH} " * 100 + f"{GERMAN} " * 20_000, None, None, "de"),
        (ENGLISH.upper(), None, "??", "en"),
        ("совсем другой язык без образцов", "thames.test", "en", "und"),
        ("12 + 34", "thames.test", "en", "und"),
        ("", "", "", "und"),
        (None, None, None, "und"),
    ]
    docs = pages(
        host_prior_rows * 40 + [(index, *case[:3]) for index, case in enumerate(cases)]
    )
    results = identify_languages(docs, model, "url", "tag").orderBy("doc_id").collect()
    assert len(results) == docs.count()
    expected = [(language, language != "und") for *_, language in cases]
    assert [(row.language, row.accepted) for row in results[80:]] == expected
    assert (
        all(0 <= row.confidence <= 1 for row in results) and results[-1].confidence == 0
    )


def test_document_is_excluded_from_its_own_prior_and_ties_break_alphabetically():
    tied_model = train_language_model(examples([("en", ENGLISH), ("de", ENGLISH)]))
    prediction = identify_languages(
        pages([(1, ENGLISH, None, None)]), tied_model
    ).first()
    assert prediction == (1, "de", pytest.approx(0.5), False)
    docs = pages([(1, ENGLISH, "example.de", "en")])
    assert identify_languages(docs, tied_model, "url", "tag").first()[1:3] == (
        "en",
        pytest.approx(0.8),
    )


def test_filter_keeps_only_accepted_documents_and_preserves_columns(model):
    english_rows = [
        (1, ENGLISH, None, None),
        (1, ENGLISH, None, None),
        (None, ENGLISH, None, None),
    ]
    docs = pages([*english_rows, (1, GERMAN, None, None), (None, None, None, None)])
    assert collect_multiset(
        filter_by_language(docs, model, rule=FusionRule(wanted=["en"]))
    ) == collect_multiset(pages(english_rows))


def test_handles_empty_input_and_empty_training_set(model):
    assert identify_languages(pages([]), model).isEmpty()
    untrained_model = train_language_model(examples([]))
    result = identify_languages(pages([(1, ENGLISH, None, None)]), untrained_model)
    assert result.first() == (1, "und", 1, False)


def test_declared_language_is_read_from_html_element():
    declarations = {
        '<!doctype html><HTML class="x" LANG="de-AT">': "de",
        "<html xml:lang='fr'>": "fr",
        '<html data-lang="it"><p lang="es">': None,
        None: None,
    }
    result = table("html string", zip(declarations)).select(
        declared_language(F.col("html"))
    )
    assert [row[0] for row in result.collect()] == list(declarations.values())
