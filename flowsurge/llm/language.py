"""Identify the language of documents by fusing several kinds of evidence with Bayes' rule.

A language's posterior is the product of

- the likelihood of the text under its character trigram model,
- fixed odds if the markup declares it, and if the address has the suffix of a country speaking it,
- its prior on the document's host.

Priors come from what the texts of other documents suggest. They are summed by host, domain and
suffix, and each level is smoothed towards the one above, so a host with few documents borrows from
its relatives. Long texts speak for themselves; the other evidence decides the short ones.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.vectors import evaluate_once, vector_sum
from flowsurge.llm.batches import Columns, batch_column, map_partitions
from flowsurge.llm.documents import row_key, sanitize_text, exclude_rows
from flowsurge.llm.words import character_class, code_points, lower_case
from flowsurge.operators.salting import with_salt, totals_per_salt
from flowsurge.session import materialise_as_parquet

UNDETERMINED = "und"
# Trigrams are hashed into cells. With the limit on languages this bounds the model at 64 MB.
CELL_BITS, MAX_LANGUAGES = 16, 255
NUM_HASH_BUCKETS = 1 << CELL_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The shares of a text that are expected to be quoted from other languages, and to be noise.
FOREIGN_SHARE, NOISE_SHARE = 0.03, 0.02

# Country suffixes by the language that prevails under them.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]{0,253})"
DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|^[^.]*)$"
SUFFIX_PATTERN = r"\.([^.]+)$"
HTML_LANG_PATTERN = r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?([a-z]{2,3})\b"""
URL_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class FusionRule:
    """How much each kind of evidence counts, and which documents are accepted.

    Attributes:
        declared_odds: How many times likelier the markup declares a language if it is the true one.
        suffix_odds: The same for a country suffix.
        smoothing: The number of documents that the level above is worth in a prior.
        min_confidence: The posterior that an accepted document's language needs.
        wanted: The languages to accept; by default all that the model knows.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 5.0
    min_confidence: float = 0.6
    wanted: Collection[str] | None = None


@dataclass(frozen=True)
class LanguageModel:
    """For each of the ``languages``, the log probability of each trigram cell.

    The first is ``UNDETERMINED``, which finds all cells equally likely. It wins on texts that
    resemble none of the others.
    """

    languages: list[str]
    log_chances: np.ndarray

    def likelihoods(self, texts: pa.Array) -> list[np.ndarray | None]:
        """Each text's likelihood by language, scaled to sum to 1; ``None`` without letters."""
        cells, bounds = _hash_trigrams(texts)
        lettered = np.flatnonzero(np.diff(bounds))
        sums = [
            np.add.reduceat(row.take(cells), bounds[lettered], dtype=float)
            for row in self.log_chances
        ]
        # Each letter lies in three trigrams, but is only one piece of evidence.
        scaled = np.exp((sums - np.max(sums, axis=0)) / 3)
        by_text = dict(zip(lettered.tolist(), (scaled / scaled.sum(axis=0)).T))
        return [by_text.get(index) for index in range(len(texts))]


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Count the trigrams of every ``text`` by its ``lang``. Rows without a language are ignored.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES``.
    """
    labelled = examples.select("lang", sanitize_text().alias("text"))
    labelled = labelled.filter(~F.col("lang").isin("", UNDETERMINED))
    known = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(known) > MAX_LANGUAGES:
        raise ValueError(f"Cannot tell more than {MAX_LANGUAGES} languages apart")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(known) * NUM_HASH_BUCKETS, np.int64)
        for batch in batches:
            cells, bounds = _hash_trigrams(batch["text"])
            firsts = [
                known.index(language) * NUM_HASH_BUCKETS
                for language in batch["lang"].to_pylist()
            ]
            np.add.at(counts, np.repeat(firsts, np.diff(bounds)) + cells, 1)
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial = map_partitions(labelled, count, "cell long, count long")
    totals = partial.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(known), NUM_HASH_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # A language with few examples has seen few of its trigrams, so it keeps more room for others.
    kinds = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    own = (counts + kinds / NUM_HASH_BUCKETS) / (
        counts.sum(axis=1, keepdims=True) + kinds
    )
    background = (
        FOREIGN_SHARE * own.sum(axis=0) / max(len(known), 1)
        + NOISE_SHARE / NUM_HASH_BUCKETS
    )
    chances = [
        np.full(NUM_HASH_BUCKETS, 1 / NUM_HASH_BUCKETS),
        *((1 - FOREIGN_SHARE - NOISE_SHARE) * own + background),
    ]
    return LanguageModel([UNDETERMINED, *known], np.log(chances).astype(np.float32))


def declared_language(html: Column) -> Column:
    """The language that a page's ``html`` element declares; null if it declares none."""
    return F.nullif(F.lower(F.regexp_extract(html, HTML_LANG_PATTERN, 1)), F.lit(""))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    address: str | None = None,
    declared: str | None = None,
    rule: FusionRule = FusionRule(),
) -> DataFrame:
    """Each document's ``doc_id``, ``language``, ``confidence`` and whether it is ``accepted``.

    A text without letters, null included, is ``UNDETERMINED`` with confidence 0. That language is
    never accepted. Ties go to the language that the model lists first. A null declaration is no
    evidence, and documents without an address count as one host. Every input row gives one row and
    has one vote in the priors, also if its id is null or repeated.

    Args:
        docs: Rows of ``doc_id`` and ``text``.
        model: The languages to choose from.
        address: The column that holds a URL or a host name, if there is one.
        declared: The column that holds a language tag such as ``de-AT``, if there is one.
        rule: How the evidence is weighed.
    """
    judged = _classify_documents(docs, model, address, declared, rule)
    return judged.select("row.doc_id", "language", "confidence", "accepted")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    address: str | None = None,
    declared: str | None = None,
    rule: FusionRule = FusionRule(),
) -> DataFrame:
    """The documents, with all their columns, that :func:`identify_languages` accepts."""
    rejected = (
        _classify_documents(docs, model, address, declared, rule)
        .filter("not accepted")
        .select("row")
    )
    return exclude_rows(docs, materialise_as_parquet(rejected.distinct(), "rejected"))


def _classify_documents(
    docs: DataFrame,
    model: LanguageModel,
    address: str | None,
    declared: str | None,
    rule: FusionRule,
) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    url, tag = (
        F.lower(sanitize_text(name)) if name else F.lit("")
        for name in (address, declared)
    )
    host = F.regexp_extract(url, HOST_PATTERN, 1)

    def votes(texts: pa.Array) -> list[np.ndarray | None]:
        return shared.value.likelihoods(texts)

    evidence = docs.select(
        row_key(),
        host.alias("host"),
        F.regexp_extract(host, DOMAIN_PATTERN, 1).alias("domain"),
        F.regexp_extract(host, SUFFIX_PATTERN, 1).alias("suffix"),
        F.regexp_extract(tag, "^[a-z]*", 0).alias("declared"),
        batch_column(votes, "array<double>", sanitize_text()).alias("votes"),
    )
    weighed = _with_prior(
        materialise_as_parquet(evidence, "evidence"),
        len(model.languages),
        rule.smoothing,
    )

    languages = F.lit(model.languages)
    countries = [
        (code, name)
        for name, codes in COUNTRY_SUFFIXES.items()
        for code in codes.split()
    ]
    spoken = F.create_map(*(F.lit(value) for country in countries for value in country))

    def fused(prior: Column, index: Column) -> Column:
        name = languages[index]
        declares = F.when(name == F.col("declared"), rule.declared_odds).otherwise(1)
        suggests = F.when(name == spoken[F.col("suffix")], rule.suffix_odds).otherwise(
            1
        )
        return prior * F.col("votes")[index] * declares * suggests

    # As the output of a generator, the posterior is computed once however often it is used.
    posterior = F.explode(F.array(_normalise_weights(F.transform("prior", fused))))
    best = F.array_max("posterior")
    is_sure = F.col("confidence") >= rule.min_confidence
    winner = F.get(languages, F.array_position("posterior", best).cast("int") - 1)
    wanted = [
        name
        for name in model.languages[1:]
        if rule.wanted is None or name in rule.wanted
    ]
    return (
        weighed.select("row", posterior.alias("posterior"))
        .withColumn("language", F.coalesce(winner, F.lit(UNDETERMINED)))
        .withColumn("confidence", F.coalesce(best, F.lit(0.0)))
        .withColumn("accepted", F.col("language").isin(wanted) & is_sure)
    )


def _with_prior(evidence: DataFrame, languages: int, smoothing: float) -> DataFrame:
    """Add each document's ``prior``, from the ``votes`` of the other documents."""
    votes = {f"votes_{index}": F.col("votes")[index] for index in range(languages)}
    corpus = [
        total or 0.0 for total in evidence.agg(*map(F.sum, votes.values())).first()
    ]
    weighed = parts = with_salt(evidence, "row")
    for level in URL_LEVELS:
        totals = totals_per_salt(parts, [level], F.sum, **votes)
        totals = totals.select(level, "salt", F.array(*votes).alias(f"in_{level}"))
        weighed = weighed.join(totals, [level, "salt"])

    def smoothed(above: Column, counts: Column) -> Column:
        return _normalise_weights(
            F.zip_with(counts, above, lambda seen, prior: seen + smoothing * prior)
        )

    # Each level leaves out the one below, so that no vote counts twice and none for its own text.
    tallies = [F.lit(corpus), *(f"in_{level}" for level in URL_LEVELS), "votes"]
    others = [
        F.zip_with(above, below, lambda both, own: F.greatest(both - own, F.lit(0.0)))
        for above, below in zip(tallies, tallies[1:])
    ]
    uniform = F.lit([1 / languages] * languages).cast("array<double>")
    return weighed.withColumn("prior", F.aggregate(F.array(*others), uniform, smoothed))


def _normalise_weights(weights: Column) -> Column:
    def divided(values: Column) -> Column:
        return evaluate_once(
            vector_sum(values),
            lambda total: F.transform(values, lambda one: one / total),
        )

    return evaluate_once(weights, divided)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each letter with its two neighbours, and where each text's letters begin."""
    codes, offsets = code_points(lower_case(texts))
    is_letter = character_class("isalpha")[codes]
    letters = codes * is_letter
    hashes = np.zeros_like(letters)
    for shift in (1, 0, -1):
        hashes = (hashes + np.roll(letters, shift)) * HASH_MULTIPLIER
    positions = np.flatnonzero(is_letter)
    return hashes[positions] >> (32 - CELL_BITS), np.searchsorted(positions, offsets)
