"""Detect and redact credentials, including multi-part credentials.

A short password, username, random-looking string or service address is harmless on its own. Such a
*weak* match is reported only if an interval join finds a complementary match nearby in the same
scope: identifiers and endpoints require a secret, and a secret requires either of those. Scopes
are delimited by blank lines and section headers like ``[default]``.

Only built-in Spark functions are used. Detection shuffles only the matches.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.vectors import evaluate_once
from flowsurge.llm.documents import (
    select_row_key_and_text,
    pack_documents,
    row_key,
    sanitize_text,
)
from flowsurge.session import materialise_as_parquet

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
DIVIDER = "divider"


class CredentialPattern(NamedTuple):
    """A regex detection rule. Its matches are leftmost and non-overlapping.

    Attributes:
        kind: The label reported for each match.
        role: The credential component that a match represents.
        pattern: A Java regular expression. The reported span is the full match.
        value_group: The capture group at the end of the match that contains the value to redact.
        min_length: The minimum value length. Matches with a shorter value are dropped.
        clue: A prefilter regex that every match contains. It starts with a rare character, so it
            rejects most texts much faster than ``pattern`` would.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    clue: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_BASE64 = "[A-Za-z0-9+/_-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{1,252}[A-Za-z0-9](?::[0-9]{2,5})?"
_SERVICES = "amqps?|ftps?|ldaps?|mongodb|mysql|postgres(?:ql)?|rediss?|smtps?|ssh"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("A-Z", "a-z", "0-9")
)
_OPERATOR_AFTER_KEYWORD = (
    r"""[:=](?<=(?:(?i:pass|wd|word|secret|token|key)["']?\x20{0,7}|\x20{8})[:=])"""
)
_DIGIT_IN_RUN = f"[0-9](?:{_BASE64}{{12}}|(?<={_BASE64}{{12}}))"

# Always reported, regardless of context.
STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE}+)",
        value_group=2,
        min_length=12,
        clue=_OPERATOR_AFTER_KEYWORD,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}"),
)
# Reported only when a complementary match is nearby.
WEAK_PATTERNS = (
    CredentialPattern(
        "password",
        SECRET,
        rf"(?i)(?:(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}+(?!{_VALUE}{{12}})"
        rf"""|(?:pwd|pass(?<![a-z]pass)){_ASSIGNMENT})([^\s"',;]{{4,}})""",
        value_group=1,
        clue=_OPERATOR_AFTER_KEYWORD,
    ),
    CredentialPattern(
        "login", SECRET, r"://([^\s:/@]{1,128}:[^\s/@]{1,128})(?=@)", value_group=1
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        f"(?<!{_BASE64})(?={_BASE64}{{24}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}++={{0,2}}",
        clue=_DIGIT_IN_RUN,
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        r"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id)"
        rf"""{_ASSIGNMENT}([^\s"',;]{{2,}})""",
        value_group=1,
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z]{{2,16}}://)?"
        rf"|(?:{_SERVICES})://(?![^\s/@]*+@)"
        r"|https?://(?=api[.-])"
        rf"|@(?<=://[^\s/@]{{1,257}}@))({_HOST})",
        value_group=1,
    ),
)
SCOPE_DIVIDER = CredentialPattern(
    "divider", DIVIDER, r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\](?=\r?\n))"
)

KINDS = [pattern.kind for pattern in (*STRONG_PATTERNS, *WEAK_PATTERNS)]
STRONG_KINDS = KINDS[: len(STRONG_PATTERNS)]
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
UTF32_BYTES = 4


def find_credentials(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each document's ``doc_id`` and credential ``spans`` (``kind``, ``start``, ``end``).

    Offsets are zero-based, measured in code points and end-exclusive. Spans of different kinds may
    overlap. They are sorted by start, then by ``KINDS`` order. There is one output row per input
    row, even for null or duplicate ids. Null and empty texts have no spans.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        max_distance: The maximum number of characters between two parts of one credential.
    """
    kind_order = F.array_position(F.lit(KINDS), F.col("kind")).alias("order")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_order, "kind", "end"))
    )
    spans = F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
    ).cast(SPANS_SCHEMA)
    spans_df = materialise_as_parquet(
        _find_reportable_matches(docs, max_distance)
        .groupBy("row")
        .agg(spans.alias("spans")),
        "spans",
    )
    return (
        docs.select(row_key())
        .join(spans_df, "row", "left")
        .select(
            "row.doc_id",
            F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
        )
    )


def redact_credentials(
    docs: DataFrame, max_distance: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each detected credential value in ``text`` with ``mask``.

    The key in ``password=...`` is preserved. Overlapping or adjacent values are merged into one
    mask. No rows are dropped. Other columns and texts without credentials, including nulls, are
    unchanged.
    """
    window = Window.partitionBy("row").orderBy("value_start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_span = F.col("covered").isNull() | (
        F.col("value_start") > F.col("covered")
    )
    unmasked_start = F.coalesce("covered", F.lit(0))
    unmasked_range = F.struct(
        unmasked_start.alias("start"), F.col("value_start").alias("end")
    )
    ranges_df = (
        _find_reportable_matches(docs, max_distance)
        .withColumn("covered", prev_max_end)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_span, unmasked_range))),
            F.max("end"),
        )
        .toDF("row", "kept", "rest")
    )
    text = sanitize_text("doc.text")
    tail_range = F.struct(
        F.col("rest").alias("start"), F.length(text).cast("long").alias("end")
    )
    segments = _pieces(text, F.array_append("kept", tail_range))
    redacted = F.when(F.col("rest").isNotNull(), F.array_join(segments, mask))
    return (
        pack_documents(docs)
        .join(materialise_as_parquet(ranges_df, "cuts"), "row", "left")
        .select(
            F.col("doc")
            .withField("text", F.coalesce(redacted, "doc.text"))
            .alias("doc")
        )
        .select("doc.*")
    )


def _pieces(text: Column, ranges: Column) -> Column:
    """Extract the substring for each ``start``/``end`` range, in time linear in the text length.

    ``substring`` rescans UTF-8 text from the start for every range, so this slices UTF-32 instead.
    """

    def slice_range(utf32: Column, start: Column, end: Column) -> Column:
        byte_start = start * UTF32_BYTES + 1
        byte_length = (end - start) * UTF32_BYTES
        byte_slice = F.substring(utf32, byte_start.cast("int"), byte_length.cast("int"))
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")

    def slice_ranges(utf32: Column) -> Column:
        return F.transform(
            ranges, lambda span: slice_range(utf32, span.start, span.end)
        )

    return evaluate_once(F.encode(text, "UTF-32"), slice_ranges)


def _find_reportable_matches(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return all strong matches, plus weak matches that have a complementary match nearby."""
    if max_distance < 1:
        raise ValueError("The reach must be at least one character")
    matches_df = _locate_matches(_search_patterns(select_row_key_and_text(docs)))
    scope_id = F.count_if(F.col("role") == DIVIDER).over(
        Window.partitionBy("row").orderBy("start")
    )
    scoped_df = materialise_as_parquet(
        matches_df.withColumn("scope", scope_id).filter(F.col("role") != DIVIDER),
        "parts",
    )
    is_strong = F.col("kind").isin(STRONG_KINDS)

    def explode_into_bins(df: DataFrame, margin: int) -> DataFrame:
        """Emit one row for each ``max_distance``-character bin within ``margin`` of a match."""
        bounds = F.col("start") - margin, F.col("end") + margin
        bins = F.sequence(*(F.floor(bound / max_distance) for bound in bounds))
        return df.withColumn("stretch", F.explode(bins))

    gap = F.greatest("weak.start", "other.start") - F.least("weak.end", "other.end")
    join_conditions = [
        *(
            F.col(f"weak.{key}") == F.col(f"other.{key}")
            for key in ("row", "scope", "stretch")
        ),
        (F.col("weak.role") == SECRET) != (F.col("other.role") == SECRET),
        gap.between(0, max_distance),
    ]
    confirmed_weak_df = (
        explode_into_bins(scoped_df.filter(~is_strong), max_distance)
        .alias("weak")
        .join(
            explode_into_bins(scoped_df, 0).alias("other"), join_conditions, "left_semi"
        )
    )
    return scoped_df.filter(is_strong).unionByName(
        confirmed_weak_df.drop("stretch").distinct()
    )


def _search_patterns(texts_df: DataFrame) -> DataFrame:
    """Return one row per text and matching pattern, with the pattern's fields and ``matches``.

    Patterns that only matter near a secret are evaluated only on texts that contain one.
    """
    primary_patterns = [
        *STRONG_PATTERNS,
        *(pattern for pattern in WEAK_PATTERNS if pattern.role == SECRET),
    ]
    context_patterns = [
        pattern
        for pattern in (*WEAK_PATTERNS, SCOPE_DIVIDER)
        if pattern not in primary_patterns
    ]
    results = F.col("found")
    secrets = [
        results[index].matches
        for index, pattern in enumerate(primary_patterns)
        if pattern.role == SECRET
    ]
    with_context = F.when(
        sum(map(F.size, secrets)) > 0,
        F.concat(results, _extract_matches(context_patterns)),
    )
    return (
        texts_df.withColumn("found", _extract_matches(primary_patterns))
        .select("row", "text", F.inline(with_context.otherwise(results)))
        .filter(F.size("matches") > 0)
    )


def _locate_matches(matches_df: DataFrame) -> DataFrame:
    """Return one row per match with ``kind``, ``role``, ``start``, ``value_start`` and ``end``.

    Spark does not return match offsets, so they are computed as a running sum of match and gap
    lengths.
    """
    pattern = F.col("pattern")
    lengths = F.arrays_zip(
        _text_lengths(F.split("text", pattern)).alias("gap"),
        _text_lengths(F.col("matches")).alias("length"),
        _text_lengths(
            F.regexp_extract_all("text", pattern, F.col("value_group"))
        ).alias("value"),
    )
    window = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.col("end")
    return (
        matches_df.select("row", "kind", "role", "min_length", F.posexplode(lengths))
        .select("row", "kind", "role", "min_length", "pos", "col.*")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(window))
        .filter(F.col("value") >= F.col("min_length"))
        .withColumns(
            {"start": end - F.col("length"), "value_start": end - F.col("value")}
        )
        .select("row", "kind", "role", "start", "value_start", "end")
    )


def _extract_matches(patterns: Sequence[CredentialPattern]) -> Column:
    def build_match_struct(pattern: CredentialPattern) -> Column:
        fields = [F.lit(value).alias(name) for name, value in pattern._asdict().items()]
        prefiltered = F.when(
            F.col("text").rlike(pattern.clue), F.col("text")
        ).otherwise("")
        matches = F.regexp_extract_all(
            prefiltered if pattern.clue else "text", F.lit(pattern.pattern), 0
        )
        return F.struct(*fields, matches.alias("matches"))

    return F.array(*map(build_match_struct, patterns))


def _text_lengths(texts: Column) -> Column:
    return F.transform(texts, lambda text: F.length(text))
