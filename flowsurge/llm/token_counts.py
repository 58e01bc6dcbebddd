"""Count tokens per document without encoding the full text.

BPE never merges across pre-tokens, and a corpus has far fewer distinct pre-tokens than words. Token
counts are therefore computed once per distinct pre-token, joined to each document's pre-token
frequencies, and summed. The most frequent pre-tokens use a broadcast join, so the shuffle join
handles only a small fraction of the rows and none of the hot keys.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsurge.llm.batches import Columns, batch_column, map_partitions
from flowsurge.llm.documents import select_id_and_text
from flowsurge.llm.pretokens import PretokenSplitter, load_tokenizer, encode_byte_level
from flowsurge.session import materialise_as_parquet

# Maximum size of a broadcast pre-token. Caps the broadcast at 20 MB with the default broadcast_size.
MAX_BROADCAST_BYTES = 64
# A task flushes its partial pre-token counts once the counter reaches this many entries.
MAX_COUNTER_ENTRIES = 500_000

PROFILE_SCHEMA = "struct<frequent_tokens: long, rare: array<struct<pretoken: string, frequency: long>>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_size: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    No tokens are added, and there is no truncation or padding. A special token in the text counts
    as one token. Returns one row per input row, including rows with null or duplicate ids. Null and
    empty texts have zero tokens.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Local path to a byte-level BPE ``tokenizer.json`` file.
        broadcast_size: Maximum number of pre-tokens to broadcast. Does not affect the result.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    splitter = PretokenSplitter(tokenizer)
    texts = select_id_and_text(docs)
    pretoken_stats = materialise_as_parquet(
        _build_pretoken_stats(texts, splitter, tokenizer), "lexicon"
    )
    broadcast_counts = _broadcast_most_frequent(pretoken_stats, broadcast_size)

    def profile_text(text: str) -> tuple[int, list[tuple[str, int]]]:
        get_token_count = broadcast_counts.value.get
        frequent_tokens = 0
        rare_pretokens = []
        for pretoken, frequency in Counter(splitter.split(text)).items():
            if token_count := get_token_count(pretoken):
                frequent_tokens += token_count * frequency
            else:
                rare_pretokens.append((pretoken, frequency))
        return frequent_tokens, rare_pretokens

    profile_col = batch_column(
        lambda batch: list(map(profile_text, batch.to_pylist())), PROFILE_SCHEMA, "text"
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    profiled = texts.select("doc_id", n_bytes, profile_col.alias("profile"))
    row_id = F.monotonically_increasing_id().alias("serial")
    partial_counts = materialise_as_parquet(
        profiled.select(row_id, "doc_id", "n_bytes", "profile.*"), "profiles"
    )
    rare_counts = (
        partial_counts.select("serial", F.inline("rare"))
        .join(pretoken_stats.select("pretoken", "pieces"), "pretoken")
        .groupBy("serial")
        .agg(F.sum(F.col("pieces") * F.col("frequency")).alias("rare_tokens"))
    )
    n_tokens = (F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias(
        "n_tokens"
    )
    return partial_counts.join(rare_counts, "serial", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def _build_pretoken_stats(
    texts: DataFrame, splitter: PretokenSplitter, tokenizer: Tokenizer
) -> DataFrame:
    """Return each distinct ``pretoken`` with its ``occurrences`` and BPE token count (``pieces``)."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(tokenizer.model)

    def count_pretokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = Counter()
        for batch in batches:
            if len(counts) >= MAX_COUNTER_ENTRIES:
                yield {"pretoken": list(counts), "occurrences": list(counts.values())}
                counts.clear()
            for text in batch["text"].to_pylist():
                counts.update(splitter.split(text))
        yield {"pretoken": list(counts), "occurrences": list(counts.values())}

    def count_bpe_tokens(pretokens: pa.Array) -> list[int]:
        return [
            (
                1
                if pretoken in splitter.special_ids
                else len(broadcast_model.value.tokenize(encode_byte_level(pretoken)))
            )
            for pretoken in pretokens.to_pylist()
        ]

    return (
        map_partitions(
            texts.select("text"), count_pretokens, "pretoken string, occurrences long"
        )
        .groupBy("pretoken")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", batch_column(count_bpe_tokens, "long", "pretoken"))
    )


def _broadcast_most_frequent(pretoken_stats: DataFrame, max_entries: int) -> Broadcast:
    """Broadcast the token counts of up to ``max_entries`` of the most frequent short pre-tokens.

    Pre-tokens are selected from a frequency histogram to avoid a global sort.
    """
    bucket_col = F.floor(4 * F.log2("occurrences"))
    short_pretokens = pretoken_stats.filter(
        F.octet_length("pretoken") <= MAX_BROADCAST_BYTES
    )
    top_buckets, total = [], 0
    for bucket, count in sorted(
        short_pretokens.groupBy(bucket_col).count().collect(), reverse=True
    ):
        total += count
        if total <= max_entries:
            top_buckets.append(bucket)
    top_pretokens = (
        short_pretokens.filter(bucket_col.isin(top_buckets))
        .select("pretoken", "pieces")
        .toArrow()
    )
    token_counts = dict(
        zip(top_pretokens["pretoken"].to_pylist(), top_pretokens["pieces"].to_pylist())
    )
    return pretoken_stats.sparkSession.sparkContext.broadcast(token_counts)
