import itertools
import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowsurge.llm.automaton import TokenAutomaton
from flowsurge.llm.bpe import BpeCodec
from flowsurge.llm.pretokens import BYTE_LEVEL_ALPHABET, load_tokenizer
from flowsurge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from flowsurge.llm.token_counts import count_tokens
from tests.llm.corpora import collect_multiset, documents, random_words, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  theirs,\r\n\r\nthey'LL say:   1234.5%  ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w>",
    "ΟΔΟΣ İstanbul STRAẞE café Å ﬁn 한국어 가 日本語 👩‍👩‍👧",
    "\x00\x1c\x1f\x85\xa0 ᠎​ 　﻿ x",
    "Ɤ \U00010d50 \U000323b0 ạ᷶",
    "a" * 20_001 + " " + "ab" * 5_000 + "!" * 999,
    " ".join(random_words(1, 40_000)),
]


def random_unicode_texts(count):
    rng = random.Random(7)
    code_points = [*range(0x20, 0x7F)] * 2_000 + [
        *range(0xD800),
        *range(0xE000, 0x1FB00),
    ]
    return [
        "".join(map(chr, rng.choices(code_points, k=rng.randint(1, 40))))
        for _ in range(count)
    ]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_bpe_merges(word, merges):
    tokens = list(word)
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = ["".join(merge)]
    return tokens


@given(st.randoms(use_true_random=True), st.text("ab", min_size=1, max_size=9))
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_produces_and_accepts_only_canonical_bpe_tokenization(rng, word):
    vocabulary = {char: token_id for token_id, char in enumerate(BYTE_LEVEL_ALPHABET)}
    merges, subwords = [], ["a", "b"]
    for _ in range(12):
        merge = rng.choice(subwords), rng.choice(subwords)
        if "".join(merge) not in subwords and len("".join(merge)) < 7:
            merges.append(merge)
            subwords.append("".join(merge))
            vocabulary[subwords[-1]] = len(vocabulary)
    automaton = TokenAutomaton(vocabulary, merges)
    expected_ids = [vocabulary[token] for token in apply_bpe_merges(word, merges)]
    assert automaton.encode(word.encode()) == expected_ids
    for separators in itertools.product(["", " "], repeat=len(word)):
        pieces = "".join(map("".join, zip(word, separators))).split()
        token_ids = [vocabulary.get(piece, -1) for piece in pieces]
        assert automaton.accepts(token_ids) == (token_ids == expected_ids)


def test_automaton_rejects_out_of_order_merges():
    vocabulary = {
        token: i for i, token in enumerate([*BYTE_LEVEL_ALPHABET, "ab", "abc"])
    }
    with pytest.raises(ValueError, match="Merge 0"):
        TokenAutomaton(vocabulary, [("ab", "c"), ("a", "b")])


def test_load_tokenizer_rejects_unsupported_config(tmp_path):
    spec = json.loads(load_tokenizer(tokenizer_path(BYTE_TOKENIZER)).to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="add_prefix_space"):
        load_tokenizer(tmp_path / "other.json")


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    codec = BpeCodec(spark, tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", *random_unicode_texts(3_000)]
    docs_df = documents((None, text) for text in texts)
    rows = codec.decode(codec.encode(docs_df)).collect()
    assert [row.text for row in rows] == texts
    assert codec.round_trip(docs_df).drop("token_bytes").collect() == rows
    for row in rows:
        assert row.token_ids == reference_token_ids(tokenizer, row.text)
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)
        assert name != BYTE_TOKENIZER or row.decoded == (row.text or "")

    invalid_ids_df = table(
        "token_ids array<int>", [(None,), ([64, None, -3, 10**9, 127],)]
    )
    decoded = [row.decoded for row in codec.decode(invalid_ids_df).collect()]
    assert decoded == ["", tokenizer.decode([64, 127])]
    assert codec.decode(codec.encode(documents([]))).isEmpty()


@pytest.mark.parametrize(
    ("name", "broadcast_size"),
    [(BYTE_TOKENIZER, 0), (BYTE_TOKENIZER, 200), (WORD_TOKENIZER, 10**6)],
)
def test_token_counts_match_reference_for_any_broadcast_size(name, broadcast_size):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = [*enumerate([*EDGE_CASE_TEXTS, *random_unicode_texts(500)])]
    rows += [(3, EDGE_CASE_TEXTS[3]), (3, "x"), (None, "y z")]
    counts_df = count_tokens(documents(rows), tokenizer_path(name), broadcast_size)
    assert collect_multiset(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in rows
    )


def test_count_tokens_handles_empty_input():
    assert count_tokens(documents([]), tokenizer_path(BYTE_TOKENIZER)).isEmpty()
