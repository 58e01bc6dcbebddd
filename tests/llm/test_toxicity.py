import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsurge.llm.deobfuscation import (
    CONTEXTS,
    SYMBOLS,
    build_lattice,
    deobfuscate_texts,
)
from flowsurge.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import documents, table, with_conflicting_columns

# These texts and their obfuscated variants are synthetic test data.
NEUTRAL = (
    "you are a good friend and i will see the letter soon what fine day it is".split()
)
INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATION_CASES = {
    "what a 1d10t": "what a idiot",
    "you are $tup!d!": "you are stupid!",
    "the l.o.s.e.r": "the loser",
    "you are a s t u p i d friend": "you are a stupid friend",
    "STUUUUPIIID day": "stupid day",
    "it is stuupid": "it is stupid",
    "the 1 0 $ 3 r": "the loser",
    "see the id​iоt": "see the idiot",
    "fine st*pid letter": "fine stupid letter",
}
BENIGN_TEXTS = ["a good letter, soon!", "it is 1337 and 4.5", "see you.the day", ""]


def labels(rows):
    return with_conflicting_columns(table("doc_id long, toxic int", rows))


def scores(model, texts):
    scored_df = score_toxicity(documents((None, text) for text in texts), model)
    return [row.score for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        words = rng.choices(NEUTRAL, k=rng.choice([2, 5, 20, 200, 2_000]))
        words += rng.choices(INSULTS, k=doc_id % 4 == 0)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    true_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (600, 0), (999, 1)]
    docs_df = documents([*rows, rows[0], (600, None), (None, "fine")])
    return train_toxicity_model(
        docs_df, labels(true_labels + edge_case_labels), max_examples=500
    )


def test_deobfuscation_restores_obfuscated_text_and_preserves_benign_text(model):
    docs_df = documents(enumerate([*OBFUSCATION_CASES, *BENIGN_TEXTS, None]))
    restored = [
        row.restored for row in deobfuscate_texts(docs_df, model.deobfuscator).collect()
    ]
    assert restored == [*OBFUSCATION_CASES.values(), *BENIGN_TEXTS, ""]


@given(stretch=st.text("idot10. *", max_size=6))
@settings(deadline=None, database=None)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def path_cost(path):
        total = sum(arc_cost for _, _, arc_cost in path)
        context = 0
        for symbol in [symbol for output, symbol, _ in path if output] + [0]:
            total += float(model.deobfuscator.costs[context * SYMBOLS + symbol])
            context = (context * SYMBOLS + symbol) % CONTEXTS if symbol else 0
        return total

    paths = [
        (path_cost(path), path) for path in itertools.product(*build_lattice(stretch))
    ]
    min_cost = min(paths)[0]
    best_paths = [path for total, path in paths if total < min_cost + 1e-6]
    assert model.deobfuscator.decode(stretch) in {
        "".join(arc[0] for arc in p) for p in best_paths
    }


def test_insults_are_detected_regardless_of_obfuscation_or_position(model):
    obfuscated = scores(model, OBFUSCATION_CASES)
    plain = scores(model, OBFUSCATION_CASES.values())
    assert obfuscated == plain and min(plain) > 0.5
    long_text = " ".join(NEUTRAL * 5_000)
    trailing_insult, *benign, empty, null = scores(
        model, [f"{long_text} 1d10t", long_text, *BENIGN_TEXTS, None]
    )
    assert trailing_insult > 0.5 > max(benign) and 0 < empty == null < 0.5


def test_model_without_training_data_scores_one_half():
    untrained = train_toxicity_model(documents([]), labels([]))
    assert (
        scores(untrained, ["idiot", None]) == [0.5, 0.5] and scores(untrained, []) == []
    )
