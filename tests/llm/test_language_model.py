import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from maltmatch.llm import ngram_counts, reports
from maltmatch.llm.language_model import InterpolatedModel, fit_mixture_weights
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.brute_force import NgramModel, tokenize
from tests.llm.odd_texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def generate_markov_text(seed: int) -> str:
    """Generate text in which each word is usually determined by the previous word."""
    rng, words = random.Random(seed), [seed % 12]
    for _ in range(40):
        words.append((words[-1] + 5) % 12 if rng.random() < 0.7 else rng.randrange(12))
    return " ".join(f"w{word}" for word in words)


def test_scores_match_brute_force_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_markov_text, range(30)),
        generate_text(5, 9000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 100, 100, None]
    docs = add_conflicting_columns(documents(spark, texts, ids), "training", "block")
    model = InterpolatedModel.fit(docs, training=F.col("doc_id") % 3 != 0)

    reference = NgramModel(
        [text for i, text in zip(ids, texts) if i and i % 3], order=3
    )
    uniform_prob = 1 / (reference.types + 1)

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        events = reference.events(text)
        tokens = tokenize(text)
        interpolated = [
            model.weights[bucket, : len(probs) + 1] @ [uniform_prob, *probs]
            for bucket, probs in events
        ]
        counts = (
            len(tokens),
            sum(reference.counts[token,] > 0 for token in tokens),
            reference.contexts[()],
        )
        scores = reference.base_score(text), sum(map(math.log10, interpolated))
        return doc_id, not (doc_id and doc_id % 3), *counts, *scores

    assert_same_rows(
        model.scores().drop("perplexity"), list(map(build_expected_row, ids, texts))
    )
    # Only observed contexts get weight, so every mixture is a valid probability distribution.
    component_counts = {
        bucket: len(probs) + 1
        for text in texts
        for bucket, probs in reference.events(text)
    }
    np.testing.assert_allclose(
        [model.weights[bucket, :n].sum() for bucket, n in component_counts.items()], 1
    )


def test_weights_match_leave_one_out_estimate(spark):
    texts = [generate_markov_text(seed) for seed in range(40)]
    model = InterpolatedModel.fit(documents(spark, texts), F.lit(True), order=2)
    events = defaultdict(list)
    for index, text in enumerate(texts):
        for bucket, probs in NgramModel(texts[:index] + texts[index + 1 :], 2).events(
            text
        ):
            events[bucket].append([model.corpus.totals.uniform, *probs])
    bucket = max(events, key=lambda key: len(events[key]))
    expected = fit_mixture_weights(
        np.array(events[bucket]).T, np.ones(len(events[bucket]))
    )
    np.testing.assert_allclose(model.weights[bucket], expected, atol=0.03)
    assert 0.7 < model.weights[bucket, 2] < 0.99


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    weights = fit_mixture_weights(
        components, 1e6 * (np.array([0.25, 0.75]) @ components)
    )
    np.testing.assert_allclose(weights, [0.25, 0.75], atol=1e-3)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = to_pandas(reports.language_model_scores(spark, sample_dir))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 1 for i in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9 and (
        held_out.score < 0
    ).all()


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_empty_training_set_gives_every_token_probability_one(spark, texts):
    scores = InterpolatedModel.fit(
        documents(spark, texts), F.lit(False), order=1
    ).scores()
    assert_same_rows(scores, [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(texts))
