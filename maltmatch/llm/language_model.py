"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. Mixture weights are bucketed by the length and frequency of the longest context
seen in training. They are fitted with expectation-maximisation (EM) on leave-one-out estimates:
each training document is held out in turn by subtracting its own n-grams from the counts.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.ngram_counts import TokenBlock, CountedCorpus, TrainingTotals
from maltmatch.workspace import materialize

MAX_ORDER = 4

# Number of buckets per context length. Context counts are bucketed by their base-2 logarithm.
_FREQUENCY_BUCKETS = 64

# Held-out estimates are quantized to half-bit steps to bound the size of their histogram.
_LEVELS_PER_BIT = 2
_LEVELS = 128


@dataclass(frozen=True)
class InterpolatedModel:
    """Corpus n-gram counts, with per-bucket weights for the uniform component and each order."""

    corpus: CountedCorpus
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, training: Column, order: int = 3
    ) -> "InterpolatedModel":
        """Fit the model on all n-grams in the rows of ``docs`` where ``training`` is true."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
        corpus = CountedCorpus.of(docs, training, order)
        count_estimates = functools.partial(
            _count_held_out_estimates, totals=corpus.totals
        )
        histogram = corpus.map_blocks(
            count_estimates, "bucket long, cell long, tokens long"
        )
        histogram = histogram.groupBy("bucket", "cell").agg(
            F.sum("tokens").alias("tokens")
        )
        uniform_prob = corpus.totals.uniform

        def fit_bucket(group: pa.Table) -> pa.Table:
            group, bucket = group.sort_by("cell"), group["bucket"][0].as_py()
            levels = np.unravel_index(group["cell"].to_numpy(), (_LEVELS,) * order)
            probs = [
                np.full(len(group), uniform_prob),
                *map(_dequantize_probability, levels),
            ][: _count_components(bucket)]
            mixture = fit_mixture_weights(np.array(probs), group["tokens"].to_numpy())
            return pa.table({"bucket": [bucket], "mixture": [mixture]})

        weights = np.zeros((order * _FREQUENCY_BUCKETS, order + 1))
        for bucket, row in enumerate(weights):
            row[: _count_components(bucket)] = 1 / _count_components(bucket)
        mixtures = histogram.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket long, mixture array<double>"
        )
        for bucket, mixture in materialize(mixtures).collect():
            weights[bucket, : len(mixture)] = mixture
        return cls(corpus, weights)

    def scores(self) -> DataFrame:
        """Return one row of scores per corpus row, covering both training and held-out rows.

        Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended.
        ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram
        model with add-half smoothing. All out-of-vocabulary words share one additional type.
        ``n_known`` is the number of tokens seen in training.

        A null text is treated as empty and has only the end token. A row with a null training
        condition is ``held_out``. Duplicate rows are each counted and scored, ids may be null, and
        other columns are ignored. Without training rows every token has probability 1, and an
        empty input gives an empty result. Long texts are never truncated.
        """
        score_block = functools.partial(
            _score_block, totals=self.corpus.totals, weights=self.weights
        )
        scores = self.corpus.map_blocks(
            score_block,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double",
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def fit_mixture_weights(
    component_probs: np.ndarray,
    token_counts: np.ndarray,
    tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> np.ndarray:
    """Fit one weight per row of ``component_probs`` by EM, weighting columns by ``token_counts``.

    Each component gets a pseudocount of one token so that no weight drops to zero.
    """
    weights = np.full(len(component_probs), 1 / len(component_probs))
    for _ in range(max_iterations):
        expected_counts = (
            weights * (component_probs @ (token_counts / (weights @ component_probs)))
            + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights


def _count_components(bucket: int) -> int:
    """Count a bucket's mixture components: uniform, plus each order whose context was seen."""
    context_length, frequency_bucket = divmod(bucket, _FREQUENCY_BUCKETS)
    return 1 + context_length + (frequency_bucket > 0)


def _compute_mle_estimates(
    block: TokenBlock,
    counts_by_order: list[np.ndarray],
    n_tokens: np.ndarray | int,
    n_docs: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order."""
    buckets = np.zeros(len(counts_by_order[0]), np.int64)
    estimates = []
    context_counts = np.broadcast_to(n_tokens, buckets.shape)
    for context_length, counts in enumerate(counts_by_order):
        estimates.append(counts / np.maximum(context_counts, 1))
        np.copyto(
            buckets,
            context_length * _FREQUENCY_BUCKETS + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        # Every word is followed by a token, so a context's count equals its count as an n-gram.
        context_counts = block.preceding(counts, n_docs)
    return buckets, estimates


def _quantize_probability(probability: np.ndarray) -> np.ndarray:
    bits = -np.log2(
        probability, out=np.full(len(probability), -np.inf), where=probability > 0
    )
    return np.rint(bits * _LEVELS_PER_BIT).clip(0, _LEVELS - 1).astype(np.int64)


def _dequantize_probability(level: np.ndarray) -> np.ndarray:
    return np.where(level < _LEVELS - 1, 2.0 ** (-level / _LEVELS_PER_BIT), 0.0)


def _count_held_out_estimates(
    block: TokenBlock, answers: list[np.ndarray], totals: TrainingTotals
) -> pa.Table:
    """Count training tokens by bucket and combination of quantized leave-one-out estimates."""
    other_doc_counts = [
        ngrams.spread(distinct_counts) - ngrams.uses_in_own_text(block.lengths)
        for ngrams, distinct_counts in zip(
            block.ngrams(len(answers)), answers, strict=True
        )
    ]
    other_doc_tokens = totals.tokens - np.repeat(block.lengths, block.lengths)
    cells, estimates = _compute_mle_estimates(
        block, other_doc_counts, other_doc_tokens, totals.documents - 1
    )
    for estimate in estimates:
        cells = cells * _LEVELS + _quantize_probability(estimate)
    distinct_cells, token_counts = np.unique(
        cells[np.repeat(block.training, block.lengths)], return_counts=True
    )
    buckets, cells = np.divmod(distinct_cells, _LEVELS ** len(estimates))
    return pa.table({"bucket": buckets, "cell": cells, "tokens": token_counts})


def _score_block(
    block: TokenBlock,
    answers: list[np.ndarray],
    totals: TrainingTotals,
    weights: np.ndarray,
) -> pa.Table:
    ngrams_by_order = block.ngrams(len(answers))
    counts = [
        ngrams.spread(distinct_counts)
        for ngrams, distinct_counts in zip(ngrams_by_order, answers, strict=True)
    ]
    buckets, estimates = _compute_mle_estimates(
        block, counts, totals.tokens, totals.documents
    )
    components = enumerate([totals.uniform, *estimates])
    interpolated_probs = sum(
        weights[:, component][buckets] * estimate for component, estimate in components
    )
    unigram_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.types + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), totals.tokens, np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
        }
    )
