"""Quality filtering by weak supervision.

Each labeling rule votes for a document, votes against it, or abstains. No labels are needed: rule
accuracies are estimated from their agreement across the corpus (Dawid and Skene, 1979). Documents
are filtered on their posterior probability of being good, so one noisy rule cannot reject them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import (
    expand_sizes,
    apply_text_udf,
    find_runs,
    to_struct_array,
)
from maltmatch.llm.documents import to_keyed_texts, with_struct_fields
from maltmatch.llm.words import NON_SPACE_TABLE, TokenizedWords
from maltmatch.workspace import materialize

# Limits the label model's training input to at most 3 ** MAX_RULES distinct vote patterns.
MAX_RULES = 12

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words inside a three-word phrase that the text has more than once",
    "n_lines": "lines that hold a word",
    "n_ended_lines": "lines that end as a sentence does",
    "n_plain_words": "words of letters, with no more than ordinary punctuation",
    "n_short_words": "words of up to three small letters, as most function words are",
    "n_capital_words": "words with two capitals or more and no small letter",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
}

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…。！？]["'”’»)]*\s*$"""
_WORD_PATTERNS = {
    "n_plain_words": r"""^["'“‘«(¿¡]?\pL[\pL\pM'’-]*["'”’»)]?[.,;:!?]?["'”’»)]? $""",
    "n_short_words": r"^\p{Ll}{1,3}[.,]? $",
    "n_capital_words": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
}


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates over :data:`SIGNALS`. The rule abstains if neither is true."""

    name: str
    against: str
    in_favor: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.against), -1).when(F.expr(self.in_favor), 1).otherwise(0)
        )


DEFAULT_RULES = (
    LabelingRule("length", "n_words < 50", "n_words >= 100"),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabelingRule(
        "function_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    LabelingRule(
        "capitals", "n_capital_words > 0.3 * n_words", "n_capital_words < 0.1 * n_words"
    ),
    LabelingRule(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines > 0.8 * n_lines",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    LabelingRule(
        "dominant_word",
        "top_word_count > 0.2 * n_words + 2",
        "top_word_count < 0.12 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on both classes."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        vote_weights = _compute_vote_log_odds(
            np.array(self.accuracy_on_good), np.array(self.accuracy_on_bad)
        )
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, pos_weight, neg_weight in zip(self.rules, *vote_weights, strict=True):
            log_odds += F.get(
                F.lit([float(neg_weight), 0.0, float(pos_weight)]), rule.vote() + 1
            )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the :data:`SIGNALS`, ``votes``, ``quality`` and ``accepted`` per row.

    ``accepted`` is true if the posterior ``quality`` is at least ``threshold``. Null text is
    treated as empty, and text without words has quality 0. Duplicate rows and rows with null ids
    are preserved, other columns are ignored, and empty input gives an empty result. Long texts are
    not truncated, and only their signals leave the task.
    """
    signals = materialize(with_signals(to_keyed_texts(docs)).drop("text"))
    model = fit_label_model(signals, rules)
    quality = F.when(F.col("n_words") > 0, model.probability()).otherwise(0.0)
    scored = signals.select(
        "doc.doc_id", *SIGNALS, _build_votes_column(rules), quality.alias("quality")
    )
    return scored.withColumn("accepted", F.col("quality") >= threshold)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the :data:`SIGNALS` columns, computed over each row's full ``text``."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_struct_fields(docs, apply_text_udf(_measure, schema, F.col("text")))


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabelingRule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from the signals of all documents, keyed by ``doc``.

    Spark aggregates the corpus to a count per vote pattern. Texts are deduplicated first, since a
    heavily duplicated page would otherwise look like a class of its own.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    votes_by_digest = signals.select(
        "doc.digest", _build_votes_column(rules)
    ).distinct()
    pattern_counts = sorted(votes_by_digest.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    good_prior, acc_good, acc_bad = estimate_accuracies(
        votes, np.array([n for _, n in pattern_counts], float)
    )
    return LabelModel(tuple(rules), good_prior, tuple(acc_good), tuple(acc_bad))


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the class prior and per-class rule accuracies by expectation-maximisation.

    Each rule has two accuracies because most rules detect a single defect: they are nearly always
    right on good documents, and often wrong on documents with a different defect. A weak prior
    encodes this, and keeps the two classes separate when the corpus contains only one of them.
    """
    positive = votes > 0
    negative = votes < 0
    voted = votes != 0
    pseudocount = 1 + 0.002 * counts.sum()
    posterior = np.where(negative.sum(axis=1) < 2, 0.95, 0.05)
    for _ in range(max_iterations):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_prior = (good_counts.sum() + pseudocount) / (
            counts.sum() + 2 * pseudocount
        )
        acc_good = (good_counts @ positive + 0.95 * pseudocount) / (
            good_counts @ voted + pseudocount
        )
        acc_bad = (bad_counts @ negative + 0.5 * pseudocount) / (
            bad_counts @ voted + pseudocount
        )
        # Clamp so that a rule can be uninformative, but its vote is never inverted.
        acc_bad = np.maximum(acc_bad, 1 - acc_good)

        pos_weights, neg_weights = _compute_vote_log_odds(acc_good, acc_bad)
        log_odds = (
            np.log(good_prior / (1 - good_prior))
            + positive @ pos_weights
            + negative @ neg_weights
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break
    return float(good_prior), acc_good, acc_bad


def _compute_vote_log_odds(
    acc_good: np.ndarray, acc_bad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood ratios (good vs. bad) of a positive and of a negative vote."""
    return np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)


def _build_votes_column(rules: Sequence[LabelingRule]) -> Column:
    return F.array(*[rule.vote() for rule in rules]).alias("votes")


def _measure(texts: pa.Array) -> pa.StructArray:
    signals = _compute_word_signals(
        TokenizedWords(texts, NON_SPACE_TABLE)
    ) | _compute_line_signals(texts)
    return to_struct_array(**{name: signals[name].astype(np.int64) for name in SIGNALS})


def _compute_word_signals(words: TokenizedWords) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    vocabulary, word_ids = words.encode()
    vocabulary = vocabulary.view(pa.string())
    text_idx, positions = expand_sizes(words.counts)
    pairs, run_bounds = find_runs(np.sort(text_idx << 32 | word_ids))
    pair_text_idx = pairs >> 32
    pair_word_ids = pairs & 0xFFFFFFFF
    term_freqs = np.diff(run_bounds)

    def sum_per_text(per_word: pa.Array) -> np.ndarray:
        return np.bincount(
            pair_text_idx,
            per_word.to_numpy(zero_copy_only=False)[pair_word_ids] * term_freqs,
            n_texts,
        )

    max_term_freqs = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_freqs, pair_text_idx, term_freqs)
    is_repeated = _flag_repeated_trigrams(
        word_ids, text_idx, np.flatnonzero(positions + 2 < words.counts[text_idx])
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)) - words.counts,
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, _SYMBOL)),
        "n_repeat_words": np.bincount(text_idx[is_repeated], minlength=n_texts),
        "n_distinct_words": np.bincount(pair_text_idx, minlength=n_texts),
        "top_word_count": max_term_freqs,
    } | {
        name: sum_per_text(pc.match_substring_regex(vocabulary, p))
        for name, p in _WORD_PATTERNS.items()
    }


def _flag_repeated_trigrams(
    word_ids: np.ndarray, text_idx: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in those trigrams at ``starts`` that repeat within their text."""
    ngram_ids = text_idx[starts]
    for offset in range(3):
        packed_keys = pa.array(ngram_ids << 32 | word_ids[starts + offset])
        ngram_ids = packed_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return is_repeated


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    non_blank = pc.match_substring_regex(line_lists.flatten(), r"[^\x20\x09-\x0D]")
    lines = line_lists.flatten().filter(non_blank)
    text_idx = pc.list_parent_indices(line_lists).filter(non_blank)
    text_idx = text_idx.to_numpy()
    distinct_pairs = np.unique(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    ends_sentence = pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    n_lines = np.bincount(text_idx, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_pairs >> 32, minlength=len(texts)),
        "n_ended_lines": np.bincount(text_idx[ends_sentence], minlength=len(texts)),
    }
