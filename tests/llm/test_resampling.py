import hashlib
import math
import zlib
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from maltmatch.llm import reports, resampling
from maltmatch.llm.resampling import (
    SamplingConfig,
    HashedNgrams,
    ImportanceModel,
    resample,
)
from tests.helpers import (
    SMALL_BATCH_CONF,
    assert_same_rows,
    read_pandas,
    override_spark_conf,
)
from tests.llm.brute_force import normalize_words
from tests.llm.odd_texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def reference_ngram_buckets(
    text: str | None, max_n: int, num_buckets: int
) -> list[int]:
    words = normalize_words(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_resample(
    ids, texts, target_texts, max_n=1, num_buckets=10_000, percent=10
) -> list[tuple]:
    """Return the expected ``(doc_id, n_features, weight, score, rank)`` for each document."""
    features = [reference_ngram_buckets(text, max_n, num_buckets) for text in texts]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        b
        for text in target_texts
        for b in reference_ngram_buckets(text, max_n, num_buckets)
    )
    totals = source_counts.total() + num_buckets, target_counts.total() + num_buckets
    ratios = {
        b: (target_counts[b] + 1) * totals[0] / ((source_counts[b] + 1) * totals[1])
        for b in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }

    rows = []
    for doc_id, doc_features in zip(ids, features, strict=True):
        weight = (
            sum(log_ratios[bucket] for bucket in doc_features) // len(doc_features)
            if doc_features
            else 0
        )
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append((doc_id, len(doc_features), weight, weight + gumbel_noise))
    eligible = [i for i, text in enumerate(texts) if len(normalize_words(text)) >= 20]
    eligible.sort(key=lambda i: (-rows[i][3], math.inf if ids[i] is None else ids[i]))
    ranks = {
        i: rank for rank, i in enumerate(eligible[: len(eligible) * percent // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(rows)]


@given(st.text("abZÉ😀  ,_\n"), st.integers(1, 4), st.integers(1, 9))
def test_incremental_ngram_hashes_match_reference_across_slices(
    text, max_n, slice_bytes
):
    with mock.patch.object(resampling, "SLICE_BYTES", slice_bytes):
        actual = [
            b for _, buckets in HashedNgrams(max_n).of(text.encode()) for b in buckets
        ]
    assert sorted(actual) == sorted(reference_ngram_buckets(text, max_n, 10_000))


def test_resampling_matches_reference_on_realistic_tables(spark, sample_dir):
    docs, benchmark = (
        read_pandas(sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = reference_resample(
        list(docs.doc_id), list(docs.text), list(benchmark.text)
    )
    assert_same_rows(reports.resampled_documents(spark, sample_dir), expected)


def test_ranking_handles_edge_cases_and_ties_at_cutoff(spark):
    # Duplicate texts share a weight, and with this many the rounded noise produces tied scores.
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *[generate_text(7, 25)] * 1500]
    ids = [None, 1, 1, *range(3, len(texts) - 300), *[None] * 100, *[40] * 200]
    target_texts = [generate_text(7, 25), None, generate_text(2, 50, "bb")]
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "weight", "score", "rank"
    )
    model = ImportanceModel.fit(
        docs, documents(spark, target_texts), HashedNgrams(2, 101)
    )
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        ranked_df = SamplingConfig(percent=60).rank(docs, model)
    actual_df = ranked_df.select("doc.doc_id", "n_features", "weight", "score", "rank")
    assert_same_rows(
        actual_df, reference_resample(ids, texts, target_texts, 2, 101, 60)
    )


def test_resample_returns_unchanged_rows_similar_to_target(spark):
    langs = ["bb" if seed % 5 == 0 else "aa" for seed in range(200)]
    texts = [generate_text(seed, 300, lang) for seed, lang in enumerate(langs)]
    docs = add_conflicting_columns(documents(spark, texts, lang=langs), "rank")
    sampled_df = resample(
        docs,
        documents(spark, [generate_text(999, 20_000, "bb")]),
        features=HashedNgrams(2),
    )
    rows = sampled_df.collect()
    assert sampled_df.columns == docs.columns and all(
        row.text == texts[row.doc_id] for row in rows
    )
    assert len(rows) == 20 and sum(row.lang == "bb" for row in rows) >= 8


def test_handles_empty_source_or_target(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["a b", None])
    assert (
        SamplingConfig().rank(empty_df, ImportanceModel.fit(empty_df, docs)).isEmpty()
    )
    weighted_df = (
        ImportanceModel.fit(docs, empty_df).weigh(docs).drop("text", "n_words")
    )
    assert_same_rows(
        weighted_df, [row[:3] for row in reference_resample([0, 1], ["a b", None], [])]
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="percent"):
        SamplingConfig(percent=101)
    with pytest.raises(ValueError, match="bucket"):
        HashedNgrams(buckets=0)
