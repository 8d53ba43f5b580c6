"""Tests for the corpus pipeline, using synthetic documents and a fake credential."""

import posixpath

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from maltmatch.filesystem import HadoopPath
from maltmatch.llm.reports import TOKENIZER_FILE
from maltmatch.workspace import materialize, new_scratch_path, scratch_scope
from tests.helpers import assert_same_rows
from tests.llm.odd_texts import (
    LONG_TEXT,
    documents,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_QUESTION = generate_text(900, 25)
SECRET = "0123abcd" * 5
CLEAN_DOCS = {
    seed: generate_text(seed, 120, ("aa", "bb")[seed % 2]) for seed in range(80)
}
CLEAN_DOCS[80] = generate_text(80, 9000)
DEFECTIVE_DOCS = {
    100: None,
    101: "12345 67890",
    102: CLEAN_DOCS[0],
    103: CLEAN_DOCS[80] + " one more",
    104: f"{generate_text(104, 60)} {BENCHMARK_QUESTION}",
    105: f'{generate_text(105, 60)} token = "{SECRET}"',
}


@pytest.fixture
def tables(spark) -> dict:
    ids, texts = zip(*CLEAN_DOCS.items(), *DEFECTIVE_DOCS.items(), (1, CLEAN_DOCS[1]))
    langs = [("aa", "bb")[i % 2] if i in CLEAN_DOCS else None for i in ids]
    char_counts = pa.array([text and len(text) for text in texts], pa.int64())
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids, lang=langs, n_chars=char_counts), "rejected"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    return {"documents": docs_df, "benchmark": benchmark_df}


def test_each_stage_removes_only_its_target_defects(
    spark, tables, data_folder, tokenizer_dir
):
    input_dir, docs_df = data_folder(**tables), tables["documents"]
    *filters, (_, pack) = corpus_pipeline.STAGES
    extra_ids_by_stage = [[1, 102, 103, 104, 105], [104, 105], [105], [105]]
    for (_, stage), extra_ids in zip(filters, extra_ids_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == tables["documents"].dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*CLEAN_DOCS, *extra_ids]
        )

    expected = CLEAN_DOCS | {105: DEFECTIVE_DOCS[105].replace(SECRET, "[REDACTED]")}
    assert all(
        (r.text, r.n_chars) == (expected[r.doc_id], len(r.text))
        for r in docs_df.collect()
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    token_ids_by_doc = {doc_id: [] for doc_id in expected}
    for segment in sorted(pack(spark, docs_df, input_dir).collect()):
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        i: [*tokenizer.encode(text).ids, 1] for i, text in expected.items()
    }


def test_each_stage_handles_edge_case_rows(spark, tables, data_folder, tokenizer_dir):
    long_text = f"{LONG_TEXT} {BENCHMARK_QUESTION} token={SECRET}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, CLEAN_DOCS[0]),
        (4, CLEAN_DOCS[0]),
        (None, CLEAN_DOCS[1]),
    ]
    ids, texts = zip(*rows)
    docs_df = documents(
        spark, texts, ids, lang=[None, "aa", "aa", "aa", "aa", "bb"], n_chars=ids
    )
    docs_df = add_conflicting_columns(docs_df, "secrets", "n_hit", "leader")
    input_dir = data_folder(**tables)
    redacted_rows = [
        (doc_id, text and text.replace(SECRET, "[REDACTED]")) for doc_id, text in rows
    ]
    expected_by_stage = [
        rows[2:],
        [rows[0], rows[2], *rows[4:]],
        rows[:2] + rows[3:],
        redacted_rows,
    ]

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filters, expected_by_stage, strict=True):
        result_df = stage(spark, docs_df, input_dir)
        assert result_df.columns == docs_df.columns
        assert_same_rows(result_df.select("doc_id", "text"), expected)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    token_counts = {
        i: ids.count(i) * (len(tokenizer.encode(text or "").ids) + 1)
        for i, text in rows
    }
    assert (
        dict(pack(spark, docs_df, input_dir).groupBy("doc_id").sum("length").collect())
        == token_counts
    )


def test_unlabelled_corpus_is_not_silently_dropped(spark, data_folder, caplog):
    docs_df = documents(
        spark, [CLEAN_DOCS[0], "123", None], lang=pa.nulls(3, pa.string())
    )
    input_dir = data_folder(documents=docs_df)
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.run(spark, input_dir)
    filtered_df = corpus_pipeline.filter_by_language_confidence(
        spark, docs_df, input_dir
    )
    assert_same_rows(filtered_df, [(0, CLEAN_DOCS[0], None)])
    assert "no language could be learned" in caplog.text


def test_full_run_packs_documents_that_pass_all_stages(
    spark, tables, data_folder, tokenizer_dir
):
    with scratch_scope(spark):
        packed_df = corpus_pipeline.run(spark, data_folder(**tables))
        assert {row.doc_id for row in packed_df.collect()} == {*CLEAN_DOCS, 105}
        assert (
            len(
                HadoopPath(spark, posixpath.dirname(new_scratch_path(spark))).children()
            )
            == 1
        )


def test_empty_input_produces_empty_output(spark, tables, data_folder, tokenizer_dir):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    assert corpus_pipeline.run(spark, data_folder(**empty_tables)).isEmpty()
