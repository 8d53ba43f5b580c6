import re
import zlib

import pytest
import zstandard

from maltmatch.llm import reports
from maltmatch.llm.language import LanguageIdentifier
from tests.helpers import assert_same_rows, read_pandas, to_pandas
from tests.llm.odd_texts import (
    LONG_TEXT,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 200)
    ]
    texts, langs = zip(*rows, ("unlabelled", None), (None, "dd"), ("123", "dd"))
    return documents(spark, texts, lang=list(langs))


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(labelled)


def test_identifies_languages_and_rejects_texts_without_letters(spark, identifier):
    expected = [
        (generate_text(1, 30, "aa"), "aa", False),
        (generate_text(1, 30, "bb").upper(), "bb", False),
        *[(generate_text(1, 30, "cc"), "cc", False)] * 2,
        (generate_text(1, 500, "bb") + LONG_TEXT, "aa", False),
        *[(text, "und", True) for text in (None, "", " \n", "12 + 34 😀")],
    ]
    docs = add_conflicting_columns(
        documents(spark, [text for text, *_ in expected]), "MARGIN", "lang"
    )
    predictions = identifier.identify(docs)
    assert_same_rows(predictions.select("text", "lang_pred", "rejected"), expected)
    assert to_pandas(predictions).margin.between(0, 1).all()


def reference_compressed_size(text: str, dictionary_bytes: bytes) -> int:
    """Return the size of the text's letters, compressed with a dictionary in 4,096-byte chunks."""
    letters = b"".join(
        w + b" " for w in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, dict_size=len(dictionary_bytes), write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return sum(
        len(compressor.compress(letters[i : i + 4096]))
        for i in range(0, len(letters), 4096)
    )


def test_prediction_and_margin_match_reference(spark, identifier):
    mixes = [
        (a, b, n, m)
        for a in SYLLABLES
        for b in SYLLABLES
        for n in (1, 900)
        for m in (0, 700)
    ]
    texts = [
        f"{generate_text(n, n, a)} 42, {generate_text(m, m, b)}" for a, b, n, m in mixes
    ] + ["xyz", "日本語"]
    expected = []
    for doc_id, text in enumerate(texts):
        sizes = [
            (reference_compressed_size(text, dictionary), lang)
            for lang, dictionary in identifier.dictionaries.items()
        ]
        (best, lang), (second, _) = sorted(sizes)[:2]
        expected.append((doc_id, lang, 1 - best / second, 1 - best / second < 0.02))
    assert {row[3] for row in expected} == {False, True}
    assert_same_rows(
        identifier.identify(documents(spark, texts)).drop("text"), expected
    )


def test_fit_respects_excerpts_per_text_limit(spark):
    docs = documents(spark, [generate_text(1, 3000)], lang=["aa"])
    small_model, large_model = (
        LanguageIdentifier.fit(docs, excerpts_per_text=n) for n in (2, 1000)
    )
    assert (
        len(small_model.dictionaries["aa"]) <= 2 * 101
        and len(large_model.dictionaries["aa"]) > 10_000
    )


def test_drop_rejected_removes_only_low_margin_rows(spark, identifier):
    docs = add_conflicting_columns(
        documents(spark, ["日本語の文章です。" * 9, generate_text(1, 30)], [1, None]),
        "rejected",
    )
    assert_same_rows(
        identifier.drop_rejected(docs), docs.where("doc_id IS NULL").toArrow()
    )


def test_ties_break_alphabetically_and_single_language_is_accepted(spark, identifier):
    docs = documents(spark, [generate_text(1, 30)])
    dictionary = identifier.dictionaries["aa"]
    tied = LanguageIdentifier({"y": dictionary, "x": dictionary}).identify(docs).first()
    single = LanguageIdentifier({"y": dictionary}).identify(docs).first()
    assert (tied.lang_pred, tied.rejected, single.lang_pred, single.rejected) == (
        "x",
        True,
        "y",
        False,
    )


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(
    labelled, identifier
):
    assert set(identifier.dictionaries) == set(SYLLABLES)
    assert LanguageIdentifier.fit(labelled.union(labelled).repartition(5)) == identifier
    small_model = LanguageIdentifier.fit(labelled, excerpts=3, excerpt_chars=20)
    assert len(small_model.dictionaries["aa"]) <= 3 * 21
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(labelled, max_languages=2)


def test_empty_training_set_predicts_undetermined(spark, labelled):
    empty_model = LanguageIdentifier.fit(labelled.limit(0))
    assert_same_rows(
        empty_model.identify(documents(spark, ["ka"])), [(0, "ka", "und", 0.0, True)]
    )
    assert empty_model.identify(documents(spark, [])).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, labelled, data_folder):
    label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'secret', lang) AS lang"
    data_dir = data_folder(documents=labelled.selectExpr("doc_id", "text", label_expr))
    assert (
        reports.language_predictions(spark, data_dir)
        .where("lang_pred = 'secret'")
        .isEmpty()
    )


def test_held_out_accuracy_on_realistic_documents(spark, sample_dir):
    predictions = to_pandas(reports.language_predictions(spark, sample_dir))
    predictions = predictions.merge(read_pandas(sample_dir, "documents"))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97
    assert predictions.rejected.mean() < 0.03
