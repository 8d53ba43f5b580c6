import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from maltmatch.llm import reports
from maltmatch.llm.hilbert import hilbert_keys
from maltmatch.llm.packing import assemble_sequences, pack_documents
from maltmatch.llm.tokenizing import BatchEncoder, Vocabulary
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.odd_texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.load(reports.TOKENIZER_FILE, tokenizer_dir, wordwise=True)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary) -> BatchEncoder:
    return BatchEncoder(vocabulary, np.dtype(np.uint16))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


TEXT_FRAGMENTS = [*"aZ9.' \n\x0b\x0c\a\0\u0301\u00a0Σİ😀", "'s", "the", "<|endoftext|>"]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    [(_, token_ids, offsets)] = encoder.encode([pa.record_batch({"text": texts})])
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_encodes_long_texts_and_non_ascii_characters_before_punctuation(
    encoder, ids_of
):
    texts = [
        LONG_TEXT,
        " ".join(f"{c}. a{c}'s {c}a," for c in map(chr, range(0x80, 0x1000))),
    ]
    encoded = encoder.encode([pa.record_batch({"text": texts})])
    assert [token_ids.tolist() for _, token_ids, _ in encoded] == list(
        map(ids_of, texts)
    )


def test_packs_every_token_exactly_once_without_gaps(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(6, 9000), "twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    pieces = reports.pack_for_training(
        add_conflicting_columns(documents(spark, texts, doc_ids), "ids", "offset")
    )
    position, unpacked = 0, []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length == len(piece.ids) // 4 <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        if piece.start == 0:
            unpacked.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(unpacked[-1]) - 2
        unpacked[-1] += np.frombuffer(piece.ids, "<u4").tolist()
        position += piece.length
    expected = [
        (i, len(token_ids) + 1, *token_ids, 1)
        for i, token_ids in zip(doc_ids, map(ids_of, texts))
    ]
    assert Counter(map(tuple, unpacked)) == Counter(expected)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, vocabulary):
    langs = list(SYLLABLES) * 40
    docs = documents(
        spark, [generate_text(seed, 150, lang) for seed, lang in enumerate(langs)]
    )
    pieces = pack_documents(docs, vocabulary, end_id=1, sequence_tokens=512).toArrow()
    first_pieces = (
        pieces.to_pandas().sort_values(["sequence_id", "offset"]).query("start == 0")
    )
    assert first_pieces.curve_key.is_monotonic_increasing
    assert np.count_nonzero(np.diff(first_pieces.doc_id % 3)) < 15
    assert_same_rows(pack_documents(docs.repartition(1), vocabulary, 1, 512), pieces)


@pytest.mark.parametrize(
    ("text", "last"), [("a b c d e f g", 2), ("a b c d e f g h", 6)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_dir, text, last
):
    byte_vocabulary = Vocabulary.load("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(
        documents(spark, [text]), byte_vocabulary, 70_000, sequence_tokens=6
    )
    sequences = to_pandas(assemble_sequences(pieces, 0, 6)).sort_values("sequence_id")
    expected = [
        *Tokenizer.from_str(byte_vocabulary.definition).encode(text).ids,
        70_000,
        0,
        0,
        0,
    ]
    assert (
        np.frombuffer(b"".join(sequences.ids), "<u4").tolist() == expected[: 6 + last]
    )


def test_empty_input_returns_no_pieces(spark, tokenizer_dir, data_folder):
    assert reports.packed_pieces(
        spark, data_folder(documents=documents(spark, []))
    ).isEmpty()
