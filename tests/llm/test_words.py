import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from maltmatch.llm.batches import argsort_hashes, slice_by_size
from maltmatch.llm.words import NON_SPACE_LOWER_TABLE, TokenizedWords
from tests.llm import brute_force


@given(st.lists(st.text("aB é\n\t\0", max_size=12), min_size=1, max_size=6))
def test_tokenization_matches_regex_reference(texts):
    words = TokenizedWords(pa.array(["skipped", *texts])[1:], NON_SPACE_LOWER_TABLE)
    actual = [
        phrase.decode() for phrase in words.phrases(words.bounds[:-1], words.bounds[1:])
    ]
    expected = [
        brute_force.split_words(brute_force.lowercase_ascii(text)) for text in texts
    ]
    assert actual == [" ".join(tokens) for tokens in expected]
    assert list(words.counts) == [len(tokens) for tokens in expected]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_the_limit(sizes):
    chunks = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < 10 for chunk in chunks)


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable(values):
    order = argsort_hashes(np.array(values, np.uint64))
    assert list(order) == sorted(range(len(values)), key=values.__getitem__)
