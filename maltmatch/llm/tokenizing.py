"""Batch encoding of texts into token ids using a Hugging Face ``tokenizers`` file."""

import itertools
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from maltmatch.llm.batches import (
    split_batches,
    to_binary_array,
    flatten_values,
    sizes_to_offsets,
    slice_by_bytes,
)
from maltmatch.llm.words import NON_SPACE_TABLE, TokenizedWords

# Latin, Greek and Cyrillic letters that remain a single letter after normalization.
_SIMPLE_LETTERS_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+$"

# Bytes of input to buffer before deduplicating and encoding its words.
_CHUNK_BYTES = 32 << 20

_WORDS_PER_CALL = 200
_BYTES_PER_CALL = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped with the job so executors do not need the tokenizer file.

    Set ``wordwise`` only for a tokenizer that drops whitespace, encodes each run of letters
    independently, and adds an end-of-word suffix to the run's last token. Each distinct word in a
    chunk of texts is then encoded once, which gives the same ids several times faster.
    """

    definition: str = field(repr=False)
    size: int
    wordwise: bool

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, wordwise: bool = False
    ) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        tokenizer = Tokenizer.from_file(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
        )
        if wordwise and not getattr(tokenizer.model, "end_of_word_suffix", None):
            raise ValueError(
                f"{name} marks no word ends, so it cannot be applied word by word"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(
            tokenizer.to_str(), max(tokenizer.get_vocab().values()) + 1, wordwise
        )


class EncodedBatch(NamedTuple):
    """Rows without their text column, their flattened token ids, and each row's id offsets."""

    rows: pa.RecordBatch
    ids: np.ndarray
    bounds: np.ndarray


class BatchEncoder:
    """Per-task tokenizer. Internally, the ids of a text or word are packed into one binary value."""

    def __init__(self, vocabulary: Vocabulary, id_dtype: np.dtype):
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._wordwise = vocabulary.wordwise
        self._id_type = id_dtype
        self._ends_word = np.zeros(vocabulary.size, bool)
        if self._wordwise:
            suffix = self._tokenizer.model.end_of_word_suffix
            token_to_id = self._tokenizer.get_vocab()
            self._ends_word[
                [i for token, i in token_to_id.items() if token.endswith(suffix)]
            ] = True

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode the ``text`` column, one slice of rows at a time."""
        pending, pending_bytes = [], 0
        for batch in split_batches(batches):
            # Copy the other columns so the batch and its texts can be freed.
            rows = batch.drop_columns("text").take(np.arange(len(batch)))
            if not self._wordwise:
                yield EncodedBatch(
                    rows, *flatten_values(self._whole(batch["text"]), self._id_type)
                )
                continue
            words = TokenizedWords(batch["text"], NON_SPACE_TABLE)
            pending.append((rows, *words.encode(), words.bounds))
            pending_bytes += len(words.spaced) + rows.nbytes
            if pending_bytes > _CHUNK_BYTES:
                yield from self._lot(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield from self._lot(pending)

    def _lot(self, slices: list[tuple]) -> Iterator[EncodedBatch]:
        """Encode slices already split into words, tokenizing each distinct word only once."""
        words = pa.concat_arrays([dictionary for _, dictionary, _, _ in slices]).view(
            pa.string()
        )
        encoded_words = _map_distinct(self._words, words)
        for rows, dictionary, codes, text_offsets in slices:
            ids, id_offsets = flatten_values(encoded_words.take(codes), self._id_type)
            yield EncodedBatch(rows, ids, id_offsets[text_offsets])
            encoded_words = encoded_words[len(dictionary) :]

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for text_slice in slice_by_bytes(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].tolist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(itertools.chain(*ids), self._id_type)
            encoded.append(
                to_binary_array(
                    flat_ids, sizes_to_offsets([len(text_ids) for text_ids in ids])
                )
            )
        return pa.concat_arrays(encoded)

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting letters from trailing punctuation as they deduplicate better."""
        stems = pc.ascii_rtrim(words, string.punctuation + " ")
        stems = pc.if_else(
            pc.match_substring_regex(stems, _SIMPLE_LETTERS_PATTERN), stems, None
        )
        data, offsets = flatten_values(words)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(stems).fill_null(0).to_numpy()
        remainders = to_binary_array(data, split_offsets)[1::2].view(pa.string())
        encoded_parts = _map_distinct(self._letter_runs, stems), _map_distinct(
            self._whole, remainders
        )
        return pc.binary_join_element_wise(*encoded_parts, b"", null_handling="replace")

    def _letter_runs(self, runs: pa.Array) -> pa.Array:
        """Encode many letter runs per tokenizer call, then split the ids at end-of-word tokens."""
        group_offsets = np.append(
            np.arange(0, len(runs), _WORDS_PER_CALL), len(runs)
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(group_offsets, runs), " ")
        ids, _ = flatten_values(self._whole(joined), self._id_type)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(runs):
            raise ValueError(
                "the tokenizer does not encode each run of letters as one word"
            )
        return to_binary_array(ids, np.append(0, word_ends))


def _map_distinct(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Return ``func(values)``, evaluating each distinct value only once and preserving nulls."""
    encoded = values.dictionary_encode()
    # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return func(encoded.dictionary).take(encoded.indices)
