"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import itertools
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

from maltmatch.llm.batches import to_binary_array, flatten_values, sizes_to_offsets

SPACE = 0x20
HASH_SEED = 42


def build_translation_table(word_byte_pattern: bytes, lower: bool = False) -> bytes:
    """Build a translation table mapping bytes that do not match ``word_byte_pattern`` to spaces."""
    table = bytes(
        b if re.fullmatch(word_byte_pattern, bytes([b])) else SPACE for b in range(256)
    )
    return table.lower() if lower else table


NON_SPACE_TABLE = build_translation_table(rb"[^\x20\x09-\x0D]")
NON_SPACE_LOWER_TABLE = build_translation_table(rb"[^\x20\x09-\x0D]", lower=True)
ALPHANUMERIC_LOWER_TABLE = build_translation_table(rb"[0-9A-Za-z\x80-\xFF]", lower=True)


def hash_values(values: Iterable[bytes], count: int) -> np.ndarray:
    """Return unsigned XXH64 hashes, using the same seed as Spark's ``xxhash64``."""
    hashes = map(xxhash.xxh64_intdigest, values, itertools.repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, count)


class TokenizedWords:
    """Non-null texts split into words using a table from :func:`build_translation_table`.

    ``spaced`` holds all words as UTF-8, each followed by one space, and ``offsets`` their byte
    offsets in it. ``counts`` is the number of words per text and ``bounds`` its cumulative sum.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        data, offsets = flatten_values(texts)
        terminated = np.insert(data, offsets[1:], SPACE).tobytes()
        translated = np.frombuffer(terminated.translate(table), np.uint8)
        is_word_byte = translated != SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        self.spaced = translated[is_word_byte | is_word_end]
        self.offsets = np.append(0, np.flatnonzero(self.spaced == SPACE) + 1)
        text_starts = offsets[:-1] + np.arange(len(texts))
        self.counts = np.add.reduceat(is_word_end, text_starts, dtype=np.int32).astype(
            np.int64
        )
        self.bounds = sizes_to_offsets(self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, with trailing spaces, and each word's dictionary index."""
        encoded = to_binary_array(self.spaced, self.offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but return a 64-bit hash in place of each distinct word."""
        dictionary, codes = self.encode()
        return (
            hash_values(dictionary.to_numpy(zero_copy_only=False), len(dictionary)),
            codes,
        )

    def phrases(self, start_idx: np.ndarray, stop_idx: np.ndarray) -> Iterable[bytes]:
        """Return the words in each range ``[start_idx, stop_idx)``, joined by spaces."""
        starts = self.offsets[start_idx]
        ends = np.maximum(self.offsets[stop_idx] - 1, starts)
        return map(
            self.spaced.tobytes().__getitem__, map(slice, starts.data, ends.data)
        )
