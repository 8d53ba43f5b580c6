"""Language identification by compression.

Text compresses best against a dictionary of text in its own language. Each language gets a
zstandard raw-content dictionary. A text is compressed with every dictionary, and the language with
the smallest output is predicted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import expand_sizes, apply_text_udf, to_struct_array
from maltmatch.llm.documents import text_or_empty, with_struct_fields
from maltmatch.llm.words import TokenizedWords, build_translation_table

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# A long text mostly compresses against itself, regardless of the dictionary. Compressing it in
# chunks keeps the margin between languages independent of its length.
CHUNK_BYTES = 4096

_COMPRESSION_LEVEL = 5
_LETTER = r"\p{L}"
_LETTER_BYTES = build_translation_table(rb"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier holding the raw compression dictionary content for each language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        excerpts: int = 1024,
        excerpt_chars: int = 100,
        max_languages: int = 512,
        excerpts_per_text: int = 8,
    ) -> "LanguageIdentifier":
        """Build the dictionaries from rows with a non-null ``lang`` and a letter in ``text``.

        For each language, up to ``excerpts`` distinct passages of at most ``excerpt_chars``
        characters are sampled by content hash, so row order and duplicates have no effect. Each
        text contributes up to ``excerpts_per_text`` passages, evenly spaced over its whole length,
        which keeps a few long texts from dominating a dictionary. Raises ``ValueError`` if there
        are more than ``max_languages`` languages.
        """
        texts = labelled.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        n_passages = F.ceil(F.length("text") / excerpt_chars)
        stride = F.ceil(n_passages / excerpts_per_text) * excerpt_chars
        starts = F.sequence(F.lit(1), F.length("text"), stride.cast("int"))
        substrings = F.transform(
            starts, lambda start: F.substring("text", start, excerpt_chars)
        )
        passages = texts.filter("text != ''").select(
            "lang", F.explode(substrings).alias("passage")
        )

        # Keep one passage per hash bucket, so no task ever holds all the text of a language.
        passage_hash = F.xxhash64("passage")
        sampled = (
            passages.filter(F.col("passage").rlike(_LETTER))
            .groupBy("lang", F.pmod(passage_hash, excerpts))
            .agg(F.min(F.struct(passage_hash, "passage")).alias("winner"))
        )
        sorted_passages = F.sort_array(F.collect_list("winner"))["passage"]
        samples = (
            sampled.groupBy("lang")
            .agg(sorted_passages)
            .limit(max_languages + 1)
            .collect()
        )
        if len(samples) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        return cls(
            {
                lang: _extract_letter_words(pa.array(sample)).spaced.tobytes()
                for lang, sample in samples
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add ``lang_pred``, ``margin`` and ``rejected``, based only on each row's ``text``.

        ``margin`` is the relative reduction in compressed size from the second-best language to the
        best, from 0 to 1, and a row is ``rejected`` if it is below ``min_margin``. Ties go to the
        first language by name, and a model with one language compares it to an empty dictionary.
        Text that is null or has no letters is ``und`` with margin 0 and always rejected, as is all
        text if the model has no languages. Very long texts are compressed in full, in chunks. All
        rows and columns are preserved, except that existing columns with those names are replaced.
        """
        languages = sorted(self.dictionaries)
        contents = [self.dictionaries[language] for language in languages]

        def classify(texts: pa.Array) -> pa.StructArray:
            identifiable = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            identifiable &= bool(languages)
            sizes = _compressed_sizes(
                texts, [*contents, b"", b""][: max(len(contents), 2)]
            )
            ranked = np.argsort(sizes, axis=0, kind="stable")
            best, second_best = ranked[:2] if len(languages) > 1 else (0, 1)
            rows = np.arange(len(texts))
            savings = 1 - sizes[best, rows] / np.maximum(sizes[second_best, rows], 1)
            margin = np.where(identifiable, savings.clip(0, 1), 0.0)
            labels = pa.array([*languages, UNDETERMINED])
            return to_struct_array(
                lang_pred=labels.take(np.where(identifiable, best, len(languages))),
                margin=margin,
                rejected=~identifiable | (margin < min_margin),
            )

        schema = "lang_pred string, margin double, rejected boolean"
        return with_struct_fields(
            docs, apply_text_udf(classify, schema, F.make_valid_utf8(text_or_empty()))
        )

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Return the rows of ``docs``, unchanged, whose language is identified confidently."""
        wrapped = docs.select(F.struct("*").alias("row"), "text")
        return self.identify(wrapped, min_margin).filter("NOT rejected").select("row.*")


def filter_with_letters(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text`` contains at least one letter."""
    return docs.filter(text_or_empty().rlike(_LETTER))


def _extract_letter_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize, dropping case, digits and ASCII punctuation, which signal style, not language."""
    return TokenizedWords(pc.utf8_lower(texts), _LETTER_BYTES)


def _compressed_sizes(texts: pa.Array, contents: list[bytes]) -> np.ndarray:
    """Return the compressed size of every text under every dictionary, one row per dictionary."""
    words = _extract_letter_words(texts)
    bounds = words.offsets[words.bounds]
    text_index, chunk_index = expand_sizes(-(-np.diff(bounds) // CHUNK_BYTES))
    starts = bounds[text_index] + chunk_index * CHUNK_BYTES
    ends = np.minimum(starts + CHUNK_BYTES, bounds[text_index + 1])
    data = words.spaced.data
    chunks = [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]

    sizes = np.empty((len(contents), len(texts)))
    for row, content in enumerate(contents):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=CHUNK_BYTES,
            dict_size=len(content),
            write_content_size=False,
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        sizes[row] = np.bincount(
            text_index, [len(compressor.compress(c)) for c in chunks], len(texts)
        )
    return sizes
