"""Detect licence notices using a positional index of their rare words.

The index stores the positions of each word in each template, and ranks a template's words by their
inverse document frequency in the corpus. The rarest template words in a file are looked up in the
index, and each occurrence votes for the template position it implies. Positions with enough votes
are verified: the key phrases must match exactly, and most other words must appear nearby.

The index size depends only on the templates, so it is embedded in the query plan as a literal and
the scan is one built-in expression over each file's words. No text is shuffled and no Python runs
on the executors.
"""

import re
import string
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.columns import nested_literal, evaluate_once
from maltmatch.llm.documents import text_or_empty, with_struct_fields
from maltmatch.llm.license_templates import TEMPLATES, LicenseTemplate

# Java regexes use one lookup table for listed characters, but test ranges one by one (far slower).
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_KEY_PHRASE = re.compile(r"\[([^\]]*)\]")

_TEMPLATE_ENTRY_TYPE = (
    "struct<label: string, kind: string, words: array<string>, postings: map<string, array<int>>,"
    " required: array<string>, lead: array<string>, phrases: array<string>, first: int, last: int>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a file against a template.

    The ``rare_words`` rarest template words in the file vote on the template's position. A candidate
    needs ``votes`` votes, or one per word if the template is shorter than that. Edits may shift the
    remaining text by up to ``slack`` words. ``min_score`` is the minimum fraction of the template's
    distinct words that must appear in the matched window.
    """

    rare_words: int = 12
    votes: int = 3
    slack: int = 12
    min_score: float = 0.65

    def __post_init__(self):
        if not 1 <= self.votes <= self.rare_words or self.slack < 0:
            raise ValueError(
                "votes must be between 1 and rare_words, and slack cannot be negative"
            )


@dataclass(frozen=True)
class LicenseIndex:
    """Licence templates and the document frequency of each of their words."""

    templates: Sequence[LicenseTemplate]
    frequencies: Mapping[str, int]

    @classmethod
    def build(
        cls, docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
    ) -> "LicenseIndex":
        """Compute document frequencies over the full ``text`` of every row, including duplicates."""
        if not all(map(_extract_key_phrases, templates)):
            raise ValueError("every template needs key phrases")
        vocabulary = sorted(
            {word for template in templates for word in _tokenize(template.text)}
        )
        present_words = F.array_intersect(
            _tokenize_file(), nested_literal(vocabulary, "array<string>")
        )
        doc_frequencies = (
            docs.select(F.explode(present_words).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        return cls(templates, dict.fromkeys(vocabulary, 0) | dict(doc_frequencies))

    def scan(self, docs: DataFrame, config: MatchConfig = MatchConfig()) -> DataFrame:
        """Add ``n_words`` and ``licenses``, a sorted array of ``(place, label, kind, score)`` matches.

        Text is split on ASCII punctuation, control characters and spaces, with A-Z lower-cased, so
        line breaks and comment markers are ignored. ``place`` is the zero-based word index at which
        the template's first key phrase starts. All templates matching at a position are listed.

        A null or empty text has no words and no licences, and run time is linear in text length.
        All rows are preserved, including duplicates, as are all columns except existing ``n_words``
        and ``licenses`` columns, which are replaced. An empty input gives an empty result.
        """
        vocabulary = nested_literal(list(self.frequencies), "array<string>")
        entries = nested_literal(
            list(map(self._entry, self.templates)), f"array<{_TEMPLATE_ENTRY_TYPE}>"
        )

        def scan_words(words: Column) -> Column:
            def find_matches(present_words: Column) -> Column:
                def has_required_words(entry: Column) -> Column:
                    return F.forall(
                        entry.required,
                        lambda word: F.array_contains(present_words, word),
                    )

                def match_template(entry: Column) -> Column:
                    candidates = _find_candidate_positions(
                        words, present_words, entry, config
                    )
                    return _verified(words, candidates, entry, config)

                matches = F.flatten(
                    F.transform(F.filter(entries, has_required_words), match_template)
                )
                return F.sort_array(matches)

            licenses = evaluate_once(F.array_intersect(words, vocabulary), find_matches)
            return F.struct(
                F.size(words).cast("long").alias("n_words"), licenses.alias("licenses")
            )

        return with_struct_fields(docs, evaluate_once(_tokenize_file(), scan_words))

    def _entry(self, template: LicenseTemplate) -> dict:
        """Build a template's index entry. Positions are relative to its first key phrase, ``lead``."""
        phrases = _extract_key_phrases(template)
        postings = defaultdict(list)
        first_position = -len(_tokenize(template.text.partition("[")[0]))
        words = _tokenize(template.text)
        for position, word in enumerate(words, first_position):
            postings[word].append(position)
        rarest_first = sorted(postings, key=lambda word: (self.frequencies[word], word))
        return {
            "label": template.label,
            "kind": template.kind,
            "words": rarest_first,
            "postings": postings,
            "required": [
                word
                for word in rarest_first
                if any(word in phrase for phrase in phrases)
            ],
            "lead": phrases[0],
            "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
            "first": first_position,
            "last": first_position + len(words) - 1,
        }


def drop_by_license(
    docs: DataFrame,
    labels: Collection[str],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
) -> DataFrame:
    """Drop the rows of ``docs`` that match a licence in ``labels``, leaving the rest unchanged."""
    if unknown_labels := set(labels) - {template.label for template in templates}:
        raise ValueError(
            f"no template has the label {', '.join(sorted(unknown_labels))}"
        )
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    is_excluded = F.exists("licenses", lambda match: match.label.isin(*labels))
    return (
        LicenseIndex.build(docs, templates)
        .scan(wrapped)
        .filter(~is_excluded)
        .select("row.*")
    )


def _find_candidate_positions(
    words: Column, present_words: Column, entry: Column, config: MatchConfig
) -> Column:
    """Return the template positions that get enough votes from the file's rarest template words."""
    min_votes = F.least(F.lit(config.votes), entry["last"] - entry["first"] + 1)

    def collect_votes(rare_words: Column) -> Column:
        def get_word_votes(word: Column, position: Column) -> Column:
            implied_positions = F.transform(
                entry.postings[word], lambda offset: position - offset
            )
            return F.when(F.array_contains(rare_words, word), implied_positions)

        return F.sort_array(
            F.flatten(F.array_compact(F.transform(words, get_word_votes)))
        )

    def filter_by_min_votes(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda position, index: F.get(votes, index + min_votes - 1) == position,
        )

    rare_words = F.slice(
        F.array_intersect(entry.words, present_words), 1, config.rare_words
    )
    return F.array_distinct(
        evaluate_once(evaluate_once(rare_words, collect_votes), filter_by_min_votes)
    )


def _verified(
    words: Column, candidates: Column, entry: Column, config: MatchConfig
) -> Column:
    """Return a match for each verified occurrence of the lead phrase near a candidate position.

    The surrounding window must contain every key phrase and score at least ``min_score``.
    """

    def get_nearby_positions(position: Column) -> Column:
        return F.sequence(position - config.slack, position + config.slack)

    def is_lead_start(position: Column) -> Column:
        word_matches = F.transform(
            entry.lead, lambda word, index: F.get(words, position + index) == word
        )
        return (F.get(words, position) == entry.lead[0]) & F.forall(
            word_matches, lambda is_equal: is_equal
        )

    def match_at(position: Column) -> Column:
        def score_window(window: Column) -> Column:
            window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
            score = F.size(F.array_intersect(entry.words, window)) / F.size(entry.words)
            fields = {
                "place": position,
                "label": entry.label,
                "kind": entry.kind,
                "score": score,
            }
            match = F.struct(*[value.alias(name) for name, value in fields.items()])
            return F.when(
                F.forall(entry.phrases, lambda phrase: window_text.contains(phrase)),
                match,
            )

        window_offsets = F.sequence(
            entry["first"] - config.slack, entry["last"] + config.slack
        )
        return evaluate_once(
            F.transform(window_offsets, lambda offset: F.get(words, position + offset)),
            score_window,
        )

    lead_positions = F.flatten(
        F.transform(
            candidates,
            lambda position: F.filter(get_nearby_positions(position), is_lead_start),
        )
    )
    matches = F.transform(F.array_distinct(lead_positions), match_at)
    return F.filter(matches, lambda match: match.score >= config.min_score)


def _tokenize_file() -> Column:
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER))


def _extract_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    return [
        words
        for phrase in _KEY_PHRASE.findall(template.text)
        if (words := _tokenize(phrase))
    ]
