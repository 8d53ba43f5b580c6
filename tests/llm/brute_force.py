"""Naive reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def normalize_words(text: str | None) -> list[str]:
    """Return lowercased words without ASCII punctuation."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def compute_quality_signals(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None, width: int = 4) -> int:
    words = split_words(lowercase_ascii(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in starts
    ]
    bits = "".join(f"{value:064b}" for value in hashes)
    return int(
        "".join("01"[2 * bits[i::64].count("1") > len(hashes)] for i in range(64)), 2
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its component, linking by fingerprint Hamming distance."""
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                diff_bits = {
                    i: (f ^ fingerprints[node]) % 2**64 for i, f in fingerprints.items()
                }
                stack += [
                    i
                    for i, bits in diff_bits.items()
                    if bits.bit_count() <= max_distance
                ]
    return components


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_contamination(
    texts: list[str | None],
    items: list[tuple],
    window: int = 10,
    max_mismatches: int = 0,
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matching benchmark item ids."""

    def to_words(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = to_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)

    def find_matches(query: tuple[str, ...]) -> list[tuple[str, ...]]:
        if not max_mismatches:
            return [query] if query in ngram_index else []
        candidates = (ngram for ngram in ngram_index if len(ngram) == len(query))
        return [
            ngram
            for ngram in candidates
            if sum(map(str.__ne__, ngram, query)) <= max_mismatches
        ]

    results, lengths = [], set(map(len, ngram_index))
    for words in map(to_words, texts):
        matched_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                for ngram in find_matches(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, item_ids - {None})))
        )
    return results


def without_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple], bytes]]:
    """Deduplicate substrings in input order; return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lowercase_ascii(text)), " end"]


class NgramModel:
    """Reference language model holding the n-gram and context counts of a corpus."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            g for text in texts for grams in self.ngrams(text) for g in grams
        )
        self.contexts = Counter()
        for gram, count in self.counts.items():
            self.contexts[gram[:-1]] += count
        self.types = sum(len(gram) == 1 for gram in self.counts)

    def ngrams(self, text: str | None) -> list[list[tuple[str, ...]]]:
        padded = (*[" start"] * self.order, *tokenize(text))
        ends = range(self.order + 1, len(padded) + 1)
        return [
            [padded[end - n : end] for n in range(1, self.order + 1)] for end in ends
        ]

    def base_score(self, text: str | None) -> float:
        total = self.contexts[()] + 0.5 * (self.types + 1)
        return sum(
            math.log10((self.counts[token,] + 0.5) / total) for token in tokenize(text)
        )

    def events(self, text: str | None) -> list[tuple[int, list[float]]]:
        """Return each token's bucket and its probability estimate under each observed context."""
        events = []
        for grams in self.ngrams(text):
            seen = [gram for gram in grams if self.contexts[gram[:-1]]]
            bucket = 64 * (len(seen) - 1) + self.contexts[seen[-1][:-1]].bit_length()
            events.append(
                (bucket, [self.counts[g] / self.contexts[g[:-1]] for g in seen])
            )
        return events


def compute_chat_digests(turns: list[tuple]) -> tuple:
    """Return the turn count, transcript digest, and the assistant text's length and digest.

    ``turns`` must be an ordered list of ``(turn, role, text)`` tuples.
    """
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assistant_text = "".join(
        text or "" for _, role, text in turns if role == "assistant"
    )
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)
