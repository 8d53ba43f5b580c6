"""Sparse suffix sampling that still detects every duplicate window in a corpus.

Each window of ``window`` bytes has a content-defined anchor: the start of its n-gram with the
lowest hash (a minimizer; Roberts et al., 2004). Equal windows have their anchor at the same offset,
and adjacent windows usually share one. Only the suffixes at anchors therefore need sorting, about
one in forty, and each also stores the few preceding bytes that its windows cover.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from maltmatch.llm.batches import expand_sizes, find_runs, mix64
from maltmatch.llm.suffix_runs import (
    common_prefix_lengths,
    restore_prefixes,
    argsort_byte_strings,
)

MIN_WINDOW, MAX_WINDOW = 9, 10_000

# A suffix represents the windows that start ``nearest`` to ``farthest`` bytes before ``position``.
# ``shared`` is its longest common prefix (LCP) length with the previous suffix in a sorted run,
# and ``bucket`` is its final shuffle destination.
SUFFIX_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("digest", "<i8"),
        ("position", "<i4"),
        ("nearest", "<i2"),
        ("farthest", "<i2"),
        ("shared", "<i2"),
        ("bucket", "<i4"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("digest", "<i8"), ("start", "<i4"), ("end", "<i4")]
)

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes, one per row, each truncated after its last window.

    A row of ``text`` holds ``reach`` bytes before the anchor and ``window`` bytes from it, zeroed
    outside the suffix's own windows. Suffixes sharing a window have the same routing key, ``route``.
    """

    window: int
    heads: np.ndarray
    text: np.ndarray
    route: np.ndarray

    def __len__(self) -> int:
        return len(self.heads)

    @property
    def reach(self) -> int:
        return max_anchor_offset(self.window)

    @property
    def strings(self) -> np.ndarray:
        return self.text[:, self.reach :]

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.window,
            self.heads.take(indices),
            self.text[indices],
            self.route[indices],
        )

    @staticmethod
    def concat(chunks: Sequence["Suffixes"]) -> "Suffixes":
        columns = zip(
            *[(chunk.heads, chunk.text, chunk.route) for chunk in chunks], strict=True
        )
        return Suffixes(chunks[0].window, *map(np.concatenate, columns))

    def front_coded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bytes that the headers do not imply, and their count per row."""
        mask = _stored_byte_mask(self.heads, self.window)
        return self.text[mask], np.count_nonzero(mask, axis=1)

    @staticmethod
    def from_front_coded(
        window: int, headers: np.ndarray, data: np.ndarray
    ) -> "Suffixes":
        mask = _stored_byte_mask(headers, window)
        text = np.zeros(mask.shape, np.uint8)
        text[mask] = data
        suffixes = Suffixes(window, headers, text, np.zeros(len(headers), np.uint64))
        restore_prefixes(suffixes.strings, np.ascontiguousarray(headers["shared"]))
        return suffixes


def max_anchor_offset(window: int) -> int:
    """Return the largest anchor offset in a window; the n-gram fills about a quarter of a window."""
    return window - max(8, window // 32 * 8)


def _stored_byte_mask(headers: np.ndarray, window: int) -> np.ndarray:
    offsets = np.arange(-max_anchor_offset(window), window, dtype=np.int16)
    mask = (offsets >= -headers["farthest"][:, None]) & (
        offsets < window - headers["nearest"][:, None]
    )
    mask[:, -window:] &= offsets[-window:] >= headers["shared"][:, None]
    return mask


def build_anchored_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    digests: np.ndarray,
    window: int,
    hot_anchors: np.ndarray,
) -> Iterator[Suffixes]:
    """Yield suffixes that represent each window of the texts in ``data`` exactly once.

    A window whose anchor's routing key is in ``hot_anchors`` gets its own suffix instead, routed by
    a hash of the whole window. This avoids skew from phrases that occur in many different contexts.
    """
    max_offset = max_anchor_offset(window)
    contexts = sliding_window_view(
        np.pad(data, (max_offset, window)), max_offset + window
    )
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        base_hashes = _hash_8grams(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
        )
        ngram_hashes = _hash_ngrams(base_hashes, window - max_offset)
        anchor, window_offsets = find_runs(
            _sliding_argmin(ngram_hashes, max_offset + 1)
        )
        route = mix64(ngram_hashes[anchor])

        doc_idx = np.searchsorted(offsets, batch_start + anchor, side="right") - 1
        first = np.maximum(window_offsets[:-1], offsets[doc_idx] - batch_start)
        last = np.minimum(
            window_offsets[1:] - 1, offsets[doc_idx + 1] - batch_start - window
        )
        is_hot = np.isin(route, hot_anchors)
        anchor_idx, shift = expand_sizes(
            np.where(first > last, 0, np.where(is_hot, last - first + 1, 1))
        )
        doc_idx = doc_idx[anchor_idx]
        is_hot = is_hot[anchor_idx]
        route = route[anchor_idx]
        first = first[anchor_idx] + shift
        anchor = np.where(is_hot, first, anchor[anchor_idx])
        last = np.where(is_hot, first, last[anchor_idx])
        if is_hot.any():
            route[is_hot] = mix64(_hash_ngrams(base_hashes, window)[first[is_hot]])

        headers = np.zeros(len(doc_idx), SUFFIX_HEADER_DTYPE)
        headers["doc_id"], headers["digest"] = doc_ids[doc_idx], digests[doc_idx]
        headers["position"] = batch_start + anchor - offsets[doc_idx]
        headers["nearest"], headers["farthest"] = anchor - last, anchor - first
        yield Suffixes(
            window,
            headers,
            contexts[batch_start + anchor] * _stored_byte_mask(headers, window),
            route,
        )


def _hash_8grams(data: np.ndarray) -> np.ndarray:
    """Hash the eight bytes starting at each position."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return hashes ^ (hashes >> 32)


def _hash_ngrams(base_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position by combining their 8-gram hashes."""
    hashes = np.zeros(len(base_hashes) - length + 8, np.uint64)
    for start in [*range(0, length - 8, 8), length - 8]:
        hashes += base_hashes[start : start + len(hashes)]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of every ``width`` consecutive hashes, leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def find_duplicate_spans(
    suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows among suffixes, given their sort ``order`` and its LCP array.

    Returns the spans of the windows that also occur earlier among these suffixes, and ``order``
    without the suffixes that contain no first occurrence, since those need no further comparison.
    """
    window = suffixes.window
    max_offset = suffixes.reach
    same_ngram = lcp >= window - max_offset
    is_candidate = same_ngram | np.roll(same_ngram, -1)
    rows, lcp = order[is_candidate], lcp[is_candidate]
    headers = suffixes.heads.take(rows)
    reversed_context = suffixes.text[rows, max_offset - 1 :: -1]
    context_order = argsort_byte_strings(reversed_context)
    context_lcp = common_prefix_lengths(reversed_context[context_order])

    corpus_order = np.lexsort(
        (headers["position"], headers["digest"], headers["doc_id"])
    )
    rows = rows[corpus_order]
    headers = headers.take(corpus_order)
    context_rank = np.argsort(context_order)[corpus_order]
    nearest = headers["nearest"].copy()
    farthest = headers["farthest"].copy()
    locations = headers[["doc_id", "digest", "position"]]
    location_rank = np.cumsum(locations != np.roll(locations, 1))

    min_dup_offset = np.full(len(rows), max_offset)
    max_dup_offset = np.full(len(rows), -1)
    has_first_occurrence = np.zeros(len(rows), bool)
    for offset in range(max_offset + 1):
        active = np.flatnonzero((nearest <= offset) & (offset <= farthest))
        # Duplicate input rows repeat the same occurrence, which must not match itself.
        active = active[np.diff(location_rank[active], prepend=-1) > 0]
        suffix_group = np.cumsum(lcp < window - offset)[corpus_order[active]]
        context_group = np.cumsum(context_lcp < offset)[context_rank[active]]
        is_duplicate = pd.Index(
            mix64((suffix_group << 32 | context_group).view(np.uint64))
        ).duplicated()
        has_first_occurrence[active[~is_duplicate]] = True
        duplicates = active[is_duplicate]
        min_dup_offset[duplicates], max_dup_offset[duplicates] = (
            np.minimum(min_dup_offset[duplicates], offset),
            offset,
        )

    # All windows of a suffix overlap at its anchor, so its duplicate windows form a single span.
    spans = np.empty(len(rows), SPAN_DTYPE)
    spans["doc_id"], spans["digest"] = headers["doc_id"], headers["digest"]
    spans["start"], spans["end"] = (
        headers["position"] - max_dup_offset,
        headers["position"] - min_dup_offset + window,
    )
    is_unresolved = np.ones(len(suffixes), bool)
    is_unresolved[rows] = has_first_occurrence
    return (
        _merge_overlapping_spans(spans[max_dup_offset >= 0]),
        order[is_unresolved[order]],
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge consecutive overlapping spans, such as those produced by a long duplicate substring."""
    previous = np.roll(spans, 1)
    is_group_start = (spans["start"] > previous["end"]) | (
        spans["end"] < previous["start"]
    )
    is_group_start |= (spans["doc_id"] != previous["doc_id"]) | (
        spans["digest"] != previous["digest"]
    )
    is_group_start[:1] = True
    group_starts = np.flatnonzero(is_group_start)
    merged = spans.take(group_starts)
    merged["start"] = np.minimum.reduceat(spans["start"], group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged
