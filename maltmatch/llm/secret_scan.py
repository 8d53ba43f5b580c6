"""Detect and redact credentials.

Regex patterns match secrets that are recognizable by format. Other literals are detected by data
flow: texts are parsed into assignments, constants are propagated between variables, and each value
is scored by the sensitivity of its target's name and by how much it resembles a secret.
"""

import functools
import re
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from maltmatch.llm.assignments import ASSIGNMENT_MARKER_PATTERN, parse_assignments
from maltmatch.llm.batches import apply_text_udf
from maltmatch.llm.documents import columns_except, text_or_empty
from maltmatch.llm.folding import score_literals

# Secret kinds detected by regex alone, as (pattern, minimum length). The minimum length applies to
# the last capture group, which holds the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "literal")

# Confidence that a variable holds a secret, keyed by a regex over the words in its name.
SENSITIVE_NAMES = {
    r"pass(word|wd|phrase|code)|\bp(wd?|ass)": 1.0,
    r"secret|credentials?": 1.0,
    r"(api|access|private|secret|signing|encryption|master|auth|licen[cs]e) ?key": 1.0,
    r"(api|access|auth|bearer|refresh|session) ?token": 1.0,
    r"token|\bauth(orization)?": 0.7,
    r"\b(key|salt|cookie)": 0.5,
}
# After a sensitive keyword, these words indicate metadata such as a location, format or prompt.
_DESCRIPTIVE_WORDS = frozenset(
    "algorithm arn column count description dir endpoint env error expires expiry field file"
    " filename format header help hint id input kind label len length limit location max message"
    " method min mode msg name param path pattern placeholder policy prefix prompt provider rate"
    " ref regex required reset rule rules size strength text timeout title ttl type uri url var"
    " version".split()
)
THRESHOLD = 0.5
MASK = "[REDACTED]"

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_secrets(
    docs: DataFrame,
    names: Mapping[str, float] = SENSITIVE_NAMES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` span of every secret in ``text``.

    Offsets are in code points and the end is exclusive. Spans are sorted by start and then in
    :data:`SECRET_KINDS` order; spans of different kinds may overlap. A regex span covers the full
    match, so an ``assign`` span starts at the name. A ``literal`` is reported if its highest score
    across uses is at least ``threshold``, unless a regex already matched the same value span.

    Null or empty text has no secrets. Long texts and values are scanned in full, in linear time.
    All rows, including duplicates, and all columns are preserved, except that an existing
    ``secrets`` column is replaced.
    """
    return docs.select(
        *columns_except(docs, ["secrets"]), _detect_secret_spans(names, threshold)
    )


def redact_secrets(
    docs: DataFrame,
    names: Mapping[str, float] = SENSITIVE_NAMES,
    threshold: float = THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Replace the :func:`find_secrets` spans with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. In an assignment, only the value is redacted. Texts without
    secrets, including nulls, are unchanged.
    """
    secrets = _detect_secret_spans(names, threshold, to_mask=True)
    scanned = docs.select(F.struct("*").alias("row"), "text", secrets)
    masked = _mask_spans(F.make_valid_utf8("text"), F.col("secrets"), mask)
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return scanned.select(F.inline(F.array(F.col("row").withField("text", text))))


def name_sensitivity(name: str, names: Mapping[str, float] = SENSITIVE_NAMES) -> float:
    """Score the sensitivity of a name in any common casing, such as ``dbPassword`` or ``API_KEY``.

    A plural or a suffix, as in ``DB_PASSWORD_PROD``, penalizes high-confidence keywords slightly
    and low-confidence ones heavily. A keyword followed by a word like ``file`` or ``length`` is
    ignored, since the name then refers to metadata about a secret.
    """
    words = " ".join(_NAME_WORD.findall(name)).lower()
    max_score = 0.0
    for pattern, weight in names.items():
        if last_match := re.fullmatch(rf".*(?:{pattern})(?P<rest>s?\b.*)", words):
            if _DESCRIPTIVE_WORDS.isdisjoint(last_match["rest"].split()):
                max_score = max(
                    max_score, 0.9 * weight**2 if last_match["rest"] else weight
                )
    return max_score


def _detect_secret_spans(
    names: Mapping[str, float], threshold: float, to_mask: bool = False
) -> Column:
    """Build the ``secrets`` column. With ``to_mask``, spans are value-only and use byte offsets."""
    scan_batch = functools.partial(
        _scan, names=dict(names), threshold=threshold, to_mask=to_mask
    )
    return apply_text_udf(
        scan_batch, from_arrow_type(_SPANS_TYPE), F.make_valid_utf8(text_or_empty())
    ).alias("secrets")


def _scan(
    texts: pa.Array, names: Mapping[str, float], threshold: float, to_mask: bool
) -> pa.Array:
    def find_matching_rows(pattern: str) -> list[tuple[int, str]]:
        """Prefilter with Arrow's regex engine, which skips non-matches much faster than Python."""
        rows = np.flatnonzero(pc.match_substring_regex(texts, pattern))
        return list(zip(rows.tolist(), texts.take(rows).to_pylist(), strict=True))

    findings = [[] for _ in range(len(texts))]
    value_spans = defaultdict(set)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, text in find_matching_rows(pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = value_span = match.span(match.lastindex)
                if end - start >= min_length:
                    value_spans[row].add(value_span)
                    findings[row].append(
                        (kind, *(value_span if to_mask else match.span()))
                    )

    sensitivity = functools.cache(functools.partial(name_sensitivity, names=names))
    for row, text in find_matching_rows(ASSIGNMENT_MARKER_PATTERN):
        scores = score_literals(parse_assignments(text, sensitivity), sensitivity)
        spans = scores.keys() - value_spans[row]
        findings[row] += [
            ("literal", *span) for span in spans if scores[span] >= threshold
        ]

    for row, spans in enumerate(findings):
        spans.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2]))
        if spans and to_mask:
            findings[row] = _to_byte_offsets(texts[row], spans)
    return pa.array(findings, _SPANS_TYPE)


def _to_byte_offsets(text: pa.StringScalar, spans: list[tuple]) -> list[tuple]:
    """Convert span offsets from code points to UTF-8 bytes."""
    text_bytes = np.frombuffer(text.as_buffer(), np.uint8)
    byte_offsets = np.append(np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes))
    return [
        (kind, byte_offsets[start], byte_offsets[end]) for kind, start, end in spans
    ]


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range covered by ``spans`` in ``text`` with ``mask``.

    ``spans`` must use byte offsets and be sorted by start. Once the ends are also sorted, each
    unmasked gap lies between an end and the next start.
    """
    ends = F.array_prepend(F.sort_array(spans.end), 0)
    gaps = F.arrays_zip(ends.alias("start"), spans.start.alias("end"))
    gaps = F.filter(
        gaps, lambda gap, index: (index == 0) | F.nvl(gap.start < gap.end, F.lit(True))
    )

    def join_gaps(text_bytes: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return F.substr(
                text_bytes,
                gap.start + 1,
                F.nvl(gap.end, F.length(text_bytes)) - gap.start,
            )

        return F.array_join(F.transform(gaps, slice_gap).cast("array<string>"), mask)

    return F.transform(F.array(text.cast("binary")), join_gaps)[0]
