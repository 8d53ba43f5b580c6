"""Tests for license scanning. Files and owners are fictional; notices are based on public licenses."""

import random
import re
from collections import Counter

import pytest

from maltmatch.llm import reports, reports_sql
from maltmatch.llm.license_scan import LicenseIndex, MatchConfig, drop_by_license
from maltmatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.helpers import assert_same_rows, get_executed_plan, run_sql
from tests.llm.brute_force import normalize_words
from tests.llm.odd_texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

GNU_NOTICE_TEMPLATE = """/* Frobnicator is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} Public License as published
 * by the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version. */"""
EDITED_MIT_LICENSE = """# Permission is hereby granted, free of charge, to anybody obtaining a copy of
# Frobnicator, its manual and associated documentation files, to deal in the Software {}
# restriction, including the rights to use, copy, modify, merge, publish, distribute, sublicense or
# sell copies"""

EXPECTED_LABELS = {
    GNU_NOTICE_TEMPLATE.format("General", 2): "gpl,gpl-2.0",
    GNU_NOTICE_TEMPLATE.format("General", 3): "gpl,gpl-3.0",
    GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1): "lgpl,lgpl-2.1",
    GNU_NOTICE_TEMPLATE.format("Affero General", 3): "agpl,agpl-3.0",
    EDITED_MIT_LICENSE.format("without"): "mit",
    EDITED_MIT_LICENSE.format("without any fee but with a"): "",
    "// SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "# SPDX-License-Identifier: (ISC OR Zlib) AND GPL-2.0-or-later": "gpl-2.0,isc,zlib",
    "# SPDX-License-Identifier: LicenseRef-Frobnicator AND LGPL-3.0-only": "lgpl-3.0",
    "Choose MIT or Apache 2.0 and write an SPDX license tag, not an identifier.": "",
    "Available under the GNU Lesser General Public License.": "lgpl",
    "Released under the MIT Licence; the fonts are GPLv3+.": "gpl-3.0,mit",
    "Photo by Ann Example, CC BY-NC-SA 4.0": "cc-by,cc-by-nc,cc-by-nc-sa",
    "Under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by,cc-by-sa",
    'Licensed under the Apache License, Version 2.0 (the "License")': "apache,apache-2.0",
    "The Apache License is long. Version 2.0 of this essay is not.": "apache",
    "(c) Example Ltd. ALL RIGHTS RESERVED. Parts: MIT license.": "all-rights-reserved,mit",
    "A general license lets the public see the gnu; rights are reserved for all.": "",
    "Submit license forms to acc by noon.": "",
}


def reference_matches(
    texts: list[str], templates: list[LicenseTemplate], config: MatchConfig
) -> list[list[tuple]]:
    """Find matches by brute force, trying every template at every word position of every text."""
    tokenized_texts = list(map(normalize_words, texts))
    doc_frequency = Counter(word for words in tokenized_texts for word in set(words))

    def match_template(words: list[str], template: LicenseTemplate) -> list[tuple]:
        template_words = normalize_words(template.text)
        phrase_offset = len(normalize_words(template.text.split("[")[0]))
        phrases = [
            normalize_words(phrase)
            for phrase in re.findall(r"\[(.*?)\]", template.text)
        ]
        rare_words = sorted(
            set(template_words) & set(words), key=lambda w: (doc_frequency[w], w)
        )[: config.rare_words]
        word_at, matches = dict(enumerate(words)), []
        for position in range(len(words)):
            if words[position : position + len(phrases[0])] != phrases[0]:
                continue
            starts = range(
                position - phrase_offset - config.slack,
                position - phrase_offset + config.slack + 1,
            )
            votes = max(
                sum(
                    word_at.get(i) == w in rare_words
                    for i, w in enumerate(template_words, s)
                )
                for s in starts
            )
            window = words[max(starts[0], 0) : starts[-1] + len(template_words)]
            has_all_phrases = all(
                f" {' '.join(p)} " in f" {' '.join(window)} " for p in phrases
            )
            score = len(set(template_words) & set(window)) / len(set(template_words))
            if (
                votes >= min(config.votes, len(template_words))
                and has_all_phrases
                and score >= config.min_score
            ):
                matches.append((position, template.label, template.kind, score))
        return matches

    return [
        sorted(m for template in templates for m in match_template(words, template))
        for words in tokenized_texts
    ]


def run_license_scan(
    spark, texts, templates=TEMPLATES, config=MatchConfig()
) -> list[list[tuple]]:
    docs = documents(spark, texts)
    result_df = (
        LicenseIndex.build(docs, templates)
        .scan(docs, config)
        .select("doc_id", "licenses")
    )
    return [list(map(tuple, row.licenses)) for row in sorted(result_df.collect())]


def test_labels_notices_without_false_positives(spark, data_folder):
    texts = [
        f"{generate_text(i, 40)}\n{text}\n{generate_text(i, 15)}"
        for i, text in enumerate(EXPECTED_LABELS)
    ]
    report = reports.license_findings(
        spark, data_folder(documents=documents(spark, texts))
    )
    rows = sorted(report.collect())
    assert dict(zip(EXPECTED_LABELS, (row.labels for row in rows))) == EXPECTED_LABELS
    assert all(0.65 <= row.score <= 1 if row.labels else row.score == 0 for row in rows)
    assert not re.search("Exchange|Python|Arrow|RDD", get_executed_plan(report))


def test_edited_templates_are_detected_and_match_brute_force(spark):
    rng = random.Random(0)

    def apply_random_edits(template: LicenseTemplate) -> str:
        parts = re.findall(r"\[.*?\]|\S+", template.text)
        for _ in range(len(parts) // 12):
            parts.insert(rng.randrange(len(parts)), generate_text(rng.random(), 2))
            parts.remove(rng.choice([part for part in parts if "[" not in part]))
        return f"{generate_text(1, 20)} {' '.join(parts)} {generate_text(2, 20)}"

    texts = [apply_random_edits(template) for template in TEMPLATES * 3]
    actual = run_license_scan(spark, texts)
    assert actual == reference_matches(texts, TEMPLATES, MatchConfig())
    assert all(
        t.label in [match[1] for match in matches]
        for t, matches in zip(TEMPLATES * 3, actual)
    )


def test_small_vocabulary_with_repeated_words_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdef", range(6, 0, -1), k=n % 40)) for n in range(200)
    ]
    templates = [
        LicenseTemplate(text, text)
        for text in ("[a a]", "b [a] c [d e] a", "f e [b] b c d")
    ]
    strict_config = MatchConfig(rare_words=3, votes=2, slack=2, min_score=0.7)
    expected = reference_matches(texts, templates, strict_config)
    assert run_license_scan(spark, texts, templates, strict_config) == expected
    assert expected != reference_matches(texts, templates, MatchConfig(6, 2, 2, 0.7))


def test_mentions_match_reference_sql_on_edge_cases(spark, data_folder):
    fragments = [
        "GNU general-Public",
        *"license LICENSE licenſe mit MİT apache cc by".split(),
    ]
    rng = random.Random(2)
    random_texts = [
        rng.choice(" _\n ").join(rng.choices(fragments, k=30)) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        f"mit license {LONG_TEXT} cc by",
        "cc by " * 20_000,
        random_texts[0],
    ]
    ids = [None, *range(1, len(texts) - 1), len(EDGE_CASE_TEXTS)]
    docs = add_conflicting_columns(documents(spark, texts, ids), "licenses", "n_words")
    data_dir = data_folder(documents=docs)
    expected = run_sql(data_dir, reports_sql.LICENSE_MENTIONS, ["documents"])
    assert_same_rows(
        reports.license_findings(spark, data_dir).drop("labels", "score"), expected
    )


def test_only_non_alphanumeric_ascii_characters_are_word_delimiters(spark):
    characters = [
        *map(chr, range(0x180)),
        "\u2003",
        "\u3000",
        "\U0001f37a",
        "\U00010020",
    ]
    results = run_license_scan(
        spark, [f"MIT{character}License" for character in characters]
    )
    delimiters = [
        character for character, matches in zip(characters, results) if matches
    ]
    assert delimiters == [
        character
        for character in characters
        if character.isascii() and not character.isalnum()
    ]


def test_detects_notice_between_very_long_multibyte_words(spark):
    word = "aé\U0001f37a" * 200_000
    assert run_license_scan(spark, [f"{word} MIT License {word}"]) == [
        [(1, "mit", "mention", 1.0)]
    ]


def test_labels_include_mentions_and_versions_on_realistic_documents(spark, sample_dir):
    report = reports.license_findings(spark, sample_dir)
    expected = run_sql(sample_dir, reports_sql.LICENSE_MENTIONS, ["documents"])
    assert_same_rows(report.drop("labels", "score"), expected)
    label_pairs = {(row.base_labels, row.labels) for row in report.collect()}
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for base_labels, labels in label_pairs
    )
    assert ("apache", "apache,apache-2.0") in label_pairs


def test_detects_blocked_license_in_compound_spdx_tag(spark):
    tags = [
        f"SPDX-License-Identifier: {expression}"
        for expression in ("MIT AND GPL-3.0-only", "MIT")
    ]
    filtered_df = drop_by_license(documents(spark, tags), ["gpl-3.0"])
    assert [row.text for row in filtered_df.collect()] == tags[1:]


def test_drop_by_license_removes_only_rows_with_blocked_licenses(spark):
    texts = ["CC BY-NC 4.0", "CC BY 4.0", "CC BY 4.0", None]
    docs = add_conflicting_columns(documents(spark, texts, [1, 1, 1, None]), "licenses")
    expected = docs.filter("NOT text <=> 'CC BY-NC 4.0'").toArrow()
    assert_same_rows(drop_by_license(docs, ["cc-by-nc"]), expected)
    assert drop_by_license(docs.limit(0), ["cc-by-nc"]).isEmpty()
    with pytest.raises(ValueError, match="no template has the label cc-nc"):
        drop_by_license(docs, ["cc-nc"])
    with pytest.raises(ValueError, match="key phrases"):
        LicenseIndex.build(docs, [LicenseTemplate("vague", "no phrase is marked")])
