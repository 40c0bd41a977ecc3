"""Tests that license detection matches a brute-force comparison of all passages and windows with all templates."""

import random

import regex

from firmrisk.llm import queries
from firmrisk.llm.license_templates import (
    PARAGRAPHS,
    LicenseTemplate,
    build_standard_templates,
)
from firmrisk.llm.licenses import PASSAGE_BREAKS, SENTENCE_BREAK, with_licenses
from firmrisk.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)
from tests.support import collect_column, physical_plan


def bigrams(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licence", "license"))
    return frozenset(zip(words, words[1:]))


def matching_windows(text):
    words = list(
        regex.finditer(
            r"[\p{L}\p{N}]+", text := text.lower().replace("licence", "license")
        )
    )
    text_bigrams = [(left[0], right[0]) for left, right in zip(words, words[1:])]
    candidates = []
    for name, _, template_text in build_standard_templates():
        template_bigrams = bigrams(template_text)
        size = len(regex.findall(r"[\p{L}\p{N}]+", template_text)) - 1
        if template_bigrams.isdisjoint(text_bigrams):
            continue
        for offset in range(max(len(text_bigrams) - size, 0) + 1):
            window_bigrams = set(text_bigrams[offset : offset + size])
            overlap = len(window_bigrams & template_bigrams)
            total_size = len(window_bigrams) + len(template_bigrams)
            if 2 * overlap / total_size >= 0.8:
                window = text[
                    words[offset].start() : words[: offset + size + 1][-1].end()
                ]
                window_breaks, template_breaks = (
                    len(regex.findall(SENTENCE_BREAK, part))
                    for part in (window, template_text)
                )
                if (
                    2 * (overlap - max(window_breaks - template_breaks, 0)) / total_size
                    >= 0.8
                ):
                    extended_overlap = len(
                        template_bigrams.intersection(
                            text_bigrams[offset : offset + 2 * size]
                        )
                    )
                    candidates.append(
                        (
                            2 * overlap / total_size,
                            overlap,
                            extended_overlap,
                            name,
                            offset,
                            offset + size,
                        )
                    )
    for window in candidates:
        dice, overlap, _, name, start, end = window
        if not any(
            other > window and other[-2] < end and start < other[-1]
            for other in candidates
        ):
            yield overlap, dice, name


def brute_force_license_matches(texts):
    templates = [
        (template.license, bigrams(template.text))
        for template in build_standard_templates()
    ]
    for text in texts:
        passages = {
            text,
            *(
                part
                for delimiter in PASSAGE_BREAKS
                for part in regex.split(delimiter, text)
            ),
        }
        best_matches = [
            max(
                (2 * len(a & b) / (len(a) + len(b)), name, len(a & b))
                for name, b in templates
            )
            for a in set(map(bigrams, passages))
        ]
        matches = [
            (overlap, dice, name) for dice, name, overlap in best_matches if dice >= 0.8
        ]
        matches += [
            window
            for window in matching_windows(text)
            if all(
                overlap < window[0] for overlap, _, name in matches if name == window[2]
            )
        ]
        yield max(matches, default=(0, None, None))[1:]


def test_detects_every_template_embedded_in_prose(spark):
    templates = build_standard_templates()
    texts = [
        f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
        for template in templates
    ]
    result = with_licenses(make_documents(spark, texts)).select(
        "license", "license_category", "dice"
    )
    assert has_same_rows(
        result, [(template.license, template.category, 1.0) for template in templates]
    )


def test_detects_wrapped_headers_and_inline_notices_but_ignores_mentions(spark):
    # Synthetic source files and pages.
    words = PARAGRAPHS["GPL-2.0"].replace("This program", "Frobnicator").split()
    header = "\n".join(
        " * " + " ".join(words[offset : offset + 9])
        for offset in range(0, len(words), 9)
    )
    texts = [
        f"/* Copyright 2020 Nobody. All rights reserved.\n *\n{header}\n *\n */ int main();",
        f"{generate_text(1, 40)}. RELEASED UNDER THE MIT LICENCE! {generate_text(2, 40)}",
        "We compared the MIT License with the Apache License and liked neither.",
    ]
    scanned = with_licenses(make_documents(spark, texts))
    assert collect_column(scanned, "license", "doc_id") == ["GPL-2.0", "MIT", None]
    matches = collect_column(scanned, "license_matches", "doc_id")[0]
    assert {match.license for match in matches} == {
        "GPL-2.0",
        "LicenseRef-All-Rights-Reserved",
    }


def test_detects_notices_within_longer_sentences(spark):
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    # Synthetic notices and sentences.
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme, all rights reserved.": [all_rights_reserved],
        "İzmir Ltd, all rights reserved, but Released under the ISC Licence for now": [
            "ISC",
            all_rights_reserved,
        ],
        "Unless a page says otherwise this work is licensed under CC BY-NC-SA 4.0 by its authors": [
            "CC-BY-NC-SA-4.0"
        ],
        "Our small tool is distributed under the terms of the GNU General Public License (GPL), "
        "version 2, and comes without any warranty": ["GPL-2.0"],
        "The club sold all rights. Reserved seats stay valid.": [],
    }
    matches_by_doc = collect_column(
        with_licenses(make_documents(spark, expected)), "license_matches", "doc_id"
    )
    assert [[match.license for match in matches] for matches in matches_by_doc] == list(
        expected.values()
    )
    assert [
        (matches[0].dice, matches[0].passage) for matches in matches_by_doc[:3]
    ] == [
        (1.0, "licensed under the MIT License"),
        (1.0, "all rights reserved"),
        (1.0, "Released under the ISC Licence"),
    ]


def test_pruning_preserves_matches_for_noisy_notices(spark):
    # Synthetic notices with random word deletions and additions.
    rng = random.Random(0)
    texts = [
        " ".join(word for word in template.text.split() if rng.random() > 0.06)
        + " "
        + generate_text(1, n_extra_words)
        for template in build_standard_templates()
        for n_extra_words in (0, 2, 5)
    ]
    result = with_licenses(make_documents(spark, texts)).select(
        "doc_id", "dice", "license"
    )
    assert has_same_rows(
        result,
        [
            (doc_id, *best_match)
            for doc_id, best_match in enumerate(brute_force_license_matches(texts))
        ],
    )


def test_dice_threshold_is_inclusive_at_size_bounds(spark):
    docs = make_documents(
        spark, ["a b c d e", "a b c d", "a b c d e f g h i j", "a b c d e f g h i j k"]
    )
    scanned = with_licenses(
        docs, [LicenseTemplate("own", "permissive", "a b c d e f g")]
    )
    assert collect_column(scanned, "dice", "doc_id") == [0.8, None, 0.8, 1.0]
    # The last text is too long to match as a whole, but contains the template verbatim.
    assert [
        match.passage
        for match in collect_column(scanned, "license_matches", "doc_id")[3]
    ] == ["a b c d e f g"]


def test_detects_no_license_in_edge_case_rows_or_empty_input(spark):
    scanned = with_licenses(make_edge_case_documents(spark)).select(
        "doc_id", "license", "license_matches"
    )
    assert has_same_rows(
        scanned, [(doc_id, None, []) for doc_id, _ in make_edge_case_rows()]
    )
    assert with_licenses(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force_without_python_udfs_or_shuffle(
    spark, small_data_dir
):
    rows = read_table(spark, small_data_dir, "documents").collect()
    expected = [
        (row.doc_id, *best_match)
        for row, best_match in zip(
            rows, brute_force_license_matches(row.text for row in rows)
        )
    ]
    result = queries.license_findings(spark, small_data_dir)
    assert any(name for _, _, name in expected)
    assert has_same_rows(result.select("doc_id", "dice", "license"), expected)
    assert not any(
        node in physical_plan(result) for node in ("Exchange", "Python", "Arrow")
    )
