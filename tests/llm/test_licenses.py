"""Tests for license scanning against exact shingle containment, using notices embedded in synthetic text."""

import random

import pytest

from airshed.llm.licenses import ScanSettings, find_licenses, scan_licenses
from airshed.llm.notices import build_license_templates
from airshed.llm.queries import license_notices
from airshed.sources.dataset import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_prose,
)
from tests.samples import make_df, collect_sorted

TEMPLATES_SCHEMA = "license string, text string"

DECLARATIONS = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "available under a creative commons\nattribution sharealike 4.0 licence": "CC-BY-SA-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License": (
        "GPL-2.0"
    ),
    "GNU Lesser General Public Licence, version 3": "LGPL-3.0",
}


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize(
    ("settings", "block_entries"),
    [
        (ScanSettings(), 2_000),
        (ScanSettings(window=4, stride=2, min_containment=0.7, rows_per_band=2), 10**6),
    ],
)
def test_matches_agree_with_exact_containment(spark, settings, block_entries):
    rng = random.Random(1)
    templates = {
        f"of {size}": [f"t{size}w{n}" for n in range(size)]
        for size in (3, 4, 9, 25, 120)
    }
    texts = []
    for offset in range(200):
        notice = list(rng.choice(list(templates.values())))
        for _ in range(rng.choice([0, 0, 1, 2, 7])):
            notice[rng.randrange(len(notice))] = "altered"
        texts.append(
            f"{make_prose(offset % 25, offset)} {' '.join(notice)} {make_prose(offset % 3 * 9, -offset)}"
        )
    containment_scores = (
        (
            doc_id,
            name,
            len(shingles(words) & shingles(text.split())) / len(shingles(words)),
        )
        for doc_id, text in enumerate(texts)
        for name, words in templates.items()
    )
    templates_df = make_df(
        spark,
        TEMPLATES_SCHEMA,
        [(name, " ".join(words)) for name, words in templates.items()],
    )
    matches_df = find_licenses(
        make_documents_df(spark, texts), templates_df, settings, block_entries
    )
    expected = sorted(
        match for match in containment_scores if match[2] >= settings.min_containment
    )
    assert collect_sorted(matches_df, "doc_id", "license", "containment") == expected


def test_common_declarations_match_only_expected_license(spark):
    non_matching = [
        "The MIT campus",
        "all the rights that are reserved",
        "a GNU General Public meeting",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            make_documents_df(spark, [*DECLARATIONS, *non_matching]),
            build_license_templates(spark),
        )
    )
    assert [row["licenses"] for row in rows] == [
        [name] for name in DECLARATIONS.values()
    ] + [[]] * len(non_matching)


def test_distinguishes_similarly_worded_notices(spark):
    common_suffix = "General Public License as published by the Free Software Foundation, either version 3 of the License"
    gpl, lgpl, agpl = (
        f"{name} {common_suffix}" for name in ("GNU", "GNU Lesser", "GNU Affero")
    )
    truncated_lgpl = lgpl.removesuffix(" License")
    texts = [
        gpl,
        lgpl,
        agpl,
        f"{gpl} {agpl}",
        f"{gpl}. {truncated_lgpl}. All rights reserved",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts), build_license_templates(spark))
    )
    assert [row["licenses"] for row in rows] == [
        ["GPL-3.0"],
        ["LGPL-3.0"],
        ["AGPL-3.0"],
        ["AGPL-3.0", "GPL-3.0"],
        ["GPL-3.0", "LGPL-3.0", "LicenseRef-All-Rights-Reserved"],
    ]


def make_bsd_license(markers, holder):
    """Build a BSD license text with one clause per list marker."""
    conditions = [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        f"Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ]
    clauses = "\n".join(
        f"{marker} {condition}" for marker, condition in zip(markers, conditions)
    )
    return (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        f"the following conditions are met:\n{clauses}\nTHIS SOFTWARE IS PROVIDED BY {holder.upper()} AND CONTRIBUTORS "
        '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
        f"MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {holder.upper()} OR "
        "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
        "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; "
        "OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
        "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
        "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
    )


def test_untitled_license_body_matches_only_expected_license(spark):
    # The second copyright holder is fictional.
    holders = ["the copyright holder", "Aldwick Mill Software"]
    marker_lists = [["1.", "2."], ["*"] * 2, ["1.", "2.", "3."], ["*"] * 3]
    bodies = {
        make_bsd_license(markers, holder): f"BSD-{len(markers)}-Clause"
        for markers in marker_lists
        for holder in holders
    }
    rows = collect_sorted_by_id(
        scan_licenses(
            make_documents_df(spark, list(bodies)), build_license_templates(spark)
        )
    )
    assert [row["licenses"] for row in rows] == [[name] for name in bodies.values()]


def test_notice_matches_at_any_position_but_not_when_fragmented(spark):
    filler = make_prose(100_000, 1)
    rows = [
        (1, f"{filler} a b c d"),
        (2, f"a b c {filler} b c d"),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "a b c d"),
    ]
    templates = [
        ("y", "a b c d"),
        ("x", "A, b, c, d"),
        (None, "a b c"),
        ("z", None),
        ("z", "a"),
    ]
    result_df = scan_licenses(
        make_df(spark, "doc_id bigint, text string", rows),
        make_df(spark, TEMPLATES_SCHEMA, templates),
    )
    assert collect_sorted(result_df, "doc_id", "license", "licenses") == [
        (None, "x", ["x", "y"]),
        (1, "x", ["x", "y"]),
        (2, None, []),
        (3, "x", ["x", "y"]),
    ]


def test_returns_no_matches_without_templates(spark):
    assert collect_sorted(
        scan_licenses(
            make_documents_df(spark, ["a b c"]), make_df(spark, TEMPLATES_SCHEMA, [])
        ),
        "licenses",
    ) == [[]]


def test_lsh_bands_bound_miss_probability_for_shortest_notice():
    settings = ScanSettings()
    assert settings.least_similarity == 1 / settings.window
    assert (
        1 - settings.least_similarity
    ) ** settings.bands <= settings.miss_probability


def test_detects_declared_licenses_in_dataset(spark, data):
    expected = [
        (
            doc_id,
            sorted(
                {
                    name
                    for line, name in DECLARATIONS.items()
                    if line.lower() in text.lower()
                }
            ),
        )
        for doc_id, text in collect_sorted(
            read_table(spark, data, "documents"), "doc_id", "text"
        )
    ]
    assert (
        collect_sorted(license_notices(spark, data), "doc_id", "licenses") == expected
    )
