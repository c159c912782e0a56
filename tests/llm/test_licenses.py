import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    row,
    with_extra_columns,
)
from tests.support import read_rows, values
from viewledger.llm import jobs, patience
from viewledger.llm.license_templates import TEMPLATES, LicenseTemplate
from viewledger.llm.licenses import with_licenses


def scan(spark, texts, **options):
    df = documents(spark, [row(doc_id, text) for doc_id, text in enumerate(texts)])
    return with_licenses(df, **options).collect()


@given(st.lists(st.integers(0, 20), max_size=8, unique=True))
def test_finds_longest_increasing_subsequence(numbers):
    result = [
        number
        for _, number in patience.longest_increasing_subsequence(
            list(enumerate(numbers))
        )
    ]
    assert result == sorted(result) and tuple(result) in combinations(
        numbers, len(result)
    )
    assert not any(
        list(seq) == sorted(seq) for seq in combinations(numbers, len(result) + 1)
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignments_pair_equal_words_in_order(text, template):
    pairs = patience.align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(patience.align(f"xy{template}z", template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    text = "the z the cat x the dog".split()
    template = "the cat the dog z".split()
    assert patience.align(text, template) == [(2, 0), (3, 1), (5, 2), (6, 3)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(30, 1)}\n{template.text}\n{generate_text(30, 2)}"
        for template in TEMPLATES
    ]
    for template, result in zip(TEMPLATES, scan(spark, texts)):
        assert [(match.license, match.coverage) for match in result.matches] == [
            (template.license, 1)
        ]


def test_reworded_license_in_comments_has_partial_coverage(spark):
    text = (
        TEMPLATES[0]
        .text.upper()
        .replace("\n", "\n * ")
        .replace("FREE OF CHARGE", "gratis")
    )
    [result] = scan(spark, [text.replace("MERGE", "MERGE, fold, staple")])
    assert result.license == "MIT" and 0.9 < result.coverage < 1


def test_coverage_and_offsets_use_full_license_text(spark):
    grant = (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies"
    )
    warranty = (
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"
    )
    liability = (
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
        "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"
    )
    excerpts = [
        ". ".join([grant, warranty, liability][:n_clauses]) for n_clauses in (1, 2, 3)
    ]
    word_counts = [len(re.findall(r"\w+", excerpt)) for excerpt in excerpts]
    texts = [
        f"All rights reserved. {excerpt}. {generate_text(200, 1)}"
        for excerpt in excerpts
    ]
    for excerpt, word_count, result in zip(excerpts, word_counts, scan(spark, texts)):
        assert (result.license, result.coverage) == (
            "ISC",
            word_count / word_counts[-1],
        )
        assert [
            result.text[match.start : match.end] for match in result.matches[1:]
        ] == [excerpt]


@pytest.mark.parametrize(
    "name, ending",
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
    ],
)
def test_adjacent_truncated_and_full_licenses_match_separately(spark, name, ending):
    full_text = " ".join(next(t.text for t in TEMPLATES if t.license == name).split())
    opening = re.split(r"\w+ SOFTWARE IS PROVIDED", full_text)[0]
    [result] = scan(spark, [f"{opening} {full_text}"])
    first, second = result.matches
    assert first.license == second.license == name
    assert first.coverage < 0.6 and second.coverage == 1
    assert result.text[: second.end].endswith(ending)


def test_notice_after_license_opening_is_not_matched_as_disclaimer(spark):
    opening = next(t.opening for t in TEMPLATES if t.license == "BSD-3-Clause")
    notice = "This work is licensed under the GNU General Public License, version 3."
    [result] = scan(spark, [opening + notice])
    assert [match.license for match in result.matches] == ["BSD-3-Clause", "GPL-3.0"]


def test_finds_all_notices_and_offsets_in_long_text(spark):
    notices = ["All rights reserved"] * 3 + ["Released under the MIT License"] * 2
    text = f"{generate_text(50_000, 1)} 🙂 " + ".\n".join(notices)
    [result] = scan(spark, [text])
    assert [text[match.start : match.end] for match in result.matches] == notices
    assert result.license == "MIT"


def test_finds_short_notices_with_insertions_around_license_name(spark):
    notices = {
        "Released under the terms of the MIT License": "MIT",
        "Released under the very liberal terms and conditions of the MIT License": "MIT",
        "Licensed under the Apache Software Foundation's open source License, Version 2.0": (
            "Apache-2.0"
        ),
    }
    texts = [
        f"{generate_text(30, 1)} {notice}. {generate_text(30, 2)}" for notice in notices
    ]
    for (notice, name), result in zip(notices.items(), scan(spark, texts)):
        assert (result.license, result.coverage) == (name, 1)
        assert [result.text[match.start : match.end] for match in result.matches] == [
            notice
        ]


def test_adjacent_notice_matches_do_not_overlap(spark):
    notices = ["Licensed under the BSD 2-Clause License", "under CC BY 4.0"]
    [result] = scan(spark, [", pictures ".join(notices)])
    assert [result.text[match.start : match.end] for match in result.matches] == notices


def test_scattered_words_and_unknown_licenses_do_not_match(spark):
    scattered = f" {generate_text(10, 1)} ".join(
        "Released under the MIT License".split()
    )
    unknown_license = "Released under the Acme License."
    texts = [
        scattered,
        unknown_license,
        "reserved rights all",
        "All rights",
        "reserved",
    ]
    assert [result.matches for result in scan(spark, texts)] == [[]] * len(texts)


def test_breaks_ties_by_template_order(spark):
    templates = [
        LicenseTemplate(name, "custom", "free to share") for name in ("first", "second")
    ]
    assert scan(spark, ["Free to share!"], templates=templates)[0].license == "first"
    with pytest.raises(ValueError):
        scan(
            spark,
            [],
            templates=[LicenseTemplate("x", "custom", "free to share", "absent")],
        )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result_df = with_licenses(with_extra_columns(odd_documents, "license", "start"))
    columns = ("license", "coverage", "matches", "start")
    assert values(result_df, *columns) == [(None, 0, [], "extra")] * len(EDGE_CASE_ROWS)
    assert with_licenses(no_documents).collect() == []


def test_job_finds_exactly_the_documents_with_license_notices(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = {
        doc["doc_id"] for doc in rows if any(t.text in doc["text"] for t in TEMPLATES)
    }
    matched_df = jobs.license_scan(spark, sample_dir).where("coverage = 1")
    assert expected and set(values(matched_df, "doc_id")) == expected
