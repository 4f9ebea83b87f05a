import textwrap

import pytest
from pyspark.sql import functions as F

from starwright.llm.license_templates import Template, build_standard_templates
from starwright.llm.licenses import scan_licenses
from starwright.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_indexed_corpus,
    generate_text,
)
from tests.support.frames import collect_sorted_tuples

TEMPLATES = build_standard_templates()
LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def licenses(spark, texts):
    scanned_df = scan_licenses(make_indexed_corpus(spark, texts))
    return [
        names for _, names in collect_sorted_tuples(scanned_df, "doc_id", "licenses")
    ]


def test_each_template_matches_only_its_own_license(spark):
    def format_as_comment(text):
        return "\n".join(f" * {line.upper()}" for line in textwrap.wrap(text, 40))

    texts = [
        f"{generate_text(1, 30)}\n{format_as_comment(text)}\n{generate_text(2, 9)}"
        for _, text in TEMPLATES
    ]
    assert licenses(spark, texts) == [[name] for name, _ in TEMPLATES]
    assert licenses(spark, [text for _, text in TEMPLATES]) == [
        [name] for name, _ in TEMPLATES
    ]


def test_reports_minor_edits_and_rejects_substantive_changes(spark):
    reworded = (
        LONGEST_TEMPLATES["MIT"]
        .replace("any person", "anyone")
        .replace("publish,", "publish, print,")
    )
    (finding,) = scan_licenses(make_indexed_corpus(spark, [reworded])).first().findings
    assert (finding.license, finding.missing) == ("MIT", ["any", "person"])
    assert finding.added == ["anyone", "print"] and finding.saved_bytes > 200

    non_matching = [
        LONGEST_TEMPLATES["MIT"].replace("is hereby", "is not hereby"),
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the Artistic License, Version 2.0.",
        "This is not released under the MIT License.",
        "The table is reserved for those with a driving licence and permission to park.",
    ]
    assert licenses(spark, non_matching) == [[]] * len(non_matching)


def test_detects_notices_at_any_offset_in_long_text(spark):
    notices = "Licenced under CC BY-SA 4.0. All rights reserved."
    texts = [f"{generate_text(0, 50_000)} {notices}"]
    for offset in range(0, 300, 7):
        texts.append(
            "the copy of " * offset
            + LONGEST_TEMPLATES["BSD-3-Clause"]
            + " and so" * 200
        )
    expected = [["CC-BY-SA-4.0", "LicenseRef-Proprietary"]] + [["BSD-3-Clause"]] * (
        len(texts) - 1
    )
    assert licenses(spark, texts) == expected


def assert_every_licence_line_is_reported(spark, data_dir):
    docs = read_documents(spark, data_dir)
    notices = [(name, text.lower()) for name, text in TEMPLATES]
    expected = [
        (doc_id, sorted({name for name, notice in notices if notice in text}))
        for doc_id, text in collect_sorted_tuples(
            docs.withColumn("text", F.lower("text")), "doc_id", "text"
        )
    ]
    assert any(names for _, names in expected)
    assert collect_sorted_tuples(scan_licenses(docs), "doc_id", "licenses") == expected


def test_detects_all_notices_in_sample_data(spark, sample_dir):
    assert_every_licence_line_is_reported(spark, sample_dir)


def test_detects_notice_when_other_templates_compress_block_better(spark):
    # Synthetic source file header.
    header = """All rights reserved. This program is free software; you can redistribute it and/or
        modify it under the terms of the GNU General Public License version 2 only, as published by
        the Free Software Foundation. This program is distributed in the hope that it will be
        useful, but without any warranty. See the GNU General Public License for more details."""
    assert licenses(spark, [header]) == [["LicenseRef-Proprietary"]]


def test_detects_notice_without_compression_gain(spark, larger_dir):
    findings = scan_licenses(read_documents(spark, larger_dir)).select(
        F.inline("findings")
    )
    assert not findings.filter("saved_bytes <= 0").isEmpty()
    assert_every_licence_line_is_reported(spark, larger_dir)


@pytest.mark.parametrize("tolerance, allowed", [(0.15, 14), (0.3, 29)])
def test_insertions_within_tolerance_do_not_split_notice(spark, tolerance, allowed):
    holder = "the University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy"
    texts = [LONGEST_TEMPLATES["BSD-3-Clause"].replace("the copyright holder", holder)]
    for num_inserted in (allowed, allowed + 1):
        texts.append(
            LONGEST_TEMPLATES["BSD-3-Clause"].replace(
                "holder", "holder" + " vu" * num_inserted
            )
        )
    scanned_df = scan_licenses(make_indexed_corpus(spark, texts), tolerance=tolerance)
    assert collect_sorted_tuples(scanned_df, "doc_id", "licenses") == [
        (0, ["BSD-3-Clause"]),
        (1, ["BSD-3-Clause"]),
        (2, ["BSD-2-Clause"]),
    ]


def test_rejected_match_does_not_mask_adjacent_notice(spark):
    negated = (
        "This is not released under the MIT License.{} Released under the MIT License."
    )
    older_version = (
        "Licensed under the Apache Software License, Version 2.0.{} "
        "Licensed under the Apache License, Version 1.1."
    )
    texts = [
        text.format(" vu" * gap)
        for text in (negated, older_version)
        for gap in (0, 8, 40)
    ]
    assert licenses(spark, texts) == [["MIT"]] * 3 + [["Apache-2.0"]] * 3


def test_chunking_does_not_duplicate_notice_or_drop_negation(spark):
    notices = "Licensed under the Apache License, Version 2.0, not released under the MIT License."
    texts = ["the " * offset + notices + " the" * 300 for offset in range(180, 200)]
    scanned_df = scan_licenses(make_indexed_corpus(spark, texts))
    actual = [
        [(finding.license, finding.missing) for finding in row.findings]
        for row in scanned_df.collect()
    ]
    assert actual == [[("Apache-2.0", [])]] * len(texts)


def test_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, notice),
        (20, notice),
        (20, "none"),
        (None, notice),
    ]
    assert collect_sorted_tuples(
        scan_licenses(corpus(spark, rows)), "doc_id", "licenses"
    ) == [
        (None, ["MIT"]),
        *((n, []) for n in (*range(len(EDGE_CASE_TEXTS)), 20)),
        *[(20, ["MIT"])] * 2,
    ]
    assert scan_licenses(make_indexed_corpus(spark, [])).isEmpty()


def test_custom_templates_require_cues(spark):
    custom_templates = [Template("House", "Strictly for the eyes of staff members.")]
    docs = make_indexed_corpus(spark, ["strictly for the eyes of staff members"])
    assert scan_licenses(docs, custom_templates, cues=["strict"]).first().licenses == [
        "House"
    ]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, custom_templates)
