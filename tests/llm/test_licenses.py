"""Tests for license detection, using synthetic notices based on standard license texts."""

import random
import re

import pytest

from clicktrail.llm.license_templates import TEMPLATES, LicenseTemplate
from clicktrail.llm.licenses import compute_idf, scan_licenses
from clicktrail.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(text: str) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    labels_by_offset = {
        offset: label
        for offset in range(len(words))
        for phrase, label in PHRASES.items()
        if words[offset : offset + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(labels_by_offset.values())))
    return (
        len(words),
        len(labels_by_offset),
        min(labels_by_offset, default=None),
        max(labels_by_offset, default=None),
        labels,
    )


def test_base_phrase_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "mit License",
        "Apache license,",
        "Version 2.0",
        "CC",
    ]
    fragments += ["cc BY", "nc", "é", "K", "by-NC"]

    def generate_text():
        return "".join(rng.choice(fragments) + rng.choice(" \n_- ") for _ in range(40))

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text() for _ in range(300)),
        generate_prose(1, 100_000) + " cc by nc" * 5000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(license_findings(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in rows] == [brute_force(text or "") for text in texts]
    assert sum(row.n_base > 1 for row in rows) > 20
    for row in rows:
        assert (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_prose(n, 30)}\n{template.wording}\n{generate_prose(n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    for template, matches in zip(TEMPLATES, collect_by_doc_id(scanned_df, "matches")):
        assert (template.label, template.base, 1.0) in [match[1:] for match in matches]


def test_key_phrases_are_required_at_expected_positions(spark):
    opening = "Redistribution and use in source and binary forms"
    middle = "with or without modification"
    closing = "provided that the following conditions are met"
    texts = [
        f"{opening} (of Example), with or without changes, are permitted {closing}",
        f"{opening}, {middle}, are not permitted {closing}",
        f"{opening}, {middle}, {generate_prose(1, 40)} are permitted {closing}",
        "The General Public knows no GNU License in version 3, and reserved all rights.",
        "Licensed under the GNU General Public License, version 3. All rights reserved",
    ]
    reworded_row, *other_rows = (
        scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert reworded_row.labels == ["bsd"]
    assert 0.8 < reworded_row.score < 1
    assert [row.labels for row in other_rows] == [
        [],
        [],
        [],
        ["all-rights-reserved", "gpl-3"],
    ]


def test_idf_is_computed_over_all_documents(spark):
    docs = documents(spark, ["the zlib license", "the license license", "the", None])
    idf = compute_idf(docs, [LicenseTemplate("zlib", "under [the zlib license]")])
    assert sorted(idf, key=idf.get) == [b"the", b"license", b"zlib", b"under"]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="square brackets"):
        scan_licenses(documents(spark, []), [LicenseTemplate("vague", "some words")])
