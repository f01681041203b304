"""Tests for license detection, using notices embedded in synthetic texts."""

from __future__ import annotations

import pytest

from commerce_marts.llm import duckdb_sql, queries
from commerce_marts.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from commerce_marts.llm.licenses import find_licenses
from tests.comparing import rows_of
from tests.llm.builders import (
    LONG_TEXT,
    assert_matches_duckdb,
    documents,
    with_conflicting_columns,
)


def test_query_matches_duckdb_and_adds_labels(spark, corpus_dir):
    findings_df = queries.license_findings(spark, str(corpus_dir)).cache()
    assert_matches_duckdb(findings_df, duckdb_sql.NAMED_LICENSES_SQL, corpus_dir)
    labels = set(rows_of(findings_df, "base_labels", "labels", "score"))
    assert labels >= {
        ("", "", 0),
        ("mit", "mit", 1),
        ("", "cc-by-nc", 1),
        ("", "proprietary", 1),
    }
    findings_df.unpersist()


def test_detects_every_notice_from_its_template_text(spark):
    docs_df = documents(
        spark, [f"Some words. {notice.wording}" for notice in LICENSE_NOTICES]
    )
    actual = rows_of(find_licenses(docs_df), "doc_id", "matches.label")
    assert all(
        notice.label in labels for notice, (_, labels) in zip(LICENSE_NOTICES, actual)
    )


def test_allows_word_substitutions_only_outside_key_phrases(spark):
    templates = [
        LicenseTemplate(
            "share", "[Anyone may share] this fine old work of ours [without asking]"
        ),
        LicenseTemplate("one-word", "[Freeware]"),
    ]
    texts = [
        "so: ANYONE may\nshare this fine old work of ours, without asking",
        "anyone may share this fine new work of ours without asking",
        "anyone may sell this fine old work of ours without asking",
        "anyone may share this fine old work of ours now without asking",
        "anyone may share a b c d e f without asking",
        "just freeware",
    ]
    actual = (
        find_licenses(documents(spark, texts), templates).orderBy("doc_id").collect()
    )
    assert [[match[:2] for match in row.matches] for row in actual] == [
        [(1, 11)],
        [(0, 10)],
        *[[]] * 3,
        [(1, 1)],
    ]
    assert 0.8 < actual[1].matches[0].coverage < actual[0].matches[0].coverage == 1


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, "?!"),
        *[(None, "MIT license, mit_LICENSE")] * 2,
        (3, "submit license mit licenses mit élicense mit"),
        (4, "license " + LONG_TEXT + " Apache-License"),
    ]
    result_df = find_licenses(with_conflicting_columns(documents(spark, rows)))
    assert rows_of(result_df, "doc_id", "n_words", "matches.first_word") == [
        *[(None, 4, [0, 2])] * 2,
        (1, 0, []),
        (2, 0, []),
        (3, 7, []),
        (4, 20_003, [20_001]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("vague", "do as you like")]
        )
