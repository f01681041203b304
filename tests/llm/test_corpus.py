"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

from commerce_marts.llm.corpus import BATCH_BYTES_SETTING, limit_arrow_batch_size


def test_arrow_batch_size_is_limited_only_when_not_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "123456789")
    for session in (default_session, configured_session):
        limit_arrow_batch_size(session)
    assert default_session.conf.get(BATCH_BYTES_SETTING) == str(4 * 1024**2)
    assert configured_session.conf.get(BATCH_BYTES_SETTING) == "123456789"
