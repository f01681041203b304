"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> Path:
    """Return a directory with 1,000 documents and their labels, embeddings and conversations."""
    return data_root / "sf0.01"
