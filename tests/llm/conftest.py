"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    """The path to a 1,000-document corpus with its labels, pages and embeddings."""
    return str(sample_data / "sf0.01")
