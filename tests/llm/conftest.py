"""Shared fixtures for the corpus tests."""

import pytest

from foldwise.llm.jobs import load_default_vocabulary
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(frame):
    """Return edge-case documents in multiple partitions, with columns that reuse internal names."""
    return with_clashing_columns(frame(edge_case_rows(), DOCS_SCHEMA)).repartition(3)


@pytest.fixture
def no_docs(frame):
    return frame([], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()
