"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request, samples):
    return str(samples / request.config.getoption("tables"))


@pytest.fixture(scope="session")
def documents(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
