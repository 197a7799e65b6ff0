from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def crawl(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
