"""Verify that the example in the `millrace.llm` README runs as written."""

from __future__ import annotations

import re
from importlib.resources import files

from millrace.llm.warc_pages import archive_pages
from tests.llm.support import make_documents_df, make_prose
from tests.support import create_df, rows_of


def test_readme_example_runs(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", f"<p>{make_prose(200, page_id)}")
        for page_id in range(6)
    ]
    archive_pages(
        create_df(spark, pages, "page_id long, url string, html string"),
        str(tmp_path / "crawl"),
    )
    make_documents_df(spark, [(100, make_prose(600, 100), "books")]).write.parquet(
        str(tmp_path / "books")
    )
    (example,) = re.findall(
        r"(?s)```python\n(.*?)```", (files("millrace.llm") / "README.md").read_text()
    )
    exec(example.replace("/lake", str(tmp_path)), {"spark": spark})
    sequences = rows_of(
        spark.read.parquet(str(tmp_path / "sequences")), "lengths", "ids"
    )
    assert sum(len(lengths) for lengths, _ in sequences) == 7
    assert all(len(ids) == 4 * sum(lengths) <= 4 * 4096 for lengths, ids in sequences)
