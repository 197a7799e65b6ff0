"""Results are unchanged when tasks fail after producing output and are retried, as on executor loss."""

from __future__ import annotations

import pytest
from millrace.llm.packing import pack_chunks
from millrace.llm.warc_pages import archive_pages, restore_pages
from tests.llm.support import make_prose
from tests.support import fail_first_task_attempt, create_df, rows_of


def test_task_retry_archives_each_page_exactly_once(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", make_prose(20, i % 30)) for i in range(40)]
    archive_pages(
        fail_first_task_attempt(
            create_df(spark, pages, "page_id long, url string, html string").coalesce(2)
        ),
        str(tmp_path),
    )
    assert (
        rows_of(restore_pages(spark, str(tmp_path)), "page_id", "url", "html") == pages
    )
