"""Run the README examples as written, using temporary directories and a mock HTTP transport."""

from __future__ import annotations

import re
from pathlib import Path

from millrace.sources import transport
from millrace.storage.tables import Table
from tests.support import (
    make_change_message,
    create_df,
    make_logging_transport,
    rows_of,
)

README = (Path(__file__).parents[1] / "README.md").read_text()


def blocks(language: str) -> list[str]:
    return re.findall(rf"```{language}\n(.*?)```", README, re.DOTALL)


def test_readme_examples_run(spark, tmp_path, monkeypatch):
    files = {
        **dict(
            re.findall(r"^\| `(\w+\.(?:ddl|json))` \| `(.*?)`", README, re.MULTILINE)
        ),
        "onboarding.json": blocks("json")[0],
        "changes/a.jsonl": make_change_message(1, 5),
        "incoming/flood/a.csv": "OBJECTID,DEPTH\n1,10\n,2\n",
        "records.csv": "id,name\n1,red barn\n",
        "entities.csv": "id,name\n7,Red Barn\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    create_df(spark, [(1, "a")], "request_id long, url string").write.parquet(
        str(tmp_path / "requests")
    )
    monkeypatch.setattr(
        transport,
        "HttpTransport",
        lambda: make_logging_transport({"a": "A"}, tmp_path / "calls"),
    )
    monkeypatch.setattr("millrace.session.build_session", lambda: spark)
    namespace = {}
    exec("\n".join(blocks("python")).replace("/lake", str(tmp_path)), namespace)
    assert rows_of(namespace["feed"].state.read(), "sinMachID") == [(1,)]
    assert rows_of(Table(namespace["warehouse"], "responses").read(), "response") == [
        ("A",)
    ]
    assert rows_of(spark.table("clean.flood"), "OBJECTID", "metres") == [(1, 3.048)]
