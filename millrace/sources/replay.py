"""Replay recorded feeds in their original file formats so that file-based jobs can run on them.

Each delivery is written to a hidden staging path and then renamed, so a running stream never sees partial output.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.sources.csv_lines import get_first_lines, is_in_folder
from millrace.storage.location import Location, OwnedFolder
from millrace.storage.scratch import materialize

MAX_CONFIG_FILES = 10_000
LINES_PER_PART = 100_000


def _resolve_under_root(root: Location, path: str) -> Location:
    if path.startswith("/") or ":" in path or ".." in PurePosixPath(path).parts:
        raise ValueError(f"recorded path {path!r} would lie outside {root}")
    return root / path


def write_message_files(
    lines_df: DataFrame, folder: Location, name: str = "delivery"
) -> OwnedFolder:
    """Write `line_text` as part files under `<name>.jsonl`, compressed because envelopes repeat the same keys."""
    staging_dir = OwnedFolder(folder, "_draft")
    lines_df.select("line_text").write.option("maxRecordsPerFile", LINES_PER_PART).text(
        staging_dir.path, compression="lz4"
    )
    staging_dir.move_to(folder / f"{name}.jsonl")
    return staging_dir


def append_broker_records(records_df: DataFrame, folder: Location) -> None:
    """Append records to the Parquet folder that a `RecordedTopic` streams from."""
    records_df.write.mode("append").parquet(folder.path)


def write_config_files(
    files_df: DataFrame, root: Location, max_files: int = MAX_CONFIG_FILES
) -> None:
    """Write each `file_text` to its `file_path` under `root`. Raise if there are more than `max_files` files."""
    rows = files_df.limit(max_files + 1).collect()
    if len(rows) > max_files:
        raise ValueError(
            f"more than {max_files} configuration files; raise max_files if that is meant"
        )
    for row in rows:
        _resolve_under_root(root, row.file_path).write_text(row.file_text)


def write_csv_files(
    lines_df: DataFrame,
    root: Location,
    folders: Sequence[str] | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the recorded CSV files in `folders` to matching folders under `root`, or by default all files to `root`.

    Large files are split into parts that each repeat the header, so no task writes more than
    `lines_per_part` lines. `recorded_path` and `recorded_line_no` map a line back to the recording.
    """
    target_dirs = (
        [root]
        if folders is None
        else [_resolve_under_root(root, folder) for folder in folders]
    )
    target_index = (
        F.lit(0)
        if folders is None
        else F.coalesce(*(F.when(is_in_folder(f), i) for i, f in enumerate(folders)))
    )
    selected_df = lines_df.withColumn("target", target_index).filter(
        "target IS NOT NULL"
    )
    assigned_df = lookup(
        selected_df,
        materialize(get_first_lines(selected_df), "first_lines"),
        ["file_path"],
        ["line_no"],
    ).withColumns(
        {
            "file": F.translate(F.url_encode("file_path"), "%*", "~!"),
            "shift": F.expr(
                f"first_no - 1 + (line_no - first_no - 1) div {lines_per_part} * {lines_per_part}"
            ),
        }
    )
    # Pad gaps in the numbering with blank lines, which are not read as data, to preserve line positions.
    prev_line_no = F.lag("line_no").over(
        Window.partitionBy("target", "file", "shift").orderBy("line_no")
    )
    value_sql = """IF(line_no = first_no, line_text, concat(
        IF(previous IS NULL, concat(first_line, '\\n'), ''),
        repeat('\\n', int(line_no - coalesce(previous, shift + 1) - 1)),
        line_text))"""
    staging_dir = OwnedFolder(root, "_draft")
    parts_df = assigned_df.withColumn("previous", prev_line_no).selectExpr(
        "target", "file", "shift", f"{value_sql} AS value"
    )
    parts_df.write.option("maxRecordsPerFile", 0).partitionBy(
        "target", "file", "shift"
    ).text(staging_dir.path)
    for index, folder in enumerate(target_dirs):
        (staging_dir / f"target={index}").make_folder().move_to(
            folder.fresh_child("delivery")
        )
    staging_dir.remove()


def recorded_path(replayed_path: Column | str) -> Column:
    """Extract the original `file_path` from the path of a file written by `write_csv_files`."""
    return F.url_decode(
        F.translate(
            F.regexp_extract(replayed_path, "/file=([^/]*)/shift=", 1), "~!", "%*"
        )
    )


def recorded_line_no(replayed_path: Column | str, line_no: str) -> Column:
    """Return the original line number of a line in a file written by `write_csv_files`."""
    return F.regexp_extract(replayed_path, "/shift=(-?[0-9]+)/[^/]*$", 1).cast(
        "bigint"
    ) + F.col(line_no)
