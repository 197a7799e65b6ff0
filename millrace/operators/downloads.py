"""Download the remote files listed in a table into a landing folder, directly from the executors."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.fetch import fetch_distinct_calls, clean_url
from millrace.operators.merge_rules import get_latest_per_key
from millrace.sources.transport import RetryPolicy, Transport
from millrace.storage.location import Location, resolve_worker_filesystem

_MAX_NAME_LENGTH = 200


def sanitize_file_name(file_name: str) -> str:
    """Encode `file_name` so that it cannot escape the folder, be hidden from Spark or collide with another name."""
    name = quote(file_name, safe="")
    if name.startswith((".", "_")):
        name = f"%{ord(name[0]):02X}{name[1:]}"
    if not 0 < len(name) <= _MAX_NAME_LENGTH:
        name = f"{hashlib.sha256(file_name.encode()).hexdigest()}+{name[-100:]}"
    return name


def _store(folder_uri: str, file_name: str, chunks: Iterable[bytes] | None) -> dict:
    """Write to a hidden temporary file and rename it, so that an interrupted download leaves no visible file."""
    fs, folder = resolve_worker_filesystem(folder_uri)
    temp_path = f"{folder}/_download-{uuid.uuid4().hex}"
    name = sanitize_file_name(file_name)
    digest, n_bytes = hashlib.sha256(), 0
    try:
        with fs.open_output_stream(temp_path, compression=None) as out:
            for chunk in chunks or ():
                out.write(chunk)
                digest.update(chunk)
                n_bytes += len(chunk)
        fs.move(temp_path, f"{folder}/{name}")
    except BaseException:
        if fs.get_file_info(temp_path).type == FileType.File:
            fs.delete_file(temp_path)
        raise
    return {"name": name, "n_bytes": n_bytes, "sha256": digest.hexdigest()}


def download_files(
    requests: DataFrame,
    folder: Location,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Download the `url` with the highest `request_id` for each `file_name` and return a manifest.

    Files are written when the manifest is evaluated, so materialize it. Re-evaluating it is idempotent.
    """
    folder_uri = folder.make_folder().uri
    latest_requests = get_latest_per_key(
        requests.select("file_name", "request_id", "url"), ["file_name"], ["request_id"]
    )
    downloads = fetch_distinct_calls(
        latest_requests.withColumns({"given_url": F.col("url"), "url": clean_url()}),
        transport,
        policy,
        "file struct<name: string, n_bytes: bigint, sha256: string>",
        lambda row, chunks: _store(folder_uri, row["file_name"], chunks),
    )
    error_sql = (
        "concat_ws(' ', outcome, string(status), 'after', string(tries), 'tries')"
    )
    return downloads.select(
        "file_name",
        "request_id",
        F.col("given_url").alias("url"),
        F.expr("outcome = 'ok' AS landed"),
        "file.n_bytes",
        "file.sha256",
        F.concat(
            F.lit(folder.absolute().path.removeprefix("file:") + "/"), "file.name"
        ).alias("path"),
        F.expr(f"IF(outcome = 'ok', NULL, {error_sql}) AS error"),
    )
