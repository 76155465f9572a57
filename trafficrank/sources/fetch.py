"""Bringing remote hour files into shared storage the cluster reads.

The manifest of files to copy is a DataFrame; it is spread over tasks and each
task copies its files with ``mapInPandas``, so downloads run in parallel on
the executors instead of one by one on the Spark driver. A file is written
under a temporary name, checked against the length that the source states, and
renamed into place, so readers never see a partial file. The source's version
(ETag or time of change) is kept in a hidden file beside the copy: an unchanged
file isn't copied again, one that was published anew is. A copy outlives its
source. Each file yields one status row: ``copied``, ``present``, ``missing`` or
``failed``.

Sources are ``http`` and ``https`` URLs, and like destinations plain paths and any URI
that ``pyarrow.fs`` understands.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.periods import file_of_hour

STATUS_SCHEMA = "source_url STRING, dest_path STRING, status STRING, bytes BIGINT, error STRING"
CHUNK = 1 << 20


def fetch_manifest(periods: DataFrame, source_prefix: str, dest_root: str) -> DataFrame:
    """Source URL and destination of the hour file of every distinct ``period_start`` (an hour)."""
    name = file_of_hour(F.col("period_start"))
    return periods.select(name.alias("source_file")).where(F.col("source_file").isNotNull()).distinct().select(
        F.concat(F.lit(source_prefix.rstrip("/") + "/"), "source_file").alias("source_url"),
        F.concat(F.lit(dest_root.rstrip("/") + "/"), "source_file").alias("dest_path"),
    )


def _store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI or plain path, and the path there."""
    parsed = urllib.parse.urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), urllib.parse.unquote(parsed.path) if parsed.scheme else uri
    # HDFS and object stores; a scheme that isn't known fails with its name.
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_source(url: str) -> tuple[IO[bytes], int | None, str | None]:
    """A stream of the file at ``url``, its length and its version as far as the source tells them.

    ``FileNotFoundError`` if there is no such file.
    """
    if urllib.parse.urlparse(url).scheme in ("http", "https"):
        try:
            answer = urllib.request.urlopen(url, timeout=600)
        except urllib.error.HTTPError as exc:
            if exc.code == 404:
                raise FileNotFoundError(f"{url}: {exc}") from exc
            raise
        length = answer.headers.get("Content-Length")
        return answer, int(length) if length else None, answer.headers.get("ETag") or answer.headers.get("Last-Modified")
    store, path = _store(url)
    info = store.get_file_info(path)
    if info.type != pafs.FileType.File:
        raise FileNotFoundError(url)
    return store.open_input_stream(path, compression=None), info.size, str(info.mtime_ns)


def _recorded(store: pafs.FileSystem, path: str) -> str | None:
    if store.get_file_info(path).type != pafs.FileType.File:
        return None
    with store.open_input_stream(path) as record:
        return record.read().decode()


def _publish(store: pafs.FileSystem, tmp: str, path: str) -> None:
    """Put the complete file ``tmp`` in the place of ``path``."""
    try:
        store.move(tmp, path)
    except OSError:
        # Some stores don't rename onto an existing file: write over it.
        pafs.copy_files(tmp, path, source_filesystem=store, destination_filesystem=store)
        store.delete_file(tmp)


def _copy_one(url: str, dest: str) -> tuple[str, int, str | None]:
    store, path = _store(dest)
    folder, name = path.rsplit("/", 1)
    record, tmp = f"{folder}/.{name}.version", f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    store.create_dir(folder, recursive=True)
    present = store.get_file_info(path)
    held = present.size if present.type == pafs.FileType.File else None
    try:
        source, length, version = _open_source(url)
    except FileNotFoundError:
        if held is None:
            raise
        return "present", held, "the source is gone"
    with source:
        stamp = f"{length} {version}"
        same = held is not None and (length is not None or version is not None) and length in (None, held)
        if same and _recorded(store, record) == stamp:
            return "present", held, None
        size = 0
        try:
            with store.open_output_stream(tmp, compression=None) as out:
                while chunk := source.read(CHUNK):
                    out.write(chunk)
                    size += len(chunk)
            if length not in (None, size):
                raise OSError(f"{url} ended after {size} of {length} bytes")
            _publish(store, tmp, path)
        except BaseException:
            if store.get_file_info(tmp).type == pafs.FileType.File:
                store.delete_file(tmp)
            raise
    with store.open_output_stream(record) as out:
        out.write(stamp.encode())
    return "copied", size, None


def _copy_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for url, dest in zip(batch["source_url"], batch["dest_path"]):
            try:
                status, size, err = _copy_one(url, dest)
            except FileNotFoundError as exc:
                status, size, err = "missing", 0, str(exc)
            except Exception as exc:
                status, size, err = "failed", 0, f"{type(exc).__name__}: {exc}"
            rows.append((url, dest, status, size, err))
        yield pd.DataFrame(rows, columns=["source_url", "dest_path", "status", "bytes", "error"])


def fetch_files(manifest: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Copy every ``source_url`` to its ``dest_path`` on the executors; one status row per file."""
    from pyspark import cloudpickle

    # Ship the copy code with the task so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = parallelism or manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(n).mapInPandas(_copy_partition, STATUS_SCHEMA)
