"""Reports written to a period layout: markers, reruns, forced reruns, empty and missing periods."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import io
import os
import urllib.error

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficrank.functions.periods import hour_file_name
from trafficrank.sources.files import read_blacklist_file, read_hour_files
from trafficrank.streaming.reports import read_reports

H10 = dt.datetime(2024, 1, 15, 10)
H11 = dt.datetime(2024, 1, 15, 11)
LINES = {
    H10: ["xx Alpha 9 0", "xx Beta 4 0", "xx Café_d'été 4 0", "xx Delta 2 0", "xx Hidden 50 0", "yy Hidden 7 0", "yy Alpha 1 0"],
    H11: ["xx Alpha 1 0", "xx Beta 3 0", "xx Café_d'été 3 0", "xx Delta 3 0", "xx hidden 1 0", "yy Alpha 6 0"],
}


def _write_hour(root: str, hour: dt.datetime, lines: list[str]) -> None:
    path = os.path.join(root, hour_file_name(hour))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _source(scratch: str, hours: dict) -> str:
    root = os.path.join(scratch, "dumps")
    for hour, lines in hours.items():
        _write_hour(root, hour, lines)
    return root


def _blocked(spark, scratch: str):
    path = os.path.join(scratch, "blacklist.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("xx Hidden\nxx Hidden\nzz Alpha\n")
    return read_blacklist_file(spark, path)


def _report_files(out: str) -> list[str]:
    return sorted(p for p in glob.glob(os.path.join(out, "**", "*"), recursive=True) if os.path.isfile(p))


def _read_csv_gz(path: str) -> list[str]:
    with gzip.open(path, "rt", encoding="utf-8") as f:
        return f.read().splitlines()


def test_hour_run_reads_only_its_hour(spark, scratch):
    src = _source(scratch, LINES)
    views = read_hour_files(spark, src, [H10])
    assert {r.source_file for r in views.select("source_file").distinct().collect()} == {hour_file_name(H10)}


def test_results_do_not_depend_on_partitioning(spark, scratch):
    src = _source(scratch, LINES)
    views = read_hour_files(spark, src, [H10, H11]).withColumn("period_start", F.lit(None).cast("timestamp_ntz"))
    from trafficrank.operators.ranking import top_pages_report

    one = top_pages_report(views.repartition(1), 25)
    many = top_pages_report(views.repartition(7, "page_title"), 25)
    assert as_bag(one.collect()) == as_bag(many.collect())


def test_fetch_tells_missing_from_failed(scratch, monkeypatch):
    from trafficrank.sources import fetch

    def answer(url, timeout):
        raise urllib.error.HTTPError(url, 404 if "gone" in url else 500, "no", None, None)

    monkeypatch.setattr(fetch.urllib.request, "urlopen", answer)
    urls = ["http://host.invalid/gone.gz", "http://host.invalid/broken.gz", "odd://host/a.gz", os.path.join(scratch, "none.gz")]
    frame = pd.DataFrame({"source_url": urls, "dest_path": [os.path.join(scratch, "to", str(i)) for i in range(4)]})
    (out,) = fetch._copy_partition(iter([frame]))
    assert list(out["status"]) == ["missing", "failed", "failed", "missing"]
    assert "odd" in out["error"][2]
    assert os.listdir(os.path.join(scratch, "to")) == []


def test_fetch_copies_a_changed_source_again(spark, scratch):
    from trafficrank.sources.fetch import fetch_files

    source, dest = os.path.join(scratch, "dumps", "a b.gz"), os.path.join(scratch, "shared", "2024", "a b.gz")
    os.makedirs(os.path.dirname(source))
    manifest = spark.createDataFrame([(f"file://{source.replace(' ', '%20')}", dest)], "source_url string, dest_path string")

    def fetch() -> tuple[str, int]:
        (row,) = fetch_files(manifest, 1).collect()
        return row.status, row.bytes

    def publish(text: str, at: int) -> None:
        with open(source, "w") as f:
            f.write(text)
        os.utime(source, (at, at))

    assert fetch() == ("missing", 0)
    publish("first", 1000)
    assert fetch() == ("copied", 5)
    assert fetch() == ("present", 5)
    publish("later", 2000)
    assert fetch() == ("copied", 5)
    with open(dest) as f:
        assert f.read() == "later"
    os.rename(source, source + ".old")
    assert fetch() == ("present", 5)
    assert sorted(os.listdir(os.path.dirname(dest))) == [".a b.gz.version", "a b.gz"]


def test_a_cut_off_download_leaves_the_old_copy(scratch, monkeypatch):
    from trafficrank.sources import fetch

    class Answer(io.BytesIO):
        headers = {"Content-Length": "10", "ETag": "v1"}

    dest = os.path.join(scratch, "shared", "a.gz")
    frame = pd.DataFrame({"source_url": ["http://host.invalid/a.gz"], "dest_path": [dest]})
    for body, status, held in ((b"0123456789", "copied", b"0123456789"), (b"01234", "failed", b"0123456789"), (b"9876543210", "copied", b"9876543210")):
        monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout, body=body: Answer(body))
        (out,) = fetch._copy_partition(iter([frame]))
        assert list(out["status"]) == [status]
        with open(dest, "rb") as f:
            assert f.read() == held
        assert sorted(os.listdir(os.path.dirname(dest))) == [".a.gz.version", "a.gz"]
        Answer.headers = {"Content-Length": "10", "ETag": f"after {status}"}
