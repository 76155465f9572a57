"""Hourly reports from a stream of landed files: each hour once, restarts read only new files."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

from tests.conftest import as_bag
from trafficrank.functions.periods import hour_file_name
from trafficrank.schemas import BLACKLIST
from trafficrank.streaming.alerts import late_file_alerts_stream, read_alerts
from trafficrank.streaming.reports import daily_reports_stream, hourly_reports_stream, read_reports
from trafficrank.streaming import totals
from trafficrank.streaming.landing import run_until_done

H = [dt.datetime(2024, 3, 15, h) for h in range(3)]
FILES = {
    H[0]: ["aa Alpha 3 0", "aa Beta 1 0", "aa Alpha 2 0", ""],
    H[1]: ["aa Alpha 1 0", 'aa "Quoted title" 9 0', "bb Gamma 4 0", "bb Hidden 5 0"],
    H[2]: ["aa Delta 7 0", "aa Delta 7 0"],
}


def _land(root: str, hour: dt.datetime) -> None:
    path = os.path.join(root, hour_file_name(hour))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(FILES[hour]) + "\n")


def test_restart_reports_only_the_new_hour(spark, scratch):
    landing, out, kept, ckpt = (os.path.join(scratch, p) for p in ("landing", "reports", "totals", "ckpt"))
    os.makedirs(landing)
    blocked = spark.createDataFrame([("bb", "Hidden")], BLACKLIST)
    for h in H[:2]:
        _land(landing, h)
    run_until_done(hourly_reports_stream(spark, landing, blocked, out, kept, ckpt, n=1))
    dirs = sorted(glob.glob(os.path.join(out, "format=csv/year=2024/month=03/day=15/hour=*")))
    assert [os.path.basename(d) for d in dirs] == ["hour=00", "hour=01"]
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(out, "**", "*"), recursive=True) if os.path.isfile(p)}

    _land(landing, H[2])
    run_until_done(hourly_reports_stream(spark, landing, blocked, out, kept, ckpt, n=1))
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(out, "**", "*"), recursive=True) if os.path.isfile(p)}
    assert {p: t for p, t in after.items() if p in before} == before
    new = sorted(p for p in after if p not in before)
    assert new and all("/hour=02/" in p for p in new)
    assert os.path.exists(os.path.join(out, "format=csv/year=2024/month=03/day=15/hour=02/_SUCCESS"))

    got = read_reports(spark, out, "hour")
    assert as_bag(got.collect()) == as_bag([
        (H[0], "aa", 5, "Alpha", 1),
        (H[1], "aa", 9, "Quoted title", 1),
        (H[1], "bb", 4, "Gamma", 1),
        (H[2], "aa", 14, "Delta", 1),
    ])

    # A restart with nothing new writes nothing.
    run_until_done(hourly_reports_stream(spark, landing, blocked, out, kept, ckpt, n=1))
    final = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(out, "**", "*"), recursive=True) if os.path.isfile(p)}
    assert final == after


def test_lines_of_an_hour_that_land_later_add_to_its_totals(spark, scratch, monkeypatch):
    monkeypatch.setattr(totals, "SUM_EVERY", 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    blocked = spark.createDataFrame([("bb", "Hidden")], BLACKLIST)
    arrivals = [("20240315-000000", "aa Alpha 3 0"), ("20240315-000001", "aa Beta 4 0\nbb Hidden 5 0"), ("unnamed", "aa Alpha 1 0"), ("nameless", "aa Alpha 2 0\naa Beta x 0")]
    for name, lines in arrivals:
        with gzip.open(f"{landing}/pageviews-{name}.gz", "wt", encoding="utf-8") as f:
            f.write(lines + "\n")
        for start in (totals.domain_hour_totals_stream, totals.blacklist_removed_stream):
            run_until_done(start(spark, landing, blocked, f"{scratch}/{start.__name__}", f"{scratch}/{start.__name__}-ckpt"))
    got = totals.latest_values(spark, f"{scratch}/domain_hour_totals_stream", ["period_start", "domain_code"], ["views", "row_count"])
    assert as_bag(got.collect()) == as_bag([(H[0], "aa", 7, 2), (None, "aa", 3, 3)])
    got = totals.latest_values(spark, f"{scratch}/blacklist_removed_stream", ["period_start"], ["rows_removed", "views_removed", "rows_kept"])
    assert as_bag(got.collect()) == as_bag([(H[0], 1, 5, 2), (None, 0, 0, 3)])


def _land_lines(landing: str, name: str, text: str, landed: dt.datetime | None = None) -> None:
    path = os.path.join(landing, f"pageviews-{name}.gz")
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)
    if landed:
        seconds = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (seconds, seconds))


def test_reports_count_every_line_of_an_hour_that_lands_in_two_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    blocked = spark.createDataFrame([("aa", "Hidden")], BLACKLIST)
    day = dt.datetime(2024, 3, 15)

    def run() -> tuple[list, list]:
        for grain, start in (("hour", hourly_reports_stream), ("day", daily_reports_stream)):
            run_until_done(start(spark, landing, blocked, f"{scratch}/{grain}", f"{scratch}/{grain}-totals", f"{scratch}/{grain}-ckpt", n=2))
        hour = read_reports(spark, f"{scratch}/hour", "hour").where("period_start = TIMESTAMP_NTZ'2024-03-15 00:00:00'")
        return as_bag(hour.collect()), as_bag(read_reports(spark, f"{scratch}/day", "day").collect())

    for h in range(23):
        _land_lines(landing, f"20240315-{h:02d}0000", "aa Alpha 3 0\naa Hidden 99 0\n")
    assert run() == ([(day, "aa", 3, "Alpha", 1)], [])
    _land_lines(landing, "20240315-230000", "aa Alpha 3 0\n")
    assert run() == ([(day, "aa", 3, "Alpha", 1)], [(day, "aa", 72, "Alpha", 1)])
    _land_lines(landing, "20240315-000001", "aa Beta 4 0\naa Alpha x 0\n")
    last = as_bag([(day, "aa", 4, "Beta", 1), (day, "aa", 3, "Alpha", 2)]), as_bag([(day, "aa", 72, "Alpha", 1), (day, "aa", 4, "Beta", 2)])
    assert run() == last
    assert run() == last


def test_one_alert_for_each_late_hour_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    name, hour = "2024/2024-03/pageviews-20240315-{:02d}0000.gz", dt.datetime(2024, 3, 15)
    arrivals = [
        [("20240315-000000", "aa Alpha 3 0\n", 3, 0), ("20240315-010000", "", 5, 1), ("unnamed", "aa Alpha 3 0\n", 9, 0)],
        [("20240315-000001", "aa Beta 3 0\n", 9, 0), ("20240315-010001", "aa Beta 3 0\n", 9, 0), ("20240315-020000", "odd\nodd\n", 30, 59)],
    ]
    want = []
    for arrival, late in zip(arrivals, [(1, 5, 1), (2, 30, 59)]):
        for file, text, hours, minutes in arrival:
            _land_lines(landing, file, text, hour + dt.timedelta(hours=hours, minutes=minutes, seconds=30))
        run_until_done(late_file_alerts_stream(spark, landing, f"{scratch}/alerts", f"{scratch}/ckpt"))
        h, hours, minutes = late
        landed = hour + dt.timedelta(hours=hours, minutes=minutes, seconds=30)
        want.append((name.format(h), hour + dt.timedelta(hours=h), landed, (hours - h - 1) * 60 + minutes))
        assert as_bag(read_alerts(spark, f"{scratch}/alerts").collect()) == as_bag(want)
