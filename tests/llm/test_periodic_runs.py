"""Periodic runs against a plain search period by period, and as a job on odd rows."""

from __future__ import annotations

import random

import numpy as np

from trafficrank.llm.periodic_runs import find_runs, with_periodic_runs


def plain_runs(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
            if i > start and length >= max(min_length, min_periods * period) and not smaller:
                runs.append((start, length, period))
            i = max(i, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    dice, found = random.Random(5), 0
    for _ in range(1500):
        n, letters = dice.randrange(90), dice.choice([1, 2, 3])
        words = [dice.randrange(letters) for _ in range(n)]
        if n > 5 and dice.random() < 0.6:
            start = dice.randrange(n - 1)
            period = dice.randrange(1, max(2, (n - start) // 3))
            words[start:] = [words[start + i % period] for i in range(n - start)]
        for limits in ((24, 3), (6, 3), (4, 2)):
            runs = find_runs(np.array(words, np.uint64), *limits)
            assert runs == plain_runs(words, *limits)
            found += len(runs)
    assert found > 1000


def test_job_on_odd_rows(spark):
    story = " ".join(f"w{i}" for i in range(100))
    chant = "a b c " * 10
    rows = [
        (1, story, []), (2, f"start\n{chant}end", [(1, 30, 3)]), (2, f"start\n{chant}end", [(1, 30, 3)]), (None, chant, [(0, 30, 3)]),
        (3, None, []), (4, "", []), (5, " \n", []), (6, "word " * 23, []), (7, "word " * 200_000, [(0, 200_000, 1)]),
    ]
    left = {2: "start\na b c end", None: "a b c ", 7: "word ", 3: ""}
    table = spark.createDataFrame([(i, t, "own") for i, t, _ in rows], "doc_id long, text string, runs string").coalesce(1)
    got = with_periodic_runs(table).collect()
    assert [(r.row.doc_id, [tuple(run) for run in r.runs]) for r in got] == [(i, runs) for i, _, runs in rows]
    assert [r.text for r in got] == [left.get(i, t) for i, t, _ in rows]
    assert {r.row.runs for r in got} == {"own"}
    assert with_periodic_runs(table.limit(0)).collect() == []
