"""Stretches of words that repeat with a fixed period, found by joining suffixes by falling LCP.

The suffixes of a text start as classes of their own. Neighbours in suffix order are united by
falling length of their common prefix (LCP), as Kruskal's algorithm takes edges. A class is an
interval of the suffix order, whose ends serve as its union-find record, and its positions form an
ordered set. Where a union makes two positions neighbours whose distance fits into the LCP often enough,
the words between them repeat: if the words before them differ, a run starts at the first one. Every run is
found once this way, with its smallest period, since a smaller one would have put a position between
the two. The ordered sets are linked lists that are replayed backwards, so that a new neighbour costs
constant time even in a text that is one word repeated a million times.

Texts are independent of each other, so no row is shuffled. Most texts repeat no stretch of the least
LCP and are done after one look at their windows. Null and empty texts have no words and no runs;
repeated rows and null ids are treated row by row, and other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.words import SPACED, WordCodes, joined, slices, windows

#: Words that a run has at least.
MIN_LENGTH = 24
#: Periods that a run holds at least; two or more.
MIN_PERIODS = 3

RUNS = "array<struct<start: long, length: long, period: long>>"


def least_lcp(min_length: int, min_periods: int) -> int:
    """The shortest common prefix that two positions one period apart have at the start of a run."""
    return min(max((min_periods - 1) * q, min_length - q) for q in range(1, min_length + 1))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the LCP of each with the next one."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < n - 1:
        rank, width = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:] + 1
        ranks.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(ranks.pop())
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        width = 1 << level
        fits = np.flatnonzero(np.maximum(left, right) + width <= n)
        same = fits[ranks[level][left[fits]] == ranks[level][right[fits]]]
        left[same] += width
        right[same] += width
    return order, left - order[:-1]


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs as ``(start, length, period)``, by start, then period."""
    if len(words) < min_length:
        return []
    least = least_lcp(min_length, min_periods)
    order, lcp = suffix_order(words)
    edges = np.flatnonzero(lcp >= least)
    edges = edges[np.argsort(-lcp[edges], kind="stable")]

    # Unite classes: first[e] and last[e] are the ends of the class that ends or starts at e.
    first, last = list(range(len(order))), list(range(len(order)))
    unions = []
    for edge in edges.tolist():
        a, b = first[edge], last[edge + 1]
        last[a], first[b] = b, a
        unions.append((a, edge, b))

    # The ordered set of every final class, as links between neighbouring positions.
    group = np.concatenate([[0], np.cumsum(lcp < least)])
    place = np.lexsort((order, group))
    position, group = order[place], group[place]
    linked = np.flatnonzero(group[1:] == group[:-1])
    before, after = np.full(len(order), -1), np.full(len(order), -1)
    after[position[linked]] = position[linked + 1]
    before[position[linked + 1]] = position[linked]
    before, after, code, positions = before.tolist(), after.tolist(), words.tolist(), order.tolist()

    runs = []
    for (a, edge, b), common in zip(reversed(unions), reversed(lcp[edges].tolist()), strict=True):
        small = positions[a : edge + 1] if edge - a < b - edge else positions[edge + 1 : b + 1]
        if len(small) > 1:
            small.sort()
        own = None
        for k, s in enumerate(small):
            p, q = before[s], after[s]
            # Neighbours from the other class are new; those from the same one are not.
            for i, j in ((p, s) if p != own else (-1, s), (s, q) if k + 1 == len(small) or q != small[k + 1] else (s, -1)):
                if i >= 0 and j >= 0:
                    period = j - i
                    if common >= (min_periods - 1) * period and common + period >= min_length and (i == 0 or code[i - 1] != code[j - 1]):
                        runs.append((i, common + period, period))
            own = s
        for s in small:
            p, q = before[s], after[s]
            if p >= 0:
                after[p] = q
            if q >= 0:
                before[q] = p
        for k, s in enumerate(small):
            before[s] = small[k - 1] if k else -1
            after[s] = small[k + 1] if k + 1 < len(small) else -1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def beyond_first_period(runs: list[tuple[int, int, int]], n: int) -> np.ndarray:
    """Which of ``n`` words some run repeats, its first period left out."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def with_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """For every row of ``docs``: the ``row`` without its text, the collapsed ``text``, ``n_words`` and ``runs``.

    The collapsed text keeps the first period of every run; its words keep the white space after them.
    """
    least = least_lcp(min_length, min_periods)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for part in slices(batches):
            texts = [t or b"" for t in part.column("text").to_pylist()]
            codes = [known.of(t.split()) for t in texts]
            ends = np.cumsum([0, *map(len, codes)])
            window = windows(np.concatenate(codes), least)
            # Windows of two texts are told apart by the text they start in.
            text = np.searchsorted(ends, np.arange(len(window)), "right").astype(np.uint64)
            mine = joined(window, text)
            by_code = np.argsort(mine)
            again = by_code[1:][mine[by_code[1:]] == mine[by_code[:-1]]]
            repetitive = set((text[again] - np.uint64(1)).tolist())
            found = []
            for k, words in enumerate(codes):
                runs = find_runs(words, min_length, min_periods) if k in repetitive else []
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                if runs:
                    gone = beyond_first_period(runs, len(words)).tolist()
                    texts[k] = b"".join([w for w, g in zip(SPACED.findall(texts[k]), gone, strict=True) if not g])
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(texts, pa.binary()), pa.array(np.diff(ends), pa.int64()), pa.array(found, runs_type)],
                names=["row", "text", "n_words", "runs"],
            )

    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    texts = docs.select(F.col("text").cast("binary").alias("text"), row)
    kind = texts.schema["row"].dataType.simpleString()
    found = texts.mapInArrow(search, f"row {kind}, text binary, n_words long, runs {RUNS}")
    return found.withColumn("text", F.col("text").cast("string"))
