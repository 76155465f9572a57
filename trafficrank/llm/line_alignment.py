"""Removal of lines that a document shares with an earlier one, by pairwise alignment.

Every line of some length names the first document that holds it, and so does every run of
neighbouring shorter lines that reaches this length. A document is compared with the documents that
its runs name, those named by its rarest ones first, so the number of pairs follows the number of
lines, however many documents share one. Each pair is aligned by patience
diff: lines that are unique in both documents anchor the alignment, and it grows from there; parts
without such lines are aligned by their longest common subsequence. Common blocks of aligned lines
are deleted from the later document. An alignment pairs each line once and in order, so blocks that
the later document repeats or holds in another order are then deleted from what it left. The first
document that holds a line keeps it.

Null and empty texts have no lines to lose. Rows with a null ``doc_id`` stay as they are and take
no part. Rows that repeat an id don't remove each other's lines. Blank lines are deleted only inside
a common block. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.words import longs, slices, stored

#: Characters that a common block must have to be deleted, and a run of lines to name a document.
LEAST_CHARS = 30

#: Bits that the search for a longest common subsequence may keep; longer inputs are halved first.
KEPT_BITS = 2**28

#: An odd number and its inverse modulo 2**64, for codes of runs that don't depend on their place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _growth(a: list, b: list) -> Iterator[int]:
    """For each start of ``a``, a bit per item of ``b``: 0 where the longest common subsequence grows."""
    places: dict = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    row = every = (1 << len(b)) - 1
    for x in a:
        hits = row & places.get(x, 0)
        row = (row + hits | row - hits) & every
        yield row


def longest_common_subsequence(a: list, b: list, kept_bits: int = KEPT_BITS) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in ``a`` and ``b``, in ascending order."""
    if len(a) > 1 and len(a) * len(b) > kept_bits:
        half = len(a) // 2
        lengths = []
        for part, other in ((a[:half], b), (a[:half - 1 : -1], b[::-1])):
            for row in _growth(part, other):
                last = row
            lengths.append([0, *accumulate(bit == "0" for bit in reversed(f"{last:0{len(b)}b}"))])
        cut = max(range(len(b) + 1), key=lambda j: lengths[0][j] + lengths[1][len(b) - j])
        rest = longest_common_subsequence(a[half:], b[cut:], kept_bits)
        return longest_common_subsequence(a[:half], b[:cut], kept_bits) + [(i + half, j + cut) for i, j in rest]
    rows = [(1 << len(b)) - 1, *_growth(a, b)]
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                j -= 1
                found.append((i, j))
    return found[::-1]


def patience_diff(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned places of equal items in ``a`` and ``b``, in ascending order."""
    found, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        i, i_end, j, j_end = open_parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {x: k for k, x in enumerate(b[j:j_end], j) if in_b[x] == 1 and in_a.get(x) == 1}
        # The longest sequence of unique common items in the same order: piles by their last place.
        tops: list[int] = []
        piles: list[tuple] = []
        for k, x in enumerate(a[i:i_end], i):
            if x in place:
                at = bisect_left(tops, place[x])
                link = (k, place[x], piles[at - 1] if at else None)
                tops[at : at + 1], piles[at : at + 1] = [place[x]], [link]
        link = piles[-1] if piles else None
        while link:
            k, m, before = link
            # The anchor itself starts its part, so it is matched there.
            open_parts.append((k, i_end, m, j_end))
            i_end, j_end, link = k, m, before
        if piles:
            open_parts.append((i, i_end, j, j_end))
        elif in_a.keys() & in_b.keys():
            ours = [k for k in range(i, i_end) if a[k] in in_b]
            theirs = [k for k in range(j, j_end) if b[k] in in_a]
            found += [(ours[k], theirs[m]) for k, m in longest_common_subsequence([a[k] for k in ours], [b[k] for k in theirs])]
    return sorted(found)


def least_runs(sizes: list[int], least: int) -> set[tuple[int, int]]:
    """Start and end of the shortest runs of ``least`` characters from each line with text on, and up to each.

    Together they cover every longer run, apart from blank lines at its ends.
    """
    out = set()
    start = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        while total - sizes[start] >= least:
            if sizes[start] and total - size < least:
                out.add((start, end))
            total -= sizes[start]
            start += 1
        if size and total >= least:
            out.add((start, end))
    return out


def common_lines(earlier: list[int], later: list[int], sizes: list[int], least: int) -> set[int]:
    """Lines of ``later`` in common blocks of at least ``least`` characters, aligned or not."""
    out: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_diff(earlier, later), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(sizes[k] for k in block) >= least:
                out.update(block)
            block = []
        block.append(j)
        last = (i, j)
    held = set(earlier)
    if sum(size for k, (x, size) in enumerate(zip(later, sizes)) if k not in out and x in held) >= least:
        # Lines that can't be in a block any more part the others.
        size_of = dict(zip(later, sizes))
        runs = {tuple(earlier[i:j]) for i, j in least_runs([size_of.get(x, least) for x in earlier], least)}
        left = [None if k in out else x for k, x in enumerate(later)]
        for i, j in least_runs([least if x is None else size for x, size in zip(left, sizes)], least):
            if tuple(left[i:j]) in runs:
                out.update(range(i, j))
    return out


def run_codes(codes: np.ndarray, sizes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the shortest runs of ``least`` characters from each line with text on, and the runs each document has.

    The lines of all documents follow one another, and ``ends`` has the place after each document's last line. Any
    common block of ``least`` characters starts with such a run, apart from blank lines.
    """
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(codes), x, np.uint64))) for x in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[:-1]))
    chars = np.append(0, np.cumsum(sizes, dtype=np.int64))
    starts = np.flatnonzero(sizes > 0)
    stops = np.searchsorted(chars, chars[starts] + least)
    doc = np.searchsorted(ends, starts, "right")
    whole = stops <= ends[doc]
    starts, stops = starts[whole], stops[whole]
    return (sums[stops] - sums[starts]) * inverse[starts], np.bincount(doc[whole], minlength=len(ends))


def without_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """For every row of ``docs``: the ``row`` itself, ``text`` without shared lines, ``n_lines`` and ``n_removed``."""
    lines = F.split("text", "\n")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    coded = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("key"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("codes"),
        F.transform(lines, lambda x: F.length(F.trim(x))).alias("sizes"),
    )

    def add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ends = np.cumsum(pc.list_value_length(part.column("codes")).to_numpy(zero_copy_only=False), dtype=np.int64)
            codes = part.column("codes").flatten().to_numpy().view(np.uint64)
            runs, counts = run_codes(codes, part.column("sizes").flatten().to_numpy(), ends, least_chars)
            runs = longs(np.split(runs, np.cumsum(counts)[:-1]))
            yield pa.RecordBatch.from_arrays([*part.columns, runs], names=[*part.schema.names, "runs"])

    kinds = "id long, key long, codes array<long>, sizes array<int>, runs array<long>"
    coded = stored(coded.distinct().mapInArrow(add_runs, kinds), "line-codes")

    held = coded.select("id", F.explode(F.array_distinct("runs")).alias("run"))
    holders = held.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("first != last")
    pairs = held.join(holders, "run").where("first < id").groupBy("id", "first").agg(F.min("n").alias("rarity"))
    sources = coded.select(F.col("id").alias("first"), F.col("codes").alias("source"))
    partners = pairs.join(sources, "first").groupBy("id").agg(F.collect_list(F.struct("rarity", "first", "source")).alias("partners"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flags = []
            for row in part.to_pylist():
                gone: set[int] = set()
                for partner in sorted(row["partners"], key=lambda p: (p["rarity"], p["first"])):
                    if len(gone) < len(row["codes"]):
                        gone |= common_lines(partner["source"], row["codes"], row["sizes"], least_chars)
                flags.append([i in gone for i in range(len(row["codes"]))])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("key"), pa.array(flags, pa.list_(pa.bool_()))], names=["id", "key", "gone"])

    gone = coded.join(partners, "id").mapInArrow(align, "id long, key long, gone array<boolean>")
    text = F.col("row.text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.get("gone", i)), "\n")
    return rows.join(gone, ["id", "key"], "left").select(
        "row",
        F.when(F.exists("gone", lambda x: x), left).otherwise(text).alias("text"),
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("gone", lambda x: x)), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds too."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
