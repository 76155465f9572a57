"""Removal of long passages that an earlier document holds too, found by recompression.

Recompression renames a text in rounds: first runs of one word, then, round after round, pairs
of neighbouring symbols that a coin on each symbol's name allows to join. A name is a code of what
it stands for and the coins depend on names alone, so equal passages get equal symbols in
their interior wherever they stand, on any executor and without a shared dictionary. Each symbol
also knows the span of words that its making looked at.

1. High-level symbols of all documents are counted by name; those of two or more documents are
   shared.
2. A window is a suspect if every symbol made wholly inside it is shared. This holds for
   every repeated window, and for few others.
3. Suspect windows are verified: they are compared by a code of all their words, and the
   smallest document that holds each one keeps it.

Exact copies of a whole text are found first and take part once. Only words are compared, so
other white space doesn't matter. Null and empty texts have no words. Rows with a null
``doc_id`` are left as they are and remove nothing elsewhere. Rows that repeat an id don't remove
each other's words. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.words import SPACED, WordCodes, joined, signed, slices, stored, windows

WINDOW = 50
#: Rounds of joining pairs; each leaves about three quarters of the symbols.
ROUNDS = 8
#: Most words that one symbol stands for.
LONGEST = 16

class Texts:
    """The words of several texts in one array of codes, and where each text ends."""

    def __init__(self, part: pa.RecordBatch, known: WordCodes):
        self.words = [(t or b"").split() for t in part.column("text").to_pylist()]
        ids = part.column("doc_id")
        # Filled first: next to a null, numpy would turn ids into floats and round large ones.
        self.ids, self.named = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)
        self.codes = np.concatenate([*map(known.of, self.words), np.empty(0, np.uint64)])
        self.ends = np.cumsum(list(map(len, self.words)), dtype=np.int64)

    def at(self, place: np.ndarray) -> np.ndarray:
        """Which text holds each word."""
        return np.searchsorted(self.ends, place, "right")

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start that lie in one text, and their codes."""
        codes = windows(self.codes, WINDOW)
        start = np.arange(len(codes))
        whole = self.at(start) == self.at(start + WINDOW - 1)
        return start[whole], codes[whole]


def recompress(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level symbols: their names and the first and last word (exclusive) that each depends on.

    All texts are renamed in one go; symbols that depend on more than one text are left out.
    """
    codes, n = texts.codes, len(texts.codes)
    if n < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.concatenate([[0], np.flatnonzero(codes[1:] != codes[:-1]) + 1])
    size = np.diff(np.append(start, n))
    # What a run is depends on the word on either side of it.
    name = np.where(size > 1, joined(codes[start], size.astype(np.uint64)), codes[start])
    low, high = start - 1, start + size + 1
    for turn in range(ROUNDS):
        if len(name) < 2:
            break
        coin = (joined(name, np.full(1, turn, np.uint64)) >> np.uint64(40) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(coin[:-1] & ~coin[1:] & (size[:-1] + size[1:] <= LONGEST))
        # A symbol depends on the neighbour that its coin points to, joined or not.
        low = np.minimum(low, np.where(coin, np.append(low[1:], n), np.append(-1, low[:-1])))
        high = np.maximum(high, np.where(coin, np.append(high[1:], n + 1), np.append(0, high[:-1])))
        low[pair] = np.minimum(low[pair], low[pair + 1])
        high[pair] = np.maximum(high[pair], high[pair + 1])
        name[pair] = joined(name[pair], name[pair + 1])
        size[pair] += size[pair + 1]
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, size, low, high = name[keep], size[keep], low[keep], high[keep]
    inside = (low >= 0) & (high <= n) & (high - low <= WINDOW)
    name, low, high = name[inside], low[inside], high[inside]
    own = texts.at(low) == texts.at(high - 1)
    return name[own], low[own], high[own]


def _by_document(codes: np.ndarray, texts: Texts, where: np.ndarray, name: str) -> pa.RecordBatch:
    """Distinct pairs of a code and the document it stands in; documents without an id are left out."""
    known = texts.named[where]
    codes, ids = signed(codes[known]), texts.ids[where[known]]
    order = np.lexsort((codes, ids))
    codes, ids = codes[order], ids[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (ids[1:] != ids[:-1])
    return pa.RecordBatch.from_arrays([pa.array(codes[new]), pa.array(ids[new])], names=[name, "doc_id"])


def _codes(lists: pa.Array) -> np.ndarray:
    """All codes of a column of lists."""
    return np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordCodes()
    for part in slices(batches):
        texts = Texts(part, known)
        name, low, _ = recompress(texts)
        yield _by_document(name, texts, texts.at(low), "symbol")


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows in which every symbol is shared, from texts that aren't later copies."""
    known = WordCodes()
    for part in slices(batches):
        texts = Texts(part, known)
        name, low, high = recompress(texts)
        own = ~np.isin(name, _codes(part.column("shared")))
        change = np.zeros(len(texts.codes) + 2, np.int64)
        np.add.at(change, np.maximum(high[own] - WINDOW, 0), 1)
        np.add.at(change, low[own] + 1, -1)
        start, codes = texts.passages()
        where = texts.at(start)
        copy = np.array([k in (c or ()) for k, c in zip(part.column("text_key").to_pylist(), part.column("copies").to_pylist(), strict=True)], bool)
        take = (np.cumsum(change)[start] == 0) & ~copy[where]
        yield _by_document(codes[take], texts, where[take], "passage")


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    known = WordCodes()
    for part in slices(batches):
        texts = Texts(part, known)
        start, codes = texts.passages()
        lists = part.column("repeated").fill_null([])
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        repeated = joined(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), rows.astype(np.uint64))
        start = start[np.isin(joined(codes, texts.at(start).astype(np.uint64)), repeated)]
        change = np.zeros(len(texts.codes) + 1, np.int64)
        change[start] += 1
        change[start + WINDOW] -= 1
        gone = np.cumsum(change[:-1]) > 0
        out, removed, begin = [], [], 0
        rows = zip(part.column("text").to_pylist(), texts.ends.tolist(), part.column("text_key").to_pylist(), part.column("copies").to_pylist(), strict=True)
        for text, end, key, copies in rows:
            mask = gone[begin:end]
            if end - begin >= WINDOW and key in (copies or ()):
                mask = np.ones(end - begin, bool)
            removed.append(int(mask.sum()))
            if removed[-1]:
                text = b"".join([w for w, m in zip(SPACED.findall(text), mask.tolist(), strict=True) if not m])
            out.append(text)
            begin = end
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), pa.array(out, pa.binary()), pa.array(map(len, texts.words), pa.int64()), pa.array(removed, pa.int64())],
            names=["row", "text", "n_words", "n_removed"],
        )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: the ``row`` without its text, the ``text`` left, ``n_words`` and ``n_removed``.

    The words left keep the white space that follows them.
    """
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"), row)
    names = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    named = stored(names.mapInArrow(_symbols, "symbol long, doc_id long"), "passage-symbols")
    shared = named.groupBy("symbol").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    by_doc = named.join(shared.select("symbol"), "symbol").groupBy("doc_id").agg(F.collect_set("symbol").alias("shared"))

    digests = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    first = digests.groupBy("sha").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    copies = digests.join(first, "sha").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("text_key").alias("copies"))
    copies = stored(copies, "text-copies")

    marked = texts.join(stored(by_doc, "shared-symbols"), "doc_id", "left").join(copies, "doc_id", "left")
    suspects = stored(marked.mapInArrow(_suspects, "passage long, doc_id long"), "suspect-passages")
    first = suspects.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    repeated = suspects.join(first, "passage").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("passage").alias("repeated"))
    kind = texts.schema["row"].dataType.simpleString()
    return (
        texts.join(repeated, "doc_id", "left").join(copies, "doc_id", "left")
        .mapInArrow(_remaining, f"row {kind}, text binary, n_words long, n_removed long")
        .withColumn("text", F.col("text").cast("string"))
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document, and a digest of those kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeated_passages(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )
