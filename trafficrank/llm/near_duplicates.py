"""Near-duplicate groups: SuperMinHash signatures, banding, exact confirmation, union-find.

A document's set holds its distinct word shingles. Documents with equal sets are taken
together first, so copies cost one comparison however many there are. The remaining sets are
signed and banded; documents that share a band are candidates, and every link is confirmed on
the full sets. A bucket is first linked through its most central document, the pivot, with a
number of pairs that follows the bucket's size. Links that the pivot misses are then found
through what each document adds to or leaves out of the pivot's set: if one of two documents
isn't linked with the pivot, they can only be linked with each other if enough of these
differences are the same, and the rarest differences tell which pairs can reach that.

With 32 bands of 4 rows, two sets of similarity 0.8 share no band in one of 20 million cases.

Null and empty texts have an empty set and link with nothing. Rows with a null ``doc_id`` take
no part and are kept. Rows that repeat an id are judged by their own texts. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.words import WordCodes, joined, longs, slices, stored, windows

ROWS, BANDS = 4, 32
SIGNATURE = ROWS * BANDS
SETS = "doc_id long, text_key long, n_shingles long, fingerprint binary, bands array<bigint>"


def shingle_set(codes: np.ndarray, size: int) -> np.ndarray:
    """Distinct codes of ``size`` consecutive words, sorted; a shorter text is one shingle."""
    if 0 < len(codes) < size:
        return windows(codes, len(codes)) + np.uint64(len(codes))
    return np.unique(windows(codes, size))


def super_minhash(codes: np.ndarray, slots: int = SIGNATURE) -> np.ndarray:
    """The SuperMinHash signature of a set of codes; ``slots`` is a power of two.

    Each element visits the slots in an order of its own and leaves its rank there with a
    random fraction below it. A slot keeps its smallest value. Ranks are worked through from 0
    for all elements at once, until no slot can get a smaller value.
    """
    signature = np.full(slots, np.iinfo(np.uint64).max)
    if not len(codes):
        return signature
    start, stride = codes >> np.uint64(40), codes >> np.uint64(20) | np.uint64(1)
    step = max(1, min(slots, 5 * slots // len(codes)))
    for first in range(0, slots, step):
        ranks = np.arange(first, min(first + step, slots), dtype=np.uint64)[:, None]
        slot = start + stride * ranks & np.uint64(slots - 1)
        value = ranks << np.uint64(56) | joined(codes, ranks) >> np.uint64(8)
        np.minimum.at(signature, slot.ravel(), value.ravel())
        if int(signature.max()) >> 56 < first + step:
            break
    return signature


def band_codes(signature: np.ndarray) -> np.ndarray:
    """One code per band, different between bands."""
    rows = signature.reshape(BANDS, ROWS)
    return joined(row_codes(rows), np.arange(BANDS, dtype=np.uint64))


def row_codes(rows: np.ndarray) -> np.ndarray:
    """A code for each row."""
    out = rows[:, 0]
    for column in rows.T[1:]:
        out = joined(out, column)
    return out


def document_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for part in slices(batches):
            sets = [shingle_set(known.of((t or b"").lower().split()), shingle_words) for t in part.column("text").to_pylist()]
            signatures = [super_minhash(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    longs([band_codes(x) for x in signatures]),
                ],
                names=["doc_id", "text_key", "n_shingles", "fingerprint", "bands"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")).mapInArrow(sign, SETS)


def full_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``set`` of the documents whose ``doc_id`` is in ``ids``, each set once."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for part in slices(batches):
            sets = [shingle_set(known.of((t or b"").lower().split()), shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), longs(sets)], names=["fingerprint", "set"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, "doc_id", "left_semi")
    sets = texts.mapInArrow(full, "fingerprint binary, set array<bigint>")
    return sets.select(F.xxhash64("fingerprint").alias("node"), "set").dropDuplicates(["node"])


def with_common(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs (a, b)`` with both sets, the number ``common`` of shared shingles, and whether they are ``linked``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}"), F.size("set").alias(f"n_{side}")), side)
    pairs = pairs.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    return pairs.withColumn("linked", reaches(percent))


def reaches(percent: int) -> Column:
    """Whether a pair's similarity is at least ``percent``."""
    return 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))


def missed_pairs(star: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents with the same pivot that may be linked though one of them isn't linked with it.

    ``star`` has the pivot as ``a``, the other document as ``b``, and the columns of ``with_common``.
    Distances between sets obey the triangle inequality. So a document at up to twice the
    distance of a link can only be linked with documents at up to three times that distance, and
    they are compared by their differences from the pivot. One further away can only be linked
    with others that the pivot isn't linked with, and these are compared by their whole sets,
    which are their differences from the empty set.
    """
    far = ~reaches(2 * percent - 100)
    close = star.where(reaches(3 * percent - 200)).select(
        "a", F.lit(True).alias("close"), "b", F.col("n_b").alias("n"), F.col("n_a").alias("base"), (~far & ~F.col("linked")).alias("asks"),
        F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a")).alias("items"),
    )
    apart = star.where("NOT linked").select(
        "a", F.lit(False).alias("close"), "b", F.col("n_b").alias("n"), F.lit(0).alias("base"), far.alias("asks"), F.col("set_b").alias("items")
    )
    # Linked sets differ in at most this share of their sizes' sum.
    share = (100 - percent) / (100 + percent)
    own = F.col("size") - share * (F.col("n") + F.col("base"))
    asked = (F.col("size") + share * (F.col("base") - F.col("n"))) / 2
    least = F.greatest(own / (1 + share), F.when(~F.col("asks"), asked).otherwise(0))
    entries = close.union(apart).withColumn("size", F.size("items")).withColumn("least", F.greatest(F.ceil(least - 1e-6), F.lit(1)))
    key = ["a", "close", "item"]
    items = stored(entries.select("a", "close", "b", "n", "size", "least", "asks", F.explode("items").alias("item")), "set-differences")
    shared = items.groupBy(key).agg(F.count("*").alias("holders"), F.max("asks").alias("asked")).where("asked AND holders > 1")
    rarest = (
        items.join(shared, key).groupBy("a", "close", "b", "n", "size", "least", "asks")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "item"))).alias("items"))
        .where(F.size("items") >= F.col("least"))
    )
    # Two documents that share enough share one of these; behind it, enough must be left in both.
    first = F.slice("items", F.lit(1), (F.size("items") - F.col("least") + 1).cast("int"))
    rarest = rarest.select("a", "close", "b", "n", "size", "asks", F.size("items").alias("all"), F.posexplode(first).alias("place", "found"))
    rarest = stored(rarest.select("a", "close", "b", "n", "size", "asks", (F.col("all") - F.col("place")).alias("left"), "found.item"), "rare-differences")
    asking = rarest.where("asks").select(*key, *[F.col(c).alias(f"{c}_x") for c in ("b", "n", "size", "left")])
    enough = (F.col("size") + F.col("size_x") - share * (F.col("n") + F.col("n_x"))) / 2
    fits = (F.col("b") != F.col("b_x")) & (F.least("left", "left_x") >= enough - 1e-6)
    sizes = 100 * F.least("n", "n_x") >= percent * F.greatest("n", "n_x")
    found = rarest.join(asking, key).where(fits & sizes)
    return found.select(F.least("b", "b_x").alias("a"), F.greatest("b", "b_x").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``, the component being its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = stored(edges, "group-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), "group-links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest document that a chain of links reaches; that one is kept.
    ``text_key``, the xxhash64 of the text, tells rows that repeat an id apart.
    """
    sets = stored(document_sets(docs, shingle_words), "signatures")
    some = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    groups = some.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    groups = stored(groups.withColumn("node", F.xxhash64("fingerprint")), "distinct-sets")

    banded = groups.select(F.explode("bands").alias("band"), "node")
    buckets = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(buckets, "band"), "band-members")
    # The document that shares bands with most others is the most central of its buckets.
    central = members.join(members.groupBy("node").agg(F.sum("members").alias("weight")), "node")
    pivots = central.groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("a"))
    star = members.join(pivots, "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    star = stored(star, "pivot-pairs")

    names = groups.select("node", "doc")
    ids = names.join(star.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select(F.col("doc").alias("doc_id"))
    full = stored(full_sets(docs, ids, shingle_words), "shingle-sets")
    compared = stored(with_common(star, full, percent), "compared-pairs")
    missed = with_common(missed_pairs(compared, percent), full, percent)
    links = compared.where("linked").select("a", "b").union(missed.where("linked").select("a", "b"))
    for side in ("a", "b"):
        links = links.join(names.select(F.col("node").alias(side), F.col("doc").alias(f"doc_{side}")), side)
    found = components(links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))).withColumnRenamed("node", "doc")
    by_set = groups.select("fingerprint", "doc").join(found, "doc", "left").select("fingerprint", F.coalesce("component", "doc").alias("component"))
    return sets.select("doc_id", "text_key", "n_shingles", "fingerprint").join(by_set, "fingerprint", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents over shingles of two words."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2).drop("text_key")
