"""Exact top-k search by inner product on a bit-sliced index.

Every attribute of a block of rows is stored as bitmaps, one for each bit of its value. A
query's scores are added up for all rows of the block at once with bitwise adders, which leaves
the scores as bitmaps too. The best rows are then read off from the most significant bitmap
downwards, as a set that only shrinks or fills up; rows that tie at the boundary are resolved
by their exact scores and ids.

Vectors that are null or hold null or non-finite components take no part. Vectors are compared
with those of their own length. Rows with a null id take no part; rows that repeat an id count
each, but never as a match of their own id, and a repeated query is answered once per
different vector. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficrank.llm.words import slices, stored

#: Rows of an index block and queries of a query block.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 128
#: Parts that the index blocks are dealt to; the queries go to each.
LANES = 64

INDEX = "width int, n_rows int, ids binary, least binary, bits int, slices binary"


class BitSlices:
    """A block of integer vectors as bitmaps: ``slices[attribute, bit]`` has a bit for each row."""

    def __init__(self, n: int, least: np.ndarray, slices: np.ndarray):
        self.n, self.least, self.slices = n, least, slices
        self.rows = self.bitmap(np.arange(n) >= 0)

    def bitmap(self, rows: np.ndarray) -> np.ndarray:
        """A truth value for each row as a bitmap."""
        out = np.zeros(self.slices.shape[2] * 64, bool)
        out[: self.n] = rows
        return np.packbits(out, bitorder="little").view(np.uint64)

    @classmethod
    def build(cls, vectors: np.ndarray) -> BitSlices:
        least = vectors.min(axis=0)
        above = (vectors - least).T
        bits = max(1, int(above.max()).bit_length())
        n = len(vectors)
        padded = np.zeros((*above.shape[:1], -(-n // 64) * 64), np.int64)
        padded[:, :n] = above
        planes = [np.packbits(padded >> b & 1, axis=1, bitorder="little").view(np.uint64) for b in range(bits)]
        return cls(n, least, np.stack(planes, axis=1))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of every row's inner product, least significant first, and what to add to it."""
        bits = self.slices.shape[1]
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for b in range(int(size.max(initial=0)).bit_length()):
            at = size >> b & 1 == 1
            # A negative factor takes the complement: -q*x = q*(full - x) - q*full.
            chosen = self.slices[at] ^ np.where(query[at] < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
            for i in range(bits):
                columns.setdefault(b + i, []).append(chosen[:, i])
        full = (1 << bits) - 1
        shift = int(query @ self.least) + full * int(query[query < 0].sum())
        out, weight = [], 0
        while columns:
            column = np.concatenate(columns.pop(weight, [np.zeros((1, len(self.rows)), np.uint64)]))
            while len(column) > 1:
                # Full adders: three bitmaps become a sum here and a carry one weight up.
                if len(column) == 2:
                    column = np.concatenate([column, np.zeros_like(column[:1])])
                third = len(column) // 3
                a, b, c = column[:third], column[third : 2 * third], column[2 * third : 3 * third]
                half = a ^ b
                columns.setdefault(weight + 1, []).append(a & b | half & c)
                column = np.concatenate([half ^ c, column[3 * third :]])
            out.append(column[0])
            weight += 1
        return out, shift

    def top(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the ``k`` highest scores, ties to smaller ids, and their scores."""
        scores, shift = self.scores(query)
        sure = np.zeros_like(self.rows)
        tied = self.bitmap(ids != own)
        for bitmap in reversed(scores):
            better = sure | tied & bitmap
            if int(np.bitwise_count(better).sum()) > k:
                tied = tied & bitmap
            else:
                sure, tied = better, tied & ~bitmap
        rows = np.flatnonzero(np.unpackbits((sure | tied).view(np.uint8), count=self.n, bitorder="little"))
        value = np.full(len(rows), shift, np.int64)
        for weight, bitmap in enumerate(scores):
            value += (bitmap[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
        best = np.lexsort((ids[rows], -value))[:k]
        return rows[best], value[best]


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and the integer ``vector`` floor(scale * x) of rows that can take part."""
    vector = F.col(vector_column).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_column).isNotNull() & fine & (F.size(vector) > 0)).select(
        F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def bit_sliced_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of ``vectors (id, vector)``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, rows = held.pop(width)
            made = BitSlices.build(np.stack(rows))
            values = [width, made.n, np.array(ids, np.int64).tobytes(), made.least.tobytes(), made.slices.shape[1], made.slices.tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names=["width", "n_rows", "ids", "least", "bits", "slices"])

        for part in slices(batches, 4096):
            for key, vector in zip(part.column("id").to_pylist(), part.column("vector").to_numpy(zero_copy_only=False), strict=True):
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(key)
                rows.append(vector)
                if len(ids) == block_rows:
                    yield block(len(vector))
        for width in list(held):
            yield block(width)

    return vectors.mapInArrow(index, INDEX)


def top_matches(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``index`` for each of ``queries (id, vector)``.

    Each pair of an index block and a query block is a task's work; its result has ``k`` rows a
    query, and the best of all blocks are picked by rank.
    """
    order = F.row_number().over(Window.partitionBy("part", "width").orderBy("id")) - 1
    dealt = queries.distinct().withColumns({"width": F.size("vector"), "part": F.spark_partition_id()})
    blocks = dealt.withColumn("block", F.floor(order / BLOCK_QUERIES)).groupBy("width", "part", "block").agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for part in slices(batches, 1) for r in part.to_pylist()):
            planes = np.frombuffer(row["slices"], np.uint64).reshape(row["width"], row["bits"], -1)
            block, ids = BitSlices(row["n_rows"], np.frombuffer(row["least"], np.int64), planes), np.frombuffer(row["ids"], np.int64)
            for query in row["queries"]:
                vector = np.array(query["vector"], np.int64)
                rows, scores = block.top(vector, k, ids, query["id"])
                same = [pa.array([x] * len(rows), pa.int64()) for x in (query["id"], xxhash.xxh3_64_intdigest(vector.tobytes()) >> 1)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(ids[rows]), pa.array(scores)], names=["query_id", "query", "id", "score"])

    # Every query block meets every index block; lanes spread the join over many tasks.
    lanes = blocks.select("width", "queries", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"))
    laid = index.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int"))
    pairs = laid.join(lanes, ["width", "lane"]).repartition(F.xxhash64("ids", "queries"))
    found = pairs.mapInArrow(search, "query_id long, query long, id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = usable_vectors(table, "vec_id", "embedding", 1024)
    index = stored(bit_sliced_index(vectors), "bit-slices")
    return top_matches(index, vectors.where("id % 100 = 0"), 10).withColumnRenamed("id", "vec_id")
