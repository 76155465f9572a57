"""Best-fit packing of token sequences into fixed-length training sequences, in bulk steps.

Documents are encoded where they are read; only lengths take part in the packing. Lengths
are at most the capacity, so documents and open gaps are held as counts per length: however
large the corpus is, a step works on a table of at most ``capacity`` lengths. Steps go from the
longest documents to the shortest. In each, all documents of one length sweep the gaps from the
tightest that holds them upwards; where many want the same gap, their rank decides. The gaps
shrink, and the next length follows. Each document then finds its sequence by its rank among
the documents of its length, in one join. The result is that of best-fit decreasing.

A document longer than the capacity is cut into full pieces after a shorter first piece. Null
texts are empty and hold the end id alone. Null or repeated ``doc_id`` are packed row by row.
Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficrank.llm.tokens import TEXTS, text_encoder, tokenizer_path
from trafficrank.llm.words import slices, stored

CAPACITY = 2048

PIECES = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, place long"


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go: ``(length, first rank, last rank, sequence, each, offset)``.

    ``counts`` has the number of documents by length. Documents with ranks first to last
    (exclusive) go to the sequences from ``sequence`` on, ``each`` to a sequence, the first at
    ``offset``. Sequences with equal gaps are held as ranges of numbers.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_sizes: list[int] = []
    plan, sequences = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(open_sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(open_sizes, length)
            if at < len(open_sizes):
                gap = open_sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    open_sizes.pop(at)
            else:
                gap, first = capacity, sequences
                n = -(-(total - rank) // (capacity // length))
                sequences += n
            each = gap // length
            full, rest = divmod(total - rank, each)
            used = min(n, full)
            if used:
                plan.append((length, rank, rank + used * each, first, each, capacity - gap))
                put(gap - each * length, first, used)
                rank += used * each
            if used < n and rank < total:
                plan.append((length, rank, total, first + used, each, capacity - gap))
                put(gap - rest * length, first + used, 1)
                rank, used = total, used + 1
            put(gap, first + used, n - used)
    return plan


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Every text's ids with the end id, cut to pieces of at most ``capacity``; the ids stay behind.

    ``place`` numbers the pieces of equal length within a partition.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        seen: dict[int, int] = defaultdict(int)
        for part in slices(batches, TEXTS):
            rows = []
            texts = [t or "" for t in part.column("text").to_pylist()]
            for where, doc, raw in zip(part.column("part").to_pylist(), part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                raw += end
                n = len(raw) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((where, doc, k, a, b - a, zlib.crc32(raw[4 * a : 4 * b]), seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in PIECES.split(",")]
    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(cut, PIECES)


def pack_documents(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Each piece with its ``sequence_id`` and its ``offset`` there.

    ``pieces`` must be a stored table, since it is read twice.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_part.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        pack_lengths(counts, capacity), "length long, first_rank long, last_rank long, sequence long, each long, base long"
    )
    rank = F.col("before") + F.col("place")
    since = F.col("rank") - F.col("first_rank")
    return (
        pieces.join(ranked.select("length", "part", "before"), ["length", "part"])
        .withColumn("rank", rank)
        .join(F.broadcast(plan), "length")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(since / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("base") + since % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack ``docs``."""
    return pack_documents(stored(document_pieces(docs, tokenizer, end_id, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_sequences(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
