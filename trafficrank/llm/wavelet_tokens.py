"""Token ids in compressed shard files: a wavelet matrix with rank and select support.

Documents are range-partitioned by id and encoded in that order. A shard holds some millions
of ids as bit-planes, most significant bit first; below each plane the ids with a 0 bit come
before those with a 1 bit. Ones are counted per 512-bit block, so one token, the number of
occurrences of an id and the place of its k-th occurrence are found without decoding the rest.
Shards are rows of Parquet files that Spark's own writer commits, on any store it can write.

Null texts are empty and hold the end id alone. Documents with a null id come first, rows that
repeat an id stay side by side. An empty table gives files without shards. Other columns are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficrank.llm.tokens import TEXTS, text_encoder, tokenizer_path
from trafficrank.llm.words import slices
from trafficrank.session import fresh_dir

#: Ids after which a shard is closed; a document is never cut.
SHARD_TOKENS = 4_000_000
BLOCK = 512
#: Bytes up to which four times as many texts are encoded together, as they share more words.
TOGETHER = 16 << 20

SHARDS = (
    "part int, shard int, n_tokens long, doc_ids array<bigint>, lengths array<bigint>,"
    " planes array<binary>, zeros array<bigint>"
)


class WaveletMatrix:
    """A sequence of ids as bit-planes with counts of ones per block."""

    def __init__(self, planes: list[np.ndarray], zeros: list[int], n: int):
        self.planes, self.zeros, self.n = planes, zeros, n
        self._counts: list[np.ndarray] = []

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        # Ids of two bytes, as most vocabularies have them, take half the time.
        planes, zeros, rest = [], [], ids.astype(np.uint16 if width <= 16 else np.uint32)
        for level in reversed(range(width)):
            plane = np.packbits((rest & rest.dtype.type(1 << level)) != 0, bitorder="little")
            planes.append(plane)
            # Arrow's filter takes the plane as it is, in half of numpy's time.
            low, high = (
                pa.array(rest).filter(pa.BooleanArray.from_buffers(pa.bool_(), len(rest), [None, pa.py_buffer(bits)])).to_numpy()
                for bits in (~plane, plane)
            )
            zeros.append(len(low))
            rest = np.concatenate([low, high])
        return cls(planes, zeros, len(ids))

    def decode(self) -> np.ndarray:
        """All ids, by undoing the planes from the last to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | kind(1 << level)
            ids = above
        return ids.astype(np.uint32, copy=False)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if not self._counts:
            for plane in self.planes:
                full = np.concatenate([plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8)])
                per = np.bitwise_count(full.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
                self._counts.append(np.concatenate([[0], np.cumsum(per)]))
        block, rest = divmod(end, BLOCK)
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level][start : start + BLOCK // 8], bitorder="little")[:rest]
        return int(self._counts[level][block]) + int(bits.sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        out = 0
        for level in range(len(self.planes)):
            before = self._ones(level, place)
            bit = self._ones(level, place + 1) - before
            place = self.zeros[level] + before if bit else place - before
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before ``end``."""
        a, b = self._range(token, end)
        return b - a

    def select(self, token: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``token``, from 0; -1 if there are fewer."""
        if k < 0 or k >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            if self.rank(token, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text in ascending ``doc_id`` order and write the shards to ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        ids: list[bytes] = []
        held: list[int | None] = []
        size = shard = part = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            row = {
                "part": part, "shard": shard, "n_tokens": matrix.n, "doc_ids": held,
                "lengths": [len(x) // 4 for x in ids], "planes": [p.tobytes() for p in matrix.planes], "zeros": matrix.zeros,
            }
            return pa.RecordBatch.from_pylist([row], schema=to_arrow)

        large = slices(batches, 4 * TEXTS)
        for piece in (p for x in large for p in slices(iter([x]), 4 * TEXTS if x.nbytes <= TOGETHER else TEXTS)):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            part = piece.column("part")[0].as_py()
            for doc, raw in zip(piece.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids.append(raw + end)
                held.append(doc)
                size += len(raw) // 4 + 1
                if size >= shard_tokens:
                    yield close()
                    ids, held, size, shard = [], [], 0, shard + 1
        if ids:
            yield close()

    to_arrow = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64())),
    ])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(encode, SHARDS)
    shards.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards at ``path``: its place in the whole sequence and its ids."""
    shards = spark.read.schema(SHARDS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for piece in slices(batches, 1) for r in piece.to_pylist()):
            planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
            raw = WaveletMatrix(planes, row["zeros"], row["n_tokens"]).decode()
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for a in range(0, len(ends), 1000):
                b = min(a + 1000, len(ends))
                offsets = np.concatenate([starts[a:b], ends[b - 1 : b]]) - starts[a]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * (b - a), pa.int32()),
                        pa.array([row["shard"]] * (b - a), pa.int32()),
                        pa.array(row["doc_ids"][a:b], pa.int64()),
                        pa.array(starts[a:b]),
                        pa.array(ends[a:b] - starts[a:b]),
                        pa.array([zlib.crc32(raw[x:y].astype("<u4").tobytes()) for x, y in zip(starts[a:b], ends[a:b], strict=True)], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(raw[starts[a] : ends[b - 1]].view(np.int32))),
                    ],
                    names=["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32", "ids"],
                )

    # One row per shard: a few bytes for each million ids.
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    docs = shards.mapInArrow(
        decode, "part int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long, ids array<int>"
    )
    return docs.join(before, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def document_token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, read back from them."""
    path = fresh_dir(spark, "token-shards")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_shards(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_shards(spark, path).drop("ids")
