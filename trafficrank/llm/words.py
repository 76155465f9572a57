"""Words of a text and 64-bit codes for them and for sequences of them.

A word is a maximal run of bytes other than space and the ASCII controls 9 to 13, which is
what ``bytes.split`` cuts. Equal words have equal codes on every executor, so codes can be
compared across tasks without a shared dictionary. Two different sequences get the same
64-bit code with probability 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from trafficrank.session import fresh_dir

#: Words whose codes a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED = 300_000

#: A word and the white space after it.
SPACED = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordCodes(dict):
    """Codes by word, worked out on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of ``left`` followed by ``right``; the order matters."""
    x = left * _K1 + (right ^ (right >> np.uint64(29))) * _K2
    x ^= x >> np.uint64(32)
    x *= _K2
    return x ^ (x >> np.uint64(29))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every ``size`` consecutive words, built by doubling."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power, width = None, 0, codes, 1
    while True:
        if size & width:
            part = power[done : done + n]
            out = part if out is None else joined(out, part)
            done += width
        if done == size:
            return out
        power, width = joined(power[:-width], power[width:]), 2 * width


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in small cuts, so that memory does not follow the batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def signed(codes: np.ndarray) -> np.ndarray:
    """Codes as Spark's signed longs."""
    return codes.view(np.int64)


def longs(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of codes as one column of ``array<bigint>``."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(flat)))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps reread the files, so a lost executor never repeats the work behind them.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
