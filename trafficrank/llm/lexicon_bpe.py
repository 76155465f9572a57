"""Byte-level BPE by a lexicon automaton for frequent words and exact merges for the rest.

Words are counted over all documents. The most frequent are encoded once and compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the outputs along a word's
path add up to its row in the table of ids. Workers memory-map it. Any other word is merged by
the tokenizer's own ranks, so the lexicon changes the speed and never the ids.

Null texts are empty and have no ids. Documents may repeat and ids may be null; each row is
encoded on its own. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import mmap
import struct
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.tokens import TEXTS, Remembered, distinct_pieces, tokenizer_path
from trafficrank.llm.words import slices

#: Words in the lexicon, the most frequent of the corpus. Bounds what is sent to the workers.
LEXICON_WORDS = 50_000
#: Distinct pieces of text whose ids a Python worker remembers.
REMEMBERED = 300_000

#: More than the ids of a vocabulary.
SPAN = 1 << 31
#: Words that are merged together, and the longest word among them; longer ones are merged by themselves.
BLOCK, WIDEST = 20_000, 64

#: How byte-level BPE cuts a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Merges:
    """The vocabulary, merge ranks and added tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, characters = spec["model"]["vocab"], byte_characters()
        self.first = [vocab[c] for c in characters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.pairs = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        byte = {c: b for b, c in enumerate(characters)}
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in vocab.items() if all(c in byte for c in token)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        # The same merges as sorted tables, for many words at once; a missing pair has the last rank.
        rank = np.argsort(keys := np.array([a * SPAN + b for a, b in self.pairs], np.int64))
        self.keys, self.ranks = np.append(keys[rank], -1), np.append(rank, len(rank)).astype(np.int32)
        self.made = np.array([*(new for _, new in self.pairs.values()), -1], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs; past the end of a word (-1), and where no merge exists, the last one."""
        key = left * SPAN + right
        at = np.searchsorted(self.keys[:-1], key)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], self.ranks[-1])

    def encode_all(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word as little-endian uint32, merged step by step in all words of like length together."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for begin in range(0, len(order), BLOCK):
            rows = order[begin : begin + BLOCK]
            for k in rows[lengths[rows] > WIDEST].tolist():
                out[k] = np.array(self.encode(words[k]), "<u4").tobytes()
            rows = rows[lengths[rows] <= WIDEST]
            if len(rows):
                ids = self._merged([words[k] for k in rows.tolist()], int(lengths[rows[-1]]))
                held = ids >= 0
                raw, ends = ids[held].astype("<u4").tobytes(), np.cumsum([0, *held.sum(axis=1)]) * 4
                for k, a, b in zip(rows.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    out[k] = raw[a:b]
        return out

    def _merged(self, words: list[bytes], width: int) -> np.ndarray:
        """A row of ids for each word, followed by -1."""
        width += 1
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        place = np.arange(width)
        ids = np.where(place < np.fromiter(map(len, words), np.int64, len(words))[:, None], np.array(self.first)[text], -1)
        done, rows = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            more = best < self.ranks[-1]
            if not more.all():
                done[rows[~more]] = ids[~more]
                rows, ids, ranks, at, best = rows[more], ids[more], ranks[more], at[more], best[more]
            # The pair becomes one symbol and all after it move up.
            here, moved = np.arange(len(rows)), np.minimum(place + (place > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, moved, axis=1)
            ids[:, -1] = -1
            ids[here, at] = self.made[best]
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], width - 2), axis=1)
            ranks[:, -1] = self.ranks[-1]
            ranks[here, at] = self.rank(ids[here, at], ids[here, np.minimum(at + 1, width - 1)])
            left = at > 0
            ranks[here[left], at[left] - 1] = self.rank(ids[here[left], at[left] - 1], ids[here[left], at[left]])
        return done

    def encode(self, word: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.first[b] for b in word]
        n, pairs = len(ids), self.pairs
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*pairs[p][:1], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in pairs]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= n or ids[j] != pair[1]:
                continue
            ids[i], ids[j], k = pairs[pair][1], -1, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if (p := (ids[i], ids[k])) in pairs:
                    heapq.heappush(heap, (pairs[p][0], i, p))
            if (h := before[i]) >= 0 and (p := (ids[h], ids[i])) in pairs:
                heapq.heappush(heap, (pairs[p][0], h, p))
        return [i for i in ids if i >= 0]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """A minimal acyclic transducer from each word to its ids, as one block of bytes.

    States are built from words in byte order; a finished state that equals an earlier one is
    replaced by it. An arc's output is the number of words that sort before those behind it.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    size: list[int] = []

    def close(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            size.append(node[0] + sum(size[target] for _, target in node[1]))
        return known[key]

    path, last = [[False, []]], b""

    def shorten(depth: int) -> None:
        while len(path) > depth + 1:
            target = close(path.pop())
            path[-1][1].append((last[len(path) - 1], target))

    words = sorted(entries)
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        shorten(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0], last = True, word
    shorten(0)
    root = close(path[0])

    starts, labels, targets, outputs = [0], bytearray(), [], []
    for final, arcs in states:
        passed = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            outputs.append(passed)
            passed += size[target]
        starts.append(len(labels))
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    tables = [
        np.array(starts), np.array(targets), np.array(outputs), np.array([s[0] for s in states]), ends,
        np.array([i for w in words for i in entries[w]]),
    ]
    head = struct.pack("<8I", root, *map(len, tables), len(labels))
    return head + b"".join(t.astype("<u4").tobytes() for t in tables) + bytes(labels)


class Lexicon:
    """A compiled lexicon, memory-mapped; the file goes as soon as it is mapped."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *lengths, _ = struct.unpack_from("<8I", self.map)
        at, tables = 32, []
        for length in lengths:
            tables.append(np.frombuffer(self.map, "<u4", length, at))
            at += 4 * length
        starts, self.targets, self.outputs, self.final, self.ends, self.ids = tables
        labels = np.frombuffer(self.map, np.uint8, len(self.targets), at)
        # Arcs stand by state, then label.
        self.arcs = np.repeat(np.arange(len(self.final)), np.diff(starts.astype(np.int64))) << 8 | labels

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as little-endian uint32, or None if it isn't in the lexicon.

        All words take a step through the automaton together.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state, row = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        alive, depth = np.arange(len(words)), 0
        while len(alive := alive[lengths[alive] > depth]):
            key = state[alive] << 8 | text[begin[alive] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[arc] == key if len(self.arcs) else np.zeros(len(alive), bool)
            state[alive[~known]] = -1
            alive, arc = alive[known], arc[known]
            row[alive] += self.outputs[arc]
            state[alive] = self.targets[arc]
            depth += 1
        found = (state >= 0) & (self.final[state] > 0)
        rows = np.where(found, row, 0)
        starts, ends = self.ends[rows].tolist(), self.ends[np.minimum(rows + 1, len(self.ends) - 1)].tolist()
        return [self.ids[a:b].tobytes() if f else None for f, a, b in zip(found.tolist(), starts, ends, strict=True)]


class LexiconEncoder:
    """Encodes and decodes whole texts."""

    def __init__(self, merges: Merges, lexicon: Lexicon):
        self.merges, self.lexicon = merges, lexicon
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(merges.added, key=len, reverse=True))) + ")") if merges.added else None
        self.known = Remembered(REMEMBERED)

    def _pieces(self, new: list[str]) -> list[bytes]:
        """The ids of every piece."""
        words: dict[str, int] = {}
        parts = []
        for piece in new:
            if self.added and self.added.search(piece):
                # Added tokens are found first; the words between them are merged.
                cut = [w for c in self.added.split(piece) for w in ([c] if c in self.merges.added else WORDS.findall(c))]
            else:
                cut = WORDS.findall(piece)
            parts.append([words.setdefault(w, len(words)) for w in cut])
        raw = [w.encode() for w in words]
        ids = self.lexicon.get_all(raw)
        for word, i in self.merges.added.items():
            if word in words:
                ids[words[word]] = np.array([i], "<u4").tobytes()
        unseen = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(unseen, self.merges.encode_all([raw[k] for k in unseen]), strict=True):
            ids[k] = found
        return [ids[p[0]] if len(p) == 1 else b"".join([ids[k] for k in p]) for p in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4") for ids in self.known.encode(texts, self._pieces)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.merges.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def merges_of(path: str) -> Merges:
    """One parsed file per Python worker."""
    return Merges(path)


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words over all texts, ties in the order of the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words(parts: dict[str, int]) -> pa.RecordBatch:
            out: dict[str, int] = defaultdict(int)
            for piece, n in parts.items():
                for word in WORDS.findall(piece):
                    out[word] += n
            return pa.RecordBatch.from_arrays([pa.array(list(out), pa.string()), pa.array(list(out.values()), pa.int64())], names=["word", "n"])

        seen: dict[str, int] = defaultdict(int)
        for part in slices(batches, TEXTS):
            found, numbers, _ = distinct_pieces([t or "" for t in part.column("text").to_pylist()])
            for piece, n in zip(found, np.bincount(numbers, minlength=len(found)).tolist(), strict=True):
                seen[piece] += n
            if len(seen) > REMEMBERED:
                yield words(seen)
                seen.clear()
        yield words(seen)

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id``, the ids of every text, and the text that they decode to."""
    words = [w.encode() for w in frequent_words(docs, lexicon_words)]
    block = compile_lexicon({w: np.frombuffer(ids, "<u4").tolist() for w, ids in zip(words, merges_of(tokenizer).encode_all(words), strict=True)})
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LexiconEncoder(merges_of(tokenizer), Lexicon(sent.value))
        for part in slices(batches, TEXTS):
            ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array([encoder.decode(x) for x in ids], pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
