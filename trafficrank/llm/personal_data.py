"""Personal data in texts: plain patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and telephone numbers. The random field
then labels every word that holds a digit or an ``@``. Neighbouring words share a potential, and so does
each word with the first one in the text that has the same letters and digits, however far apart. Loopy
message passing thus carries a label to every mention: a number that is written in full once is also
found where its country code is missing. Words that are surely labelled join the spans; those of the patterns
always stay.

The weights are learnt from the words that the patterns label and from ordinary ones, ``PER_KIND`` of each
kind at most, drawn from all texts. Each factor is fitted on its own: the words' potentials by logistic regression, the shared
ones from how often two labels meet.

Places count code points, and ends are exclusive. Null texts are empty. Rows without an id and repeated rows
are treated row by row; other columns pass through. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficrank.llm.words import slices, stored

KINDS = ("email", "ip", "card", "phone")
#: Labelled words of each kind, and of none, that the weights are learnt from.
PER_KIND = 4000
#: Probability from which a label counts.
SURE = 0.95
#: Slots of the words' weights; features are hashed into them.
SLOTS = 1 << 13
#: Most rounds of message passing.
ROUNDS = 30

SPANS = "array<struct<start: long, kind: string, end: long>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behinds keep long runs of digits from being tried at each digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words with a digit or an @.
_MARKED = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_NO_DIGIT = re.compile(r"[^0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Marks around a word that aren't part of it.
_QUOTES = ".,;:!?\"'*#%&$<>[]{}"


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, as ``(start, kind, end)`` in that order."""
    spans, end = [], 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            end = host.end()
            spans.append((start, 0, end))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-9:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _slot(name: str, value: object) -> int:
    return crc32(f"{name} {value}".encode(errors="replace")) % SLOTS


def _shape(word: str) -> str:
    """The word with every letter run as ``a`` and every digit as 9."""
    return _LETTERS.sub("a", re.sub("[0-9]", "9", word.strip(_QUOTES)))


def _features(word: str, before: str, after: str) -> list[int]:
    digits = _NO_DIGIT.sub("", word)
    checked = luhn(digits) if 14 <= len(digits) <= 19 else None
    shape = _shape(word)
    return [
        _slot("any", ""), _slot("shape", shape), _slot("digits", min(len(digits), 20)), _slot("checked", (checked, len(digits) if checked else 0)),
        _slot("at", word.count("@") and shape.partition("@")[2]), _slot("begin", word[:1] if word[:1] in "+(" else ""),
        _slot("before", before), _slot("after", after),
    ]


#: Columns of a marked word: its place, its label by the patterns, whether the word before is marked too, the
#: number of the first word like it, then its features.
_START, _END, _KIND, _NEAR, _FIRST, _FEATURES = range(6)
WIDTH = _FEATURES + 8


def marked_words(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """A row for every word that holds a digit or an ``@``."""
    found = [(m.start(), m.end(), m[0]) for m in _MARKED.finditer(text)]
    near = [False, *(b[0] - a[1] == 1 for a, b in zip(found, found[1:], strict=False)), False]
    first: dict[str, int] = {}
    rows = []
    for i, (start, end, word) in enumerate(found):
        before = _shape(found[i - 1][2]) if near[i] else "".join(text[max(start - 24, 0) : start].lower().split()[-1:])
        after = _shape(found[i + 1][2]) if near[i + 1] else ""
        like = first.setdefault("".join(filter(str.isalnum, word)).lower(), i)
        core = word.strip(_QUOTES)
        start += word.find(core)
        rows.append([start, start + len(core), 0, near[i], like, *_features(word, before, after)])
    words = np.array(rows, np.int32).reshape(-1, WIDTH)
    for start, kind, end in reversed(spans):
        words[np.searchsorted(words[:, _END], start, "right") : np.searchsorted(words[:, _START], end), _KIND] = kind + 1
    return words


@dataclass(frozen=True)
class RandomField:
    """Weights of the words' features by label, and the potentials of neighbours and of words alike."""

    weights: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """Each word's probability for every label, by loopy message passing; no label comes first."""
        here = np.arange(len(words))
        own = _log_softmax(self.weights[words[:, _FEATURES:]].sum(axis=1))
        near, alike = np.flatnonzero(words[:, _NEAR]), np.flatnonzero(words[:, _FIRST] != here)
        left, right = np.concatenate([near - 1, words[alike, _FIRST]]), np.concatenate([near, alike])
        shared = np.concatenate([np.broadcast_to(m, (len(k), *m.shape)) for m, k in ((self.near, near), (self.alike, alike))])
        # Messages go both ways along each link.
        source, target = np.concatenate([left, right]), np.concatenate([right, left])
        shared = np.concatenate([shared, shared.transpose(0, 2, 1)])
        messages, back = np.zeros((len(source), own.shape[1])), np.roll(np.arange(len(source)), len(left))

        def beliefs() -> np.ndarray:
            heard = [np.bincount(target, messages[:, label], len(words)) for label in range(own.shape[1])]
            return own + np.stack(heard, axis=1)

        for _ in range(ROUNDS if len(source) else 0):
            said = (beliefs()[source] - messages[back])[:, :, None] + shared
            top = said.max(axis=1)
            new = _log_softmax(top + np.log(np.exp(said - top[:, None]).sum(axis=1)))
            change = np.abs(new - messages).max()
            messages = (messages + new) / 2
            if change < 1e-3:
                break
        return np.exp(_log_softmax(beliefs()))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit_field(labels: np.ndarray, near: np.ndarray, alike: np.ndarray, features: np.ndarray, weight: np.ndarray) -> RandomField:
    """Learn from words with their labels and those of the word before and the first one alike (-1: none)."""
    kinds = len(KINDS) + 1
    weights, step = np.zeros((SLOTS, kinds)), np.full((SLOTS, kinds), 1e-6)
    truth, flat = np.eye(kinds)[labels], features.ravel()
    for _ in range(200 if len(labels) else 0):
        miss = (np.exp(_log_softmax(weights[features].sum(axis=1))) - truth) * weight[:, None]
        each = np.repeat(miss, features.shape[1], axis=0)
        slope = np.stack([np.bincount(flat, each[:, k], SLOTS) for k in range(kinds)], axis=1) + 1e-4 * weights
        step += slope**2
        weights -= 0.3 * slope / np.sqrt(step)

    def shared(other: np.ndarray, equal: float) -> np.ndarray:
        """How much likelier two labels meet than by chance; ``equal`` meetings of each label are taken for granted."""
        known = other >= 0
        met = 0.1 + equal * np.eye(kinds)
        np.add.at(met, (other[known], labels[known]), weight[known] * len(labels))
        return np.log(met * met.sum() / (met.sum(axis=1, keepdims=True) * met.sum(axis=0, keepdims=True)))

    return RandomField(weights, shared(near, 0), shared(alike, 10))


def _matrix(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.int32).reshape(-1, WIDTH)


def _read(docs: DataFrame) -> DataFrame:
    """``row``, the pattern ``spans`` and the marked ``words`` of every text, and how many words have each label."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans, words, counts, keys = [], [], [], []
            for text in part.column("text").to_pylist():
                text = text or ""
                found = pattern_spans(text)
                table = marked_words(text, found)
                spans.append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in found])
                words.append(table.tobytes())
                counts.append(np.bincount(table[:, _KIND], minlength=len(KINDS) + 1).tolist() if len(table) else [0] * (len(KINDS) + 1))
                keys.append(xxhash.xxh3_64_intdigest(words[-1]) >> 1)
            columns = [pa.array(spans, kind), pa.array(words, pa.binary()), pa.array(counts, pa.list_(pa.int64())), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column("row"), *columns], names=["row", "spans", "words", "counts", "word_key"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    texts = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    row = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(read, f"row {row}, spans {SPANS}, words binary, counts array<long>, word_key long")


def _fit(found: DataFrame, per_kind: int) -> RandomField:
    """A field learnt from a bounded draw of the marked words in ``found``."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for key, raw in zip(part.column("word_key").to_pylist(), part.column("words").to_pylist(), strict=True):
                words = _matrix(raw)
                here, kinds, first = np.arange(len(words)), words[:, _KIND].copy(), words[:, _FIRST]
                # Other mentions of what a pattern found are no examples of ordinary words.
                group = np.zeros(len(words), np.int32)
                np.maximum.at(group, first, kinds)
                kinds[(kinds == 0) & (group[first] > 0)] = -1
                near = np.where(words[:, _NEAR] > 0, np.roll(kinds, 1), -1)
                alike = np.where(first != here, kinds[first], -1)
                features = pa.FixedSizeListArray.from_arrays(pa.array(words[:, _FEATURES:].ravel()), words.shape[1] - _FEATURES).cast(pa.list_(pa.int32()))
                order = (here.astype(np.uint64) + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)
                columns = [pa.array(c.astype(np.int64)) for c in (order, kinds, near, alike)]
                yield pa.RecordBatch.from_arrays([*columns, features], names=["draw", "kind", "near", "alike", "features"])

    lanes = 16
    order = F.row_number().over(Window.partitionBy("kind", F.pmod("draw", F.lit(lanes))).orderBy("draw"))
    words = found.where(F.octet_length("words") > 0).select("word_key", "words")
    drawn = words.mapInArrow(draw, "draw long, kind long, near long, alike long, features array<int>")
    rows = drawn.where("kind >= 0").withColumn("place", order).where(F.col("place") <= -(-per_kind // lanes)).drop("place").toPandas().sort_values(["draw", "kind"])
    total = found.agg(*[F.coalesce(F.sum(F.col("counts")[k]), F.lit(0)) for k in range(len(KINDS) + 1)]).collect()[0]
    labels = rows["kind"].to_numpy(np.int64)
    # Each drawn word stands for as many as its kind has for each drawn one.
    weight = (np.array(total, float) / np.maximum(np.bincount(labels, minlength=len(KINDS) + 1), 1))[labels]
    features = np.array(rows["features"].tolist(), np.int64).reshape(-1, WIDTH - _FEATURES)
    return fit_field(labels, rows["near"].to_numpy(np.int64), rows["alike"].to_numpy(np.int64), features, weight / max(weight.sum(), 1))


def added_spans(words: np.ndarray, chance: np.ndarray, sure: float) -> list[tuple[int, int, int]]:
    """Neighbouring words with the same sure label that no pattern covers, as ``(start, kind, end)``."""
    label = np.where((chance.max(axis=1) >= sure) & (words[:, _KIND] == 0), chance.argmax(axis=1), 0)
    spans: list[tuple[int, int, int]] = []
    for i in np.flatnonzero(label).tolist():
        start, end, kind = int(words[i, _START]), int(words[i, _END]), int(label[i]) - 1
        if words[i, _NEAR] and spans and label[i - 1] == label[i]:
            start = spans.pop()[0]
        spans.append((start, kind, end))
    return spans


def personal_data(docs: DataFrame, per_kind: int = PER_KIND, sure: float = SURE) -> DataFrame:
    """For every row of ``docs``: the ``row`` without its text, the ``spans`` of the patterns and those ``added``."""
    found = stored(_read(docs), "marked-words")
    field = _fit(found, per_kind)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            added = []
            for raw in part.column("words").to_pylist():
                words = _matrix(raw)
                spans = added_spans(words, field.probabilities(words), sure) if (words[:, _KIND] == 0).any() else []
                added.append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans])
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("spans"), pa.array(added, part.column("spans").type)], names=["row", "spans", "added"])

    row = found.schema["row"].dataType.simpleString()
    return found.select("row", "spans", "words").mapInArrow(label, f"row {row}, spans {SPANS}, added {SPANS}")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start, then kind as listed, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end")))
    return F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", kinds[s["place"].cast("int") - 1], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "row.doc_id", *map(count, KINDS), F.sha2(spans_text(F.col("spans")).cast("binary"), 256).alias("base_sha256"), spans_text(F.concat("spans", "added")).alias("spans")
    )
