"""Personal data: the patterns against plain expressions, and the random field on later mentions.

All numbers, addresses and names here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from trafficrank.llm.personal_data import KINDS, WIDTH, RandomField, luhn, marked_words, pattern_spans, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for kind, pattern in enumerate(PLAIN.values()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = [lambda: True, lambda: all(int(p) < 256 for p in m[0].split(".")), lambda: 14 <= len(digits) < 20 and luhn(digits), lambda: 10 <= len(digits) < 16]
            if right[kind]():
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_patterns_equal_plain_expressions():
    dice, found = random.Random(4), 0
    parts = ["a", "b.c", "@", ".", "1", "25", "256", "+", " ", "-", "(", ")", "4111111111111111", "+1 (212) 555-0100", "10.0.0.1", "é", "\n", "x@y.org"]
    for _ in range(5000):
        text = "".join(dice.choices(parts, k=dice.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text
        found += len(pattern_spans(text))
    assert found > 2000


def test_long_runs_take_linear_time():
    for text in ("7" * 2_000_000, "a" * 2_000_000, "1." * 500_000, "x@" * 500_000, "+" * 500_000 + "1"):
        spans = pattern_spans(text)
        marked_words(text, spans)


def test_message_passing_equals_enumeration():
    """Four words in a chain of links: two neighbours, and two that are alike at a distance."""
    dice = np.random.default_rng(3)
    k = len(KINDS) + 1
    field = RandomField(dice.standard_normal((10, k)) / 8, dice.standard_normal((k, k)), dice.standard_normal((k, k)))
    words = np.zeros((4, WIDTH), np.int32)
    words[:, 3], words[:, 4], words[:, 5:] = [0, 1, 0, 1], [0, 1, 0, 3], dice.integers(0, 10, (4, WIDTH - 5))
    own = field.weights[words[:, 5:]].sum(axis=1)
    chance = np.zeros((4, k))
    for labels in itertools.product(range(k), repeat=4):
        a, b, c, d = labels
        weight = np.exp(own[range(4), labels].sum() + field.near[a, b] + field.near[c, d] + field.alike[a, c])
        chance[range(4), labels] += weight
    assert np.abs(field.probabilities(words) - chance / chance.sum(axis=1, keepdims=True)).max() < 2e-3


def test_later_mentions_and_odd_rows(spark):
    texts = [f"Call +1 (212) 555-{1000 + i} now. Later: (212) 555-{1000 + i}, in {1900 + i % 99} with 12 others." for i in range(200)]
    rows = [*enumerate(texts), (500, "room 555-1234 in 1985"), (501, None), (502, ""), (None, texts[0]), (None, texts[0]), (503, "word " * 200_000 + "a@b.org")]
    table = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, spans string")
    got = {(r.row.doc_id, r.row.spans): ([tuple(s) for s in r.spans], [tuple(s) for s in r.added]) for r in personal_data(table).collect()}
    call, later = [(5, "phone", 22)], [(35, "phone", 49)]
    want = {i: (call, later) for i, _ in enumerate(texts)} | {500: ([], []), 501: ([], []), 502: ([], []), None: (call, later), 503: ([(1_000_000, "email", 1_000_007)], [])}
    assert got == {(i, "own"): spans for i, spans in want.items()}
    assert personal_data(table.limit(0)).collect() == []
