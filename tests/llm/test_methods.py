"""The methods behind the corpus operators against brute force, without Spark."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trafficrank.llm.bit_sliced_search import BitSlices
from trafficrank.llm.lexicon_bpe import Lexicon, LexiconEncoder, Merges, compile_lexicon
from trafficrank.llm.line_alignment import common_lines, longest_common_subsequence, patience_diff, run_codes
from trafficrank.llm.near_duplicates import super_minhash
from trafficrank.llm.packing import pack_lengths
from trafficrank.llm.page_text import main_text
from trafficrank.llm.tokens import Remembered, TextEncoder, tokenizer_path
from trafficrank.llm.wavelet_tokens import WaveletMatrix

TEXTS = ["", " ", "a", "a  b", "\n a\n\n b ", "Don't stop — café été 12,5%", "x<|endoftext|> y", "a\0b c", "tab\tand  \n more   ", "日本語 テスト", "é ́"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_the_library(name):
    library, own = Tokenizer.from_file(tokenizer_path(name)), TextEncoder(tokenizer_path(name))

    @settings(max_examples=150, deadline=None)
    @given(st.text(alphabet="ab'sTé \n\t \x1c1,<|>"))
    def check(text):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()
    for text, ids in zip(TEXTS, own.encode(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_runs_of_letters_skip_the_slow_way_through_the_library(name, monkeypatch):
    library, own = Tokenizer.from_file(tokenizer_path(name)), TextEncoder(tokenizer_path(name))
    texts, slow = ["Plain words, été.\nNext line", "isn't <|endoftext|> plain, Words"], []
    whole = own._whole
    monkeypatch.setattr(own, "_whole", lambda new: slow.extend(new) or whole(new))
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(slow) == ["\n", " <|endoftext|>", ",", ".", "isn't"]


def test_words_are_shared_whatever_their_case_and_the_white_space_around_them(monkeypatch):
    library, own = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), TextEncoder(tokenizer_path("word_bpe_49k.json"))
    texts, asked = ["Word word,\nWORD\tword.", "", "next\n\nWord12 (word) it's Été T\u0308"], []
    letters = own._letters
    monkeypatch.setattr(own, "_letters", lambda new: asked.extend(new) or letters(new))
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(asked) == ["next", "word", "Été"]


def test_lexicon_encoding_equals_the_library_and_round_trips():
    path = tokenizer_path("byte_bpe_50k.json")
    library, merges = Tokenizer.from_file(path), Merges(path)
    words = [b"a", b" a", b" and", b" hand", b" hands", b"stop", b" stop", "é".encode()]
    lexicon = Lexicon(compile_lexicon({w: merges.encode(w) for w in words}))
    merged = [np.array(merges.encode(w), "<u4").tobytes() for w in words]
    assert lexicon.get_all([*words, b" han", b"", b" handsome"]) == [*merged, None, None, None]
    assert merges.encode_all([*words, b"", b" hand" * 40]) == [*merged, b"", np.array(merges.encode(b" hand" * 40), "<u4").tobytes()]
    encoder = LexiconEncoder(merges, lexicon)

    @settings(max_examples=150, deadline=None)
    @given(st.text(alphabet="ahnd'sTé \n\t \x1c1,"))
    def check(text):
        (ids,) = encoder.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and encoder.decode(ids) == text

    check()
    for text in [*TEXTS, "z" * 5000]:
        (ids,) = encoder.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_remembered_pieces_survive_while_they_are_used():
    asked, memory = [], Remembered(3)

    def encode(new: list[str]) -> list[bytes]:
        asked.extend(new)
        return [p.encode() for p in new]

    for wanted in ({"a", "b"}, {"a", "c", "d"}, {"a", "e"}, {"f", "g", "h"}, {"a", "b"}, {"x" * 99}, {"x" * 99}):
        known = memory.with_all(wanted, encode)
        assert {p: known[p] for p in wanted} == {p: p.encode() for p in wanted}
    assert asked.count("a") == 1 and asked.count("b") == 2 and asked.count("x" * 99) == 2


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 2000])
def test_wavelet_matrix(n):
    ids = np.random.default_rng(n).integers(0, 40, n).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    for place in range(0, n, 97):
        assert matrix.access(place) == ids[place]
    for token in (0, 7, 39, 1000):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.rank(token, n) == len(places)
        assert [matrix.select(token, k) for k in range(3)] == (places + [-1, -1, -1])[:3]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40), max_size=12))
def test_packing_places_every_document_once_without_overlap(counts):
    used: dict[int, list[tuple[int, int]]] = {}
    ranks: dict[int, list[int]] = {}
    for length, first, last, sequence, each, base in pack_lengths(counts, 32):
        for k in range(last - first):
            used.setdefault(sequence + k // each, []).append((base + k % each * length, length))
            ranks.setdefault(length, []).append(first + k)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert sum(1 for p in used.values() if sum(n for _, n in p) <= 16) <= 1


def test_super_minhash_estimates_similarity():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(60):
        codes = rng.integers(0, 2**63, 300).astype(np.uint64)
        a, b = codes[:250], codes[50:]
        errors.append((super_minhash(a) == super_minhash(b)).mean() - 200 / 300)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05
    assert (super_minhash(codes[:1]) >> np.uint64(56)).tolist() != [0] * 128


def test_bit_sliced_top_rows_equal_brute_force():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (200, 5))
    vectors[50:90] = vectors[0]
    ids, block = rng.permutation(200), BitSlices.build(vectors)
    for at in (0, 1, 60, 199):
        rows, scores = block.top(vectors[at], 10, ids, ids[at])
        score = vectors @ vectors[at]
        want = [i for i in np.lexsort((ids, -score)) if i != at][:10]
        assert rows.tolist() == want and scores.tolist() == score[want].tolist()


def test_patience_diff_and_common_blocks():
    a, b = list("abcxdefg"), list("zabcdeqfg")
    pairs = patience_diff(a, b)
    assert [a[i] for i, _ in pairs] == list("abcdefg") and all(a[i] == b[j] for i, j in pairs)
    assert patience_diff([], b) == [] and patience_diff(list("aaa"), list("aa")) == [(0, 0), (1, 1)]
    assert common_lines(a, b, [10] * 9, 30) == {1, 2, 3}


def test_repeated_and_reordered_blocks_are_common():
    assert common_lines(list("xppy"), list("apbpcp"), [30] * 6, 30) == {1, 3, 5}
    assert common_lines(list("abcdef"), list("defabc"), [10] * 6, 30) == set(range(6))
    assert common_lines(list("abxab"), list("cabdabeab"), [15] * 9, 30) == {1, 2, 4, 5, 7, 8}


@given(st.text("abcd", max_size=14), st.text("abcd", max_size=14), st.integers(0, 3))
def test_no_common_block_of_the_least_size_is_left(a, b, blank):
    size_of = {"a": 5, "b": 10, "c": 30, "d": blank}
    sizes = [size_of[x] for x in b]
    gone = common_lines(list(a), list(b), sizes, 30)
    for i in range(len(b)):
        for j in range(i + 1, len(b) + 1):
            assert b[i:j] not in a or sum(sizes[i:j]) < 30 or not gone.isdisjoint(range(i, j))
    for k in gone:
        assert any(b[i:j] in a and sum(sizes[i:j]) >= 30 for i in range(k + 1) for j in range(k + 1, len(b) + 1))


@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.sampled_from([1, 20, 2**28]))
def test_longest_common_subsequence(a, b, kept_bits):
    pairs = longest_common_subsequence(list(a), list(b), kept_bits)
    assert all(a[i] == b[j] for i, j in pairs) and all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
    assert len(pairs) == lengths[-1][-1]


def test_equal_runs_of_short_lines_have_equal_codes():
    rng = np.random.default_rng(1)
    code, size = rng.integers(0, 2**64, 5, np.uint64), np.array([0, 10, 12, 30, 29])
    docs = [[1, 0, 2, 1, 3], [], [4, 1, 0, 2, 1], [2, 2], [3]]
    lines = np.array([x for d in docs for x in d])
    codes, counts = run_codes(code[lines], size[lines], np.cumsum([len(d) for d in docs]), 30)
    assert counts.tolist() == [4, 0, 2, 0, 1]
    assert codes[0] == codes[5] and codes[3] == codes[6] == code[3] and len(set(codes.tolist())) == 5


def test_main_text_of_a_page():
    # A made-up page with the usual parts around an article.
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie notice'>We use cookies</div><article><h1>Head &amp; tail</h1><p><b>One\n two<p>Three</p></article>"
        "<div id=comments>Nice!</div><footer>&copy; me</footer></body></html>"
    )
    assert main_text(page) == "Head & tail\nOne two\nThree"
    plain = "<div><a href=/a>Menu</a></div>" * 4 + "<p>" + "long text " * 20 + "</p><p>Short end.</p>" + "<div><a href=/b>More</a></div>" * 4
    assert main_text(plain).split("\n")[-1] == "Short end." and "Menu" not in main_text(plain)
    assert main_text("") == "" and main_text("<") == "<"


def test_marked_wrappers_and_open_elements_keep_the_article():
    story = "<h1>Head</h1><p>" + "long text " * 20
    want = "Head\n" + ("long text " * 20).strip()
    assert main_text(f"<div class='content has-sidebar'><article>{story}</article></div>") == want
    assert main_text(f"<form><div id=search>{story}</div></form><div class=ad>Buy</div>") == want
    assert main_text(f"<article>{story}</article><div class=related><article>Teaser</article></div>") == want
    assert main_text(f"<article><p class=ad>Buy{story}</article>") == want
    assert main_text(f"<ul><li class=share>Share<li>{story}</ul>") == want
    assert main_text(f"<table><tr><td class=ad>Buy<td>{story}</table>") == want


def test_text_lengths_choose_the_article():
    story = "<h2>Head</h2><p>One.</p><p>Two.</p>" + ("<p>" + "long text " * 20 + "</p>") * 3
    want = ["Head", "One.", "Two.", *[("long text " * 20).strip()] * 3]
    assert main_text(f"<div>{story}</div>").split("\n") == want
    teasers = "<article><h3>Other</h3><p>A short teaser.</p></article>" * 5
    assert main_text(f"<div>{story}</div>{teasers}").split("\n") == want
    assert main_text(f"<article><h1>News</h1><p>A short article.</p></article><p>{'other text ' * 6}</p>") == "News\nA short article."
