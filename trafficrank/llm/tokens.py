"""Token ids of whole texts by a public tokenizer file, remembered word by word.

The tokenizers library tokenises the text between two special tokens on its own, and its
pre-tokenisers never join characters across the start of a single space between two words.
So a text can be cut there, each distinct piece is tokenised once, and the ids are joined.

A tokenizer that drops white space and case lets more pieces be shared: its texts are cut into runs of letters, digits
and runs of other visible characters.

Runs of Latin letters in a new piece go straight to the library's model, as long as its normaliser and
pre-tokeniser keep such a run in one word; all else takes the library's whole way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces whose ids a Python worker remembers.
REMEMBERED = 300_000
#: Longer pieces are tokenised anew each time.
LONGEST = 64
#: Texts that are encoded together; what they share is looked up once.
TEXTS = 1000
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: White space as Python knows it, and a single space next to it or to an end of the text: there a cut could change the tokens.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNEVEN = rf"^ | $| {_SPACE}|{_SPACE} |\x00"

#: Letters that every tokenizer knows as such, without combining marks.
LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
_LATIN = re.compile(f"[{LETTERS}]+")
#: Letters, other visible characters, and line ends between them. Apostrophes can bind letters to them, so they are left out.
_RUNS = re.compile(rf" ?[{LETTERS}]+| ?[!-&(-@\[-`{{-~]+|\n(?!\s)")

#: What a byte of UTF-8 is: white space, a letter, a digit, another visible character, or one that can bind to any of them.
_WHITE, _LETTER, _DIGIT, _SIGN, _BINDING = range(5)
_KINDS = np.array([
    _WHITE if c in b" \t\n\v\f\r" else _BINDING if c < 33 or c > 126 or c == ord("'") else
    _LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _SIGN for c in range(256)
], np.uint8)
#: Whether a word starts at a byte of the second kind after one of the first kind, at 8 * first + second.
_STARTS = np.array([b != _WHITE and (a == _WHITE or a == b == _DIGIT or (a != b and _BINDING not in (a, b))) for a in range(5) for b in range(8)])
_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def distinct_pieces(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``texts`` cut before every single space that stands between two words.

    Returns the distinct pieces, the number of each piece in the order of the texts, and the bounds of the
    texts among these numbers.
    """
    column = pa.array(texts, pa.large_string())
    cut = pc.split_pattern(pc.replace_substring(column, " ", "\0 "), "\0")
    coded = cut.flatten().dictionary_encode()
    found, numbers, bounds = coded.dictionary.to_pylist(), coded.indices.to_numpy(), cut.offsets.to_numpy()
    odd = np.flatnonzero(pc.match_substring_regex(column, _UNEVEN).to_numpy(zero_copy_only=False)).tolist()
    if odd:
        known = {p: k for k, p in enumerate(found)}
        each = [numbers[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for k in odd:
            each[k] = np.array([known.setdefault(p, len(known)) for p in _CUT.split(texts[k])])
        bounds = np.cumsum([0, *map(len, each)])
        used, numbers = np.unique(np.concatenate(each), return_inverse=True)
        found = list(known)
        found = [found[k] for k in used.tolist()]
    return found, numbers, bounds


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As ``distinct_pieces``, with ``texts`` cut into runs of letters, digits and runs of signs, without white space and A-Z.

    Characters beyond Latin-1's letters and ASCII, and apostrophes, stay with what they touch, and letters before them keep their case.
    """
    _, ends, data = pa.array(texts, pa.large_string()).buffers()
    ends = np.frombuffer(ends, np.int64)[: len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[: ends[-1]]
    kinds = _KINDS[raw]
    # The letters from À to ÿ have a first byte of their own, shared with two signs.
    latin = np.flatnonzero(raw == 0xC3)
    latin = latin[~np.isin(raw[latin + 1], (0x97, 0xB7))]
    kinds[latin] = kinds[latin + 1] = _LETTER
    seen = kinds != _WHITE
    first = seen.copy()
    first[1:] = _STARTS[kinds[:-1] << 3 | kinds[1:]]
    heads = ends[:-1][ends[:-1] < len(raw)]
    first[heads] = seen[heads]
    bounds = np.searchsorted(np.flatnonzero(first), ends)
    # A mark can join a small letter to one character where it stays beside the capital one.
    bound = np.flatnonzero((kinds[:-1] == _LETTER) & (kinds[1:] == _BINDING))
    letters = _SMALL[raw]
    letters[bound] = raw[bound]
    letters = letters[seen]
    cuts = np.append(np.flatnonzero(first[seen]), len(letters))
    coded = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(letters)).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), bounds


class Remembered:
    """The ids of pieces that were used of late.

    Two generations are kept: when the younger one is full, it takes the place of the older one, whose
    pieces are lost unless they have been used since.
    """

    def __init__(self, size: int):
        self.size = size
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def with_all(self, wanted: set[str], encode: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """Ids by piece, those of all ``wanted`` pieces."""
        distinct = list(wanted)
        return dict(zip(distinct, self.of(distinct, encode), strict=True))

    def of(self, distinct: list[str], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The ids of each of the ``distinct`` pieces."""
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young
        young, old = self.young, self.old
        ids = list(map(young.get, distinct))
        new = []
        for k in [k for k, known in enumerate(ids) if known is None]:
            piece = distinct[k]
            if (known := old.get(piece)) is None:
                new.append(k)
            else:
                ids[k] = young[piece] = known
        for k, found in zip(new, encode([distinct[k] for k in new]), strict=True):
            ids[k] = found
            if len(distinct[k]) <= LONGEST:
                young[distinct[k]] = found
        return ids

    def encode(self, texts: list[str], encode: Callable[[list[str]], list[bytes]], cut: Callable = distinct_pieces) -> list[bytes]:
        """The ids of every text as little-endian uint32, joined from those of the pieces that ``cut`` finds."""
        if not texts:
            return []
        found, numbers, bounds = cut(texts)
        joined = pa.array(self.of(found, encode), pa.large_binary()).take(pa.array(numbers))
        _, ends, raw = joined.buffers()
        cuts = np.frombuffer(ends, np.int64)[bounds].tolist()
        return [raw[a:b].to_pybytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class TextEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` does, as little-endian uint32."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        added = self.library.get_added_tokens_decoder()
        self.mark_id, mark = next(iter(sorted(added.items())))
        self.mark = mark.content
        self.added = re.compile("|".join(re.escape(t.content) for t in added.values()), re.IGNORECASE)
        self.known = Remembered(REMEMBERED)
        # What the model gets to see of each letter, and whether it sees a run of them as one word.
        self.forms = str.maketrans({c: "".join(self._words(c)) for c in f" {LETTERS}"})
        self.runs = all(self._words(run) == [run.translate(self.forms)] for run in (LETTERS, f" {LETTERS}"))
        # Every sequence of four kinds of characters, and every pair of characters.
        kinds = "".join(map("".join, product("aBÉ1.,- \n", repeat=4)))
        pairs = "".join(a + b for a in map(chr, range(32, 127)) for b in map(chr, range(32, 127)))
        self.words = self.runs and all(self._cut_alike(text) for text in (kinds, pairs))

    def encode(self, texts: list[str]) -> list[bytes]:
        # Added tokens are found before words are, and in their own case only.
        marked = [k for k, text in enumerate(texts) if self.added.search(text)] if self.words else []
        if not self.words or 2 * len(marked) >= len(texts):
            return self.known.encode(texts, self._pieces)
        plain = texts.copy()
        for k in marked:
            plain[k] = ""
        ids = self.known.encode(plain, self._new_words, distinct_words)
        for k, found in zip(marked, self.known.encode([texts[k] for k in marked], self._pieces), strict=True):
            ids[k] = found
        return ids

    def _cut_alike(self, text: str) -> bool:
        """Whether the model gets the same words for ``text`` and for its ``distinct_words``."""
        found, numbers, _ = distinct_words([text])
        words = [self._words(word) for word in found]
        return self._words(text) == [word for k in numbers.tolist() for word in words[k]]

    def _new_words(self, new: list[str]) -> list[bytes]:
        """The ids of every one of the ``distinct_words``."""
        plain = [_LATIN.fullmatch(word) is not None for word in new]
        letters = iter(self._letters([word for word, known in zip(new, plain, strict=True) if known]))
        others = iter(self._pieces([word for word, known in zip(new, plain, strict=True) if not known]))
        return [next(letters if known else others) for known in plain]

    def _words(self, text: str) -> list[str]:
        """The words that the library's model gets for ``text``."""
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)] if self.library.pre_tokenizer else [text]

    def _pieces(self, new: list[str]) -> list[bytes]:
        """The ids of every piece."""
        if not self.runs:
            return self._whole(new)
        special = self.added.search("\n".join(new))
        letters: dict[str, int] = {}
        others: dict[str, int] = {}
        parts = []
        for piece in new:
            runs = _RUNS.findall(piece)
            if sum(map(len, runs)) != len(piece) or (special and self.added.search(piece)):
                parts.append([-1 - others.setdefault(piece, len(others))])
            else:
                parts.append([letters.setdefault(r, len(letters)) if r[-1].isalpha() else -1 - others.setdefault(r, len(others)) for r in runs])
        # Runs of letters count from the start of the list, all others from its end.
        ids = self._letters(list(letters)) + self._whole(list(others))[::-1]
        return [ids[p[0]] if len(p) == 1 else b"".join([ids[k] for k in p]) for p in parts]

    def _letters(self, runs: list[str]) -> list[bytes]:
        """The ids of runs of letters."""
        tokenize = self.library.model.tokenize
        ids: list[int] = []
        ends = [0]
        for form in "\n".join(runs).translate(self.forms).split("\n") if runs else []:
            ids += [token.id for token in tokenize(form)]
            ends.append(4 * len(ids))
        raw = np.array(ids, "<u4").tobytes()
        return [raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _whole(self, new: list[str]) -> list[bytes]:
        """The ids of pieces that take the library's whole way."""
        known: dict[str, bytes] = {}
        plain = [p for p in new if self.mark not in p]
        for start in range(0, len(plain), 1000):
            part = plain[start : start + 1000]
            ids = np.array(self._ids(self.mark.join(part)), "<u4")
            ends = np.flatnonzero(ids == self.mark_id)
            raw = ids.tobytes()
            known.update(
                (p, raw[a:b])
                for p, a, b in zip(part, [0, *((ends + 1) * 4).tolist()], [*(ends * 4).tolist(), len(raw)], strict=True)
            )
        return [known[p] if p in known else np.array(self._ids(p), "<u4").tobytes() for p in new]

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
