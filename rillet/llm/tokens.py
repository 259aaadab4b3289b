"""Token ids of whole texts, exactly as the tokenizers library gives them.

Both vocabularies split a text at white space before merging, so the ids of a
text are those of its chunks in order.  Chunks recur, and each Python worker
keeps the ids of those it met last; a text in which a cut at spaces could move
a token boundary goes to the tokenizer whole.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

KEPT = 300_000
# the split pattern of the byte-level vocabulary
_BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RARE_BLANK = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_WIDE_BLANKS = ("   ", "\n  ", "  \n", "\n \n")


class Recent(dict):
    """Values of a function for the keys asked last: at most twice ``kept``, the older half dropped at once."""

    def __init__(self, make: Callable[[str], object], kept: int = KEPT) -> None:
        super().__init__()
        self._make, self._kept, self._older = make, kept, {}

    def __missing__(self, key: str) -> object:
        if len(self) >= self._kept:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        self[key] = value
        return value


def _pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=4)
def byte_encoder(path: str) -> Callable[[str], bytes]:
    """Encoder of the byte-level vocabulary in ``path``: text to ids as little-endian 32-bit integers."""
    exact = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    special = {t.content for t in exact.get_added_tokens_decoder().values()}
    ranks = {_token_bytes(token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=_BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def whole(text: str) -> bytes:
        return _pack(exact.encode(text, add_special_tokens=False).ids)

    chunk = Recent(lambda c: whole(c) if any(s in c for s in special) else _pack(fast.encode_ordinary(c)))

    def encode(text: str) -> bytes:
        if _RARE_BLANK.search(text) or any(b in text for b in _WIDE_BLANKS) or text.endswith((" ", "\n")):
            return whole(text) if any(s in text for s in special) else _pack(fast.encode_ordinary(text))
        first, *rest = text.split(" ")
        return b"".join([chunk[first], *[chunk[" " + c] for c in rest]])

    return encode


@lru_cache(maxsize=1)
def _byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _token_bytes(token: str) -> bytes:
    table = _byte_of_character()
    return bytes([table[c] for c in token])


class WordEncoder:
    """Text to ids as little-endian 32-bit integers by a lower-casing word vocabulary; ``column`` takes many texts at once.

    Runs of Latin letters, single digits and runs of ASCII marks are pieces of
    their own whatever stands beside them.  They are merged with a byte marking
    the piece's end.  Chunks with other characters, with apostrophes, which
    begin endings, or with what may be a special token go to the tokenizer.

    The different chunks of a column are merged in one call, with a byte
    between them that no plain chunk holds.
    """

    _END, _GAP = "\x01", "\x02"

    def __init__(self, path: str) -> None:
        self._exact = Tokenizer.from_file(path)
        ranks = {}
        for token, i in self._exact.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>")
            ranks[_token_bytes(stem) + self._END.encode() * (stem != token)] = i
        for special in self._exact.get_added_tokens_decoder().values():
            ranks.pop(special.content.encode(), None)
        self._gap = ranks[self._GAP.encode()]
        split = f"[^{self._END}{self._GAP}]+{self._END}|{self._GAP}"
        self._fast = tiktoken.Encoding("words", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        letters, marks = "a-zß-öø-ÿ", re.escape("".join(c for c in string.punctuation if c != "'"))
        self._plain = f"^[{letters}A-ZÀ-ÖØ-Þ0-9{marks}]*$"
        self._parts = re.compile(f"[{letters}]+|[0-9]|[{marks}]+")
        self._other = Recent(lambda chunk: _pack(self._exact.encode(chunk, add_special_tokens=False).ids))

    def _merge(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``chunks``, in any order, and for each the places of its first and past its last."""
        plain = pc.and_not(pc.match_substring_regex(chunks, self._plain), pc.match_substring(chunks, "<|"))
        lower = pc.utf8_lower(chunks.filter(plain))
        lower = pc.binary_join(pa.ListArray.from_arrays([0, len(lower)], lower), self._GAP)[0].as_py() + self._GAP * (len(lower) > 0)
        ids = self._fast.encode_to_numpy(self._parts.sub(rf"\g<0>{self._END}", lower), disallowed_special=())
        gaps = np.flatnonzero(ids == self._gap)
        other = [self._other[c] for c in chunks.filter(pc.invert(plain)).to_pylist()]
        ends = len(ids) + np.cumsum([0, *[len(o) // 4 for o in other]])
        bounds, plain = np.empty((2, len(chunks)), dtype=np.int64), plain.to_numpy(zero_copy_only=False)
        bounds[:, plain] = np.append(0, gaps[:-1] + 1)[: len(gaps)], gaps
        bounds[:, ~plain] = ends[:-1], ends[1:]
        return np.append(ids, np.frombuffer(b"".join(other), dtype="<u4")), bounds

    def column(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null texts have none."""
        chunks = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = chunks.flatten().dictionary_encode()
        ids, bounds = self._merge(words.dictionary)
        first, past = bounds[:, words.indices.to_numpy()]
        ends = np.append(0, np.cumsum(past - first))
        ids = ids[np.repeat(first - ends[:-1], past - first) + np.arange(ends[-1])].tobytes()
        ends = (4 * ends[np.append(0, np.cumsum(pc.list_value_length(chunks).to_numpy()))]).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def __call__(self, text: str) -> bytes:
        return self.column(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """Encoder of the lower-casing word vocabulary in ``path``."""
    return WordEncoder(path)
