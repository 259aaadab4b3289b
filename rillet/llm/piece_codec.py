"""SentencePiece encoding and decoding with a table of prefixes.

In a merge-based vocabulary the encoding of every prefix of a word ends in one
certain piece.  The encoder stores that piece for each prefix: an automaton
reports the pieces that end at a character, and the right one is the piece
that may follow the last piece of the prefix before it.  Two pieces may stand
side by side when merging their joined text gives back just these two.  The
ids are then recovered backwards from the end of the word.

Merges never cross from a word into the white space after it, so words are
encoded apart and their ids are kept for the next time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from rillet.llm.tokens import Recent

SPACE = "▁"
MARKS = ".,;:!?"
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes as the model file in ``path`` does, without begin or end ids."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._normalize = model.normalize
        ids = range(model.get_piece_size())
        self._text = [model.id_to_piece(i) for i in ids]
        self._byte = {i: int(self._text[i][3:5], 16) for i in ids if model.is_byte(i)}
        self._byte_id = {b: i for i, b in self._byte.items()}
        self._hidden = {i for i in ids if model.is_control(i)}
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._score = {self._text[i]: model.get_score(i) for i in usual}
        self._id = {self._text[i]: i for i in usual}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._id):
            raise ValueError("pieces reach across words")
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._id.items():
            if self._merge(piece) == [piece]:
                self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self._not_text = self._hidden | set(self._byte)
        self._fits: dict[tuple[int, int], bool] = {}
        self._marks_apart = not any(a.isalpha() and b in MARKS for p in self._id for a, b in zip(p, p[1:]))
        self.unit = Recent(self._make_unit, 400_000)

    def _merge(self, text: str) -> list[str]:
        """Merge characters, best score first and leftmost among equals; for the short texts of pair tests."""
        parts, score = list(text), self._score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, a: int, b: int) -> bool:
        fits = self._fits.get((a, b))
        if fits is None:
            if len(self._fits) >= 1_000_000:
                self._fits.clear()
            fits = self._fits[a, b] = self._merge(self._text[a] + self._text[b]) == [self._text[a], self._text[b]]
        return fits

    def _encode_unit(self, unit: str) -> list[int]:
        last: list[int | None] = [None] * (len(unit) + 1)  # the last piece of each prefix; None: a character without piece
        fits = self._fits.get
        for end, (size, piece) in self._automaton.iter(unit):
            end += 1
            if last[end] is None:
                before = last[end - size]
                fit = before is None or fits((before, piece))
                if fit or (fit is None and self._may_follow(before, piece)):
                    last[end] = piece
        out, at = [], len(unit)
        while at:
            piece = last[at]
            if piece is None:
                out += [self._byte_id[b] for b in reversed(unit[at - 1].encode())]
                at -= 1
            else:
                out.append(piece)
                at -= len(self._text[piece])
        return out[::-1]

    def _make_unit(self, unit: str) -> tuple[str, str]:
        """The ids of a word in decimal, joined by commas, and the text they decode to."""
        word = unit.rstrip(MARKS)
        if self._marks_apart and word != unit and word[-1:].isalpha():  # no piece holds a letter and the mark after it
            (ids, text), (more, marks) = self.unit[word], self.unit[unit[len(word) :]]
            return f"{ids},{more}", text + marks
        ids = self._encode_unit(unit)
        return ",".join(map(str, ids)), self._decode_ids(ids)

    def _units(self, text: str) -> list[str]:
        line = self._normalize(text)
        if SPACE * 2 in line or not line.startswith(SPACE):
            return _UNITS.findall(line)
        return [SPACE + w for w in line[1:].split(SPACE)]

    def encode_and_decode(self, text: str) -> tuple[str, str]:
        """The ids of a text, in decimal and joined by commas, and the text they decode to."""
        units = [self.unit[u] for u in self._units(text)] if text else []
        # the space put before the first word goes
        return ",".join([ids for ids, _ in units]), "".join([decoded for _, decoded in units]).removeprefix(" ")

    def _decode_ids(self, ids: list[int]) -> str:
        if self._not_text.isdisjoint(ids):
            return "".join([self._text[i] for i in ids]).replace(SPACE, " ")
        held = bytearray()
        for i in ids:
            if i in self._byte:
                held.append(self._byte[i])
            elif i not in self._hidden:
                held += self._text[i].encode()
        return held.decode(errors="replace").replace(SPACE, " ")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per Python worker."""
    return PieceCodec(path)


def encode_and_decode(docs: DataFrame, load: Callable[[], PieceCodec], digest: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of each row of ``docs`` (doc_id, text).

    ``ids`` are decimal numbers joined by commas.  With ``digest`` the last two
    columns are ids_sha256 and decoded_sha256.  Null texts count as empty and
    have no ids.
    """
    names = ["ids_sha256", "decoded_sha256"] if digest else ["ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = load()
        for batch in batches:
            n, pairs = [], []
            for text in batch["text"]:
                pair = held.encode_and_decode(text.as_py() or "")
                n.append(pair[0].count(",") + 1 if pair[0] else 0)
                pairs.append([hashlib.sha256(p.encode()).hexdigest() for p in pair] if digest else pair)
            columns = [pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)]
            yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), *columns], ["doc_id", "n_tokens", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, {names[0]} string, {names[1]} string")
