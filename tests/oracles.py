"""Plain-Python versions of the payload, text and file rules, row by row.

They read the Parquet tables with pyarrow and serve as brute-force oracles
for the Spark operators.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

WS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
POS = {"happy", "joyful", "love", "good", "great", "excellent"}
NEG = {"sad", "angry", "hate", "bad", "terrible", "awful"}
_MISSING = object()


def rows(path: str, topic: str | None = None) -> list[dict]:
    data = pq.read_table(path).to_pylist()
    return [r for r in data if topic is None or r["topic"] == topic]


def text_of(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def parse(text: str | None):
    if text is None:
        return _MISSING
    try:
        return json.loads(text)
    except ValueError:
        return _MISSING


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def as_long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def decode(value: bytes | None, spec: list[tuple[str, str]]) -> dict:
    obj = parse(text_of(value))
    if not isinstance(obj, dict):
        return {n: None for n, _ in spec}
    out = {}
    for n, t in spec:
        v = obj.get(n)
        out[n] = as_text(v) if t == "string" else as_long(v)
    return out


def extract(value: bytes | None) -> str | None:
    text = text_of(value)
    obj = parse(text)
    if isinstance(obj, dict) and isinstance(obj.get("message"), str):
        return obj["message"]
    return text


def tokens(text: str | None):
    if text is None:
        return None
    return [t for t in re.split("[" + re.escape(WS) + "]+", text.lower()) if t]


def label(toks) -> str | None:
    if toks is None:
        return None
    s = set(toks)
    if s & NEG:
        return "Negative"
    if s & POS:
        return "Positive"
    return "Neutral"


def sentiment(value: bytes | None) -> tuple[str | None, str]:
    text = text_of(value)
    if text is None:
        return None, "Error"
    obj = parse(text)
    if obj is _MISSING:
        return text, label(tokens(text))
    if not isinstance(obj, dict):
        return text, "Error"
    if "message" not in obj:
        return text, label(tokens(text))
    m = obj["message"]
    if not isinstance(m, str):
        return text, "Error"
    return m, label(tokens(m))


def admitted(value: bytes | None) -> bool:
    obj = parse(text_of(value))
    if not isinstance(obj, dict):
        return False
    return (
        all(isinstance(obj.get(k), str) for k in ("origin_id", "event_id", "message"))
        and as_long(obj.get("created_at")) is not None
    )


def split_lines(content: str) -> list[str]:
    if content == "":
        return []
    parts = re.split(r"\r\n|\r|\n", content)
    if re.search(r"(\r\n|\r|\n)\Z", content):
        parts = parts[:-1]
    return parts


def strip(s: str) -> str:
    return s.strip(WS)


def csv_rows(content: str):
    import csv
    import io

    text = re.sub(r"\r\n|\r", "\n", content)
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not recs:
        return []
    header, out = recs[0], []
    for i, r in enumerate(recs[1:], start=1):
        fields = {}
        for j, name in enumerate(header):
            fields[name] = r[j] if j < len(r) else None
        extra = r[len(header):] or None
        out.append((i, fields, extra))
    return out


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_line(line: int, text: str) -> bytes:
    data = text.encode("utf-8")
    return zigzag_varint(line) + zigzag_varint(len(data)) + data


def read_varint(buf: bytes, pos: int):
    z, shift = 0, 0
    for k in range(10):
        if pos + k >= len(buf):
            return None, pos
        b = buf[pos + k]
        z |= (b & 0x7F) << shift
        shift += 7
        if b < 128:
            return (z >> 1) ^ -(z & 1), pos + k + 1
    return None, pos


def decode_avro(value: bytes | None):
    if value is None:
        return None, None
    buf = bytes(value)
    line, p = read_varint(buf, 0)
    if line is None or not (-(2**31) <= line < 2**31):
        return None, None
    n, p = read_varint(buf, p)
    if n is None or n < 0 or p + n != len(buf):
        return None, None
    try:
        return line, buf[p:].decode("utf-8")
    except UnicodeDecodeError:
        return None, None
