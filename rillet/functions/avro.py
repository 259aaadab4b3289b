"""Bare Avro binary for flat records of int, long and string fields.

No container header is written or expected: a value is the concatenation of
its fields, ints and longs as zigzag varints and strings as a zigzag varint
byte length followed by UTF-8 bytes.  Both directions are SQL expressions,
so no Avro library or Python UDF is involved.

The builders take the name of an existing column and return a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _zigzag_sql(n: str) -> str:
    return f"(shiftleft(CAST({n} AS BIGINT), 1) ^ shiftright(CAST({n} AS BIGINT), 63))"


def _varint_sql(z: str) -> str:
    """Varint bytes of the unsigned 64-bit value of SQL expression ``z``."""
    group = f"(shiftrightunsigned({z}, i * 7) & 127)"
    more = f"(i < 9 AND shiftrightunsigned({z}, (i + 1) * 7) != 0)"
    return (
        "unhex(array_join(transform("
        f"filter(sequence(0, 9), i -> i = 0 OR shiftrightunsigned({z}, i * 7) != 0), "
        f"i -> lpad(hex({group} + IF({more}, 128, 0)), 2, '0')), ''))"
    )


def encode_long(name: str) -> Column:
    """Avro int or long field of column ``name``."""
    return F.expr(_varint_sql(_zigzag_sql(f"`{name}`")))


def encode_string(name: str) -> Column:
    """Avro string field of column ``name``: zigzag byte length, UTF-8 bytes."""
    length = _varint_sql(_zigzag_sql(f"octet_length(`{name}`)"))
    return F.expr(f"concat({length}, encode(`{name}`, 'UTF-8'))")


def bytes_at(name: str, start_sql: str, n: int = 10) -> Column:
    """``n`` bytes of binary column ``name`` from 0-based ``start_sql``, as ints."""
    h = f"hex(substring(`{name}`, CAST(({start_sql}) + 1 AS INT), {n}))"
    return F.expr(
        f"transform(sequence(0, CAST(length({h}) / 2 AS INT) - 1), "
        f"i -> CAST(conv(substring({h}, i * 2 + 1, 2), 16, 10) AS INT))"
    )


def varint_length(bytes_name: str, start_sql: str) -> Column:
    """Bytes taken by the varint starting at 0-based ``start_sql``; 0 if cut off."""
    return F.expr(
        f"CAST(array_position(transform(slice(`{bytes_name}`, ({start_sql}) + 1, 10), b -> b < 128), true) AS INT)"
    )


def varint_signed(bytes_name: str, start_sql: str, length_sql: str) -> Column:
    """Zigzag-decoded value of the varint of ``length_sql`` bytes at ``start_sql``."""
    z = (
        f"aggregate(sequence(0, ({length_sql}) - 1), CAST(0 AS BIGINT), "
        f"(acc, i) -> acc | shiftleft(CAST(get(`{bytes_name}`, ({start_sql}) + i) & 127 AS BIGINT), i * 7))"
    )
    return F.expr(f"(shiftrightunsigned({z}, 1) ^ -({z} & 1))")
