"""Decoding and encoding of message payloads carried by topic frames."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.specs import IDENTIFIER
from rillet.functions.time import millis_to_second, millis_to_timestamp

# Columns of a message produced by the generators.
MESSAGE_FIELDS = [
    ("message", "string"),
    ("created_at", "bigint"),
    ("event_id", "string"),
    ("origin_id", "string"),
]

# Column types a decode can produce and the JSON member type each reads.
_PARSE_TYPE = {"string": "variant", "bigint": "bigint", "int": "int", "timestamp": "bigint"}


def payload_text(frames: DataFrame) -> Column:
    return J.utf8_text(F.col("value"))


# Decoding runs in stages, each a projection whose outputs the next one reads
# several times: payload text, JSON validity, one parse, member types, typed
# values.  Catalyst keeps the stages apart (their outputs are not cheap to
# recompute), so every payload is decoded and parsed once per row.


def parse_stage(frames: DataFrame, keep: tuple[str, ...], ddl: str | None) -> DataFrame:
    """``keep`` plus ``_text`` (UTF-8 payload), ``_json`` (one JSON value),
    ``_obj`` (a JSON object) and ``_p`` (the object parsed under ``ddl``)."""
    keep = list(keep)
    t = frames.select(*keep, payload_text(frames).alias("_text"))
    v = t.select(*keep, "_text", J.is_json(F.col("_text")).alias("_json"))
    o = v.select(
        *keep, "_text", "_json",
        (F.col("_json") & F.coalesce(F.col("_text").rlike(r"^[ \t\n\r]*\{"), F.lit(False))).alias("_obj"),
    )
    if ddl is None:
        return o
    return o.select(*keep, "_text", "_json", "_obj", F.when(F.col("_obj"), F.from_json("_text", ddl)).alias("_p"))


def _unread_text(name: str) -> Column:
    """JSON text of a member that the variant reader gives up on, as an object in it repeats a name; else null."""
    missing = F.col("_obj") & F.col("_p").getField(name).isNull()
    return F.when(missing, F.from_json("_text", f"`{name}` string").getField(name))


def _ddl(columns: list[tuple[str, str]]) -> str:
    unsupported = [t for _, t in columns if t not in _PARSE_TYPE]
    if unsupported:
        raise ValueError(f"cannot decode JSON into {unsupported}")
    return ", ".join(f"`{n}` {_PARSE_TYPE[t]}" for n, t in columns)


def typed_stage(parsed: DataFrame, keep: tuple[str, ...], columns: list[tuple[str, str]]) -> DataFrame:
    """Typed columns from the parsed struct ``_p`` of :func:`parse_stage`.

    String columns take a JSON string as is and any other value as its JSON
    text, rendered with ', ' and ': ' separators and ASCII escapes; bigint
    and int columns take JSON integers only; timestamp columns take JSON
    integers as epoch milliseconds (UTC).  Absent and null members, and
    payloads that are not one JSON object, give nulls.
    """
    keep = list(keep)
    members = [F.col("_p").getField(n).alias(f"_m{i}") for i, (n, _) in enumerate(columns)]
    kinds = [
        J.variant_type(F.col(f"_m{i}")).alias(f"_k{i}") for i, (_, t) in enumerate(columns) if t == "string"
    ]
    unread = [_unread_text(n).alias(f"_u{i}") for i, (n, t) in enumerate(columns) if t == "string"]
    m = parsed.select(*keep, *members, *unread).select("*", *kinds)
    out = []
    for i, (name, typ) in enumerate(columns):
        c = F.col(f"_m{i}")
        if typ == "string":
            k = F.col(f"_k{i}")
            c = F.when(k == "STRING", F.variant_get(c, "$", "string")).when(
                F.coalesce(k, F.lit("")) != "VOID", J.default_style(F.coalesce(F.to_json(c), F.col(f"_u{i}")))
            )
        elif typ == "timestamp":
            c = millis_to_timestamp(c)
        out.append(c.alias(name))
    return m.select(*keep, *out)


def decode_json(
    frames: DataFrame,
    columns: list[tuple[str, str]] = MESSAGE_FIELDS,
    keep: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """One row per record: ``keep`` columns plus the decoded payload columns.

    Undecodable records stay, as rows of nulls.
    """
    if not columns:
        return frames.select(*keep)
    return typed_stage(parse_stage(frames, keep, _ddl(columns)), keep, columns)


def typed_source(frames: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Declared payload columns plus ``kafka_header`` and ``kafka_timestamp``.

    Undeclared payload members are dropped.
    """
    src = frames.select("value", F.col("headers").alias("kafka_header"), F.col("timestamp").alias("kafka_timestamp"))
    dec = decode_json(src, columns, keep=("kafka_header", "kafka_timestamp"))
    return dec.select(*[n for n, _ in columns], "kafka_header", "kafka_timestamp")


def define_source(spark: SparkSession, name: str, frames: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Make a typed source known to the session's SQL under ``name``; defining it again replaces it.

    ``frames`` may be stored records or a stream.  The name must be a plain
    identifier.  Returns the source, read by its name.
    """
    if not IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a source name: {name!r}")
    typed_source(frames, columns).createOrReplaceTempView(name)
    return spark.table(name)


def message_stage(frames: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``_text``, ``_json``, ``_obj``, ``_m`` (the member ``message``
    as a variant) and ``_mt`` (its JSON type)."""
    keep = list(keep)
    p = parse_stage(frames, tuple(keep), "message variant")
    # only its type matters where the message is no string, so any object can stand for an unread one
    unread = F.when(_unread_text("message").isNotNull(), F.parse_json(F.lit("{}")))
    m = p.select(*keep, "_text", "_json", "_obj", F.coalesce(F.col("_p").getField("message"), unread).alias("_m"))
    return m.select(*keep, "_text", "_json", "_obj", "_m", J.variant_type(F.col("_m")).alias("_mt"))


def extract_message(frames: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The string member ``message`` of a JSON object payload, else the payload."""
    st = message_stage(frames, keep)
    msg = F.coalesce(F.when(F.col("_mt") == "STRING", F.variant_get("_m", "$", "string")), F.col("_text"))
    return st.select(*keep, msg.alias("message"))


_ADMISSION = [("origin_id", "STRING"), ("event_id", "STRING"), ("created_at", "BIGINT"), ("message", "STRING")]


def split_admitted(frames: DataFrame, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split message records into (admitted, rejected) for the model consumer.

    Admitted records carry JSON-string ``origin_id``, ``event_id`` and
    ``message`` and a JSON-integer ``created_at``; they come out typed.  The
    rest come out raw (partition, offset, timestamp, value) for quarantine.
    The two outputs partition the input.  ``also`` names further columns of
    the record for the admitted output: ``timestamp`` or ``value``.
    """
    keep = ("partition", "offset", "timestamp", "value")
    ddl = ", ".join(f"{n} variant" for n, _ in _ADMISSION)
    p = parse_stage(frames, keep, ddl)
    kinds = p.select(
        *keep,
        *[F.col("_p").getField(n).alias(n) for n, _ in _ADMISSION],
        *[J.variant_type(F.col("_p").getField(n)).alias(f"_k_{n}") for n, _ in _ADMISSION],
    )
    ok = F.lit(True)
    for n, kind in _ADMISSION:
        ok = ok & F.coalesce(F.col(f"_k_{n}") == kind, F.lit(False))
    marked = kinds.withColumn("_admitted", ok)
    admitted = keep_where(
        marked,
        F.col("_admitted"),
        [F.col(c) for c in ("partition", "offset", *also)]
        + [F.variant_get(n, "$", "bigint" if kind == "BIGINT" else "string").alias(n) for n, kind in _ADMISSION],
    )
    rejected = keep_where(marked, ~F.col("_admitted"), [F.col(c) for c in ("partition", "offset", "timestamp", "value")])
    return admitted, rejected


def keep_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, emitted zero or one
    per row by a generator.

    A Filter on a decoded value would be pushed below the decode stages with
    the decode inlined, parsing each payload twice; a generator keeps the
    test where the value is computed.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def require_fields(frames: DataFrame) -> DataFrame:
    return split_admitted(frames)[0]


def message_rejects(frames: DataFrame) -> DataFrame:
    return split_admitted(frames)[1]


def encode_json(rows: DataFrame, key: str = "event_id") -> DataFrame:
    """``key`` and the whole row as a JSON object text that keeps nulls.

    Timestamps are written in ISO-8601 with microseconds and a zone offset.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in rows.columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"},
    )
    return rows.select(F.col(key), value.alias("value"))


def wrap_messages(
    rows: DataFrame,
    text: str,
    key: str,
    origin_id: str | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Wrap column ``text`` as messages from one producer run.

    ``event_id`` hashes the run's ``origin_id`` with the row's unique ``key``,
    so it is 32 hex characters, distinct per row and the same when a task is
    retried.  ``created_at`` is the wrapping time in epoch milliseconds.
    """
    origin = origin_id or uuid.uuid4().hex
    clock = now if now is not None else F.current_timestamp()
    return rows.select(
        F.col(key),
        F.col(text).alias("message"),
        F.md5(F.concat_ws(":", F.lit(origin), F.col(key).cast("string"))).alias("event_id"),
        F.lit(origin).alias("origin_id"),
        F.unix_millis(clock).alias("created_at"),
    )


def epoch_to_timestamp(frames: DataFrame) -> DataFrame:
    """created_at (JSON integer epoch ms) with its instant and its whole second."""
    dec = decode_json(frames, [("created_at", "bigint")])
    return dec.select(
        "partition",
        "offset",
        "created_at",
        millis_to_timestamp(F.col("created_at")).alias("event_time"),
        millis_to_second(F.col("created_at")).alias("event_second"),
    )


AVRO_FIELD_TYPES = ("int", "bigint", "string")


def decode_avro(
    frames: DataFrame,
    columns: list[tuple[str, str]],
    keep: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Bare Avro values of a flat record to typed columns.

    Fields are read in order: int and long fields as zigzag varints (ints
    within 32 bits), strings as a zigzag varint byte length n >= 0 followed
    by n bytes of valid UTF-8.  A value decodes only when its fields use it
    up exactly; null, truncated, over-long or otherwise undecodable values
    give nulls in every column.  Each field is one projection over the
    previous one, reading at most ten bytes for its varint.
    """
    from rillet.functions import avro as A

    bad = [t for _, t in columns if t not in AVRO_FIELD_TYPES]
    if bad:
        raise ValueError(f"cannot decode Avro fields of type {bad}")
    keep = list(keep)
    df = frames.select(*keep, "value", F.lit(0).cast("bigint").alias("_at"), F.lit(True).alias("_ok"))
    done: list[str] = []
    for i, (_, typ) in enumerate(columns):
        step = df.select("*", A.bytes_at("value", "_at").alias("_b"))
        step = step.select("*", A.varint_length("_b", "0").alias("_l"))
        step = step.select("*", F.when(F.col("_l") > 0, A.varint_signed("_b", "0", "_l")).alias(f"_v{i}"))
        ok = F.col("_ok") & F.coalesce(F.col("_l") > 0, F.lit(False))
        after = F.col("_at") + F.col("_l")
        v = F.col(f"_v{i}")
        if typ == "int":
            ok = ok & F.coalesce(v.between(A.INT_MIN, A.INT_MAX), F.lit(False))
        if typ == "string":
            fits = F.coalesce((v >= 0) & (v <= F.octet_length("value") - after), F.lit(False))
            text = F.when(ok & fits, F.substring(F.col("value"), (after + 1).cast("int"), v.cast("int")).cast("string"))
            ok = ok & fits & F.coalesce(F.is_valid_utf8(text), F.lit(False))
            step = step.select("*", text.alias(f"_s{i}"))
            after = after + F.when(fits, v).otherwise(F.lit(0))
            done.append(f"_s{i}")
        else:
            done.append(f"_v{i}")
        df = step.select(*keep, "value", *done, after.alias("_at"), ok.alias("_ok"))
    valid = F.col("_ok") & F.coalesce(F.octet_length("value") == F.col("_at"), F.lit(False))
    return df.select(
        *keep,
        *[F.when(valid, F.col(c).cast(t)).alias(n) for c, (n, t) in zip(done, columns)],
    )


def decode_avro_lines(frames: DataFrame) -> DataFrame:
    """Bare Avro {line int, text string} values to line and text."""
    return decode_avro(frames, [("line", "int"), ("text", "string")])
