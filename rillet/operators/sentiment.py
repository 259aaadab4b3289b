"""Keyword sentiment of message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import sentiment as S
from rillet.functions.text import lower_tokens
from rillet.functions.time import clock_text
from rillet.operators.payloads import extract_message, message_stage


def whitespace_tokens(frames: DataFrame) -> DataFrame:
    """Lower-cased white-space tokens of each record's message text."""
    msg = extract_message(frames)
    return msg.select("partition", "offset", lower_tokens(F.col("message")).alias("tokens"))


def keyword_sentiment(frames: DataFrame) -> DataFrame:
    """Negative / Positive / Neutral of each record's message text."""
    toks = whitespace_tokens(frames)
    return toks.select("partition", "offset", S.keyword_label(F.col("tokens")).alias("sentiment"))


def sentiment_results(
    frames: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), now: Column | None = None
) -> DataFrame:
    """One sentiment result per record: message, sentiment, timestamp and
    processed_at.

    Objects whose message is null or not a string, JSON that is not an
    object, and null payloads give ``Error``.  The processing clock is
    ``now`` (default ``current_timestamp()``), which Spark fixes once per
    query, so the records of one micro-batch share one processing time.
    """
    st = message_stage(frames, keep)
    mt = F.col("_mt")
    member = F.when(mt == "STRING", F.variant_get("_m", "$", "string"))
    error = (
        F.col("_text").isNull()
        | (F.col("_obj") & F.col("_m").isNotNull() & (mt != "STRING"))
        | (F.col("_json") & ~F.col("_obj"))
    )
    labelled = st.select(*keep, F.coalesce(member, F.col("_text")).alias("message"), error.alias("_error"))
    # Tokens get their own column so the label's branches share one split.
    tokens = labelled.select(
        *keep, "message", "_error", F.when(~F.col("_error"), lower_tokens(F.col("message"))).alias("_tokens")
    )
    label = F.when(F.col("_error"), F.lit(S.ERROR)).otherwise(S.keyword_label(F.col("_tokens")))
    clock = now if now is not None else F.current_timestamp()
    return tokens.select(
        *keep,
        "message",
        label.alias("sentiment"),
        F.unix_millis(clock).alias("timestamp"),
        clock_text(clock).alias("processed_at"),
    )


def sentiment_counts(results: DataFrame) -> DataFrame:
    """Number of results per label that occurs."""
    return results.groupBy("sentiment").agg(F.count(F.lit(1)).alias("messages"))


def sentence_tokens(frames: DataFrame) -> DataFrame:
    """Sentences of each message text, each a list of word tokens.

    Uses the JVM's locale-aware sentence and word boundaries; punctuation
    is not kept.  Text that yields no sentence comes back whole, as one
    sentence holding the line.
    """
    msg = extract_message(frames)
    sent = F.sentences(F.col("message"))
    whole = F.array(F.array(F.col("message")))
    return msg.select(
        "partition",
        "offset",
        F.when(F.col("message").isNull(), F.lit(None))
        .when(F.size(sent) > 0, sent)
        .otherwise(whole)
        .alias("sentences"),
    )
