"""Corpus queries over a folder of tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    packing,
    permutation_index,
    piece_codec,
    quality_rules,
    repeats,
    sharding,
    simhash,
    token_files,
    tokens,
    vector_graph,
)
from rillet.sources.tables import new_run_dir, read_table

SEQUENCE_TOKENS = 2048


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere: word counts and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeated_passages(docs, span=35, digest=True)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash over three-word shingles, two bits apart at most."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read back where each document lies, with a checksum."""
    path = new_run_dir(spark, "token-files")
    encoder = partial(tokens.word_encoder, _tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, encoder, end_id=2)
    return token_files.read_token_files(spark, path, digest=True)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of documents and their places in training sequences of 2,048 tokens."""
    encoder = partial(tokens.byte_encoder, _tokenizer("byte_bpe_50k.json"))
    pieces = packing.cut_documents(docs, encoder, end_id=1, capacity=SEQUENCE_TOKENS, digest=True)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    load = partial(piece_codec.codec, _tokenizer("piece_bpe_32k.model"))
    return piece_codec.encode_and_decode(read_table(spark, tables_dir, "documents"), load, digest=True)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of nearly equal bytes."""
    dealt = sharding.deal_to_shards(read_table(spark, tables_dir, "documents"), 40)
    return dealt.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    rows = read_table(spark, tables_dir, "embeddings")
    return permutation_index.nearest(rows, rows.where("vec_id % 20 = 0"), k=20)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.93 or more, as link counts and components."""
    return vector_graph.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measurements of every document and the verdict of the newest policy."""
    judged = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    base, newest = min(quality_rules.POLICIES), max(quality_rules.POLICIES)
    return judged.select(
        "doc_id", *quality_rules.MEASUREMENTS[:5], (~quality_rules.passes(base)).alias("base_failed"),
        quality_rules.passes(newest).alias("kept"), "failures",
    )
