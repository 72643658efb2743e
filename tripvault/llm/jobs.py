"""The text operators applied to a folder of input tables."""

from __future__ import annotations

import os
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvault.llm import fingerprints, language_id, line_dedup, near_dedup, packing, quality_classifier, quality_rules, ranked_search, secret_scan, sharding, subword_lattice, token_alignment
from tripvault.session import shared_folder
from tripvault.sources.tables import read_table

SHARDS = 16


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates (four-word shingles, similarity 0.8) of each document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    return language_id.held_out_languages(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of each document and its place there, with near-equal bytes per shard."""
    docs = read_table(spark, data_dir, "documents")
    dealt = sharding.sharded_documents(docs, SHARDS, f"{shared_folder(spark)}/shard-maps/{uuid4().hex}")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2048 tokens, with
    a checksum of the ids in place of them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), path)
    return packing.pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, of an edited text, and their likeness."""
    return fingerprints.edit_resistance(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict on the quality of each document."""
    return quality_rules.rated(read_table(spark, data_dir, "documents"), carry=["doc_id"]).select("doc.doc_id", "quality.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document, by kind and place."""
    ledger = f"{shared_folder(spark)}/secret-ledgers/{uuid4().hex}"
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), ledger)
    count = lambda kind: F.size(F.filter("findings", lambda x: x["rule"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occur before, exactly or nearly."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document."""
    pieces = subword_lattice.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return subword_lattice.encode(read_table(spark, data_dir, "documents"), pieces)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return ranked_search.ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document, and how
    well their tokens match."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = partial(token_alignment.ByteLevelTokenizer, os.path.join(folder, "byte_bpe_50k.json"))
    pieces = partial(token_alignment.PieceTokenizer, os.path.join(folder, "piece_bpe_32k.model"))
    return token_alignment.alignment_report(read_table(spark, data_dir, "documents"), byte_level, pieces)


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of each document's quality, learned from labelled documents."""
    return quality_classifier.held_out_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
