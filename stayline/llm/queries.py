"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Queries that need a tokenizer load it from the directory named by the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    sort_array,
)

from stayline.llm.corpus import select_id_and_text
from stayline.llm.fuzzy_lines import dedup_lines
from stayline.llm.jaccard import find_jaccard_groups
from stayline.llm.license_templates import BASE_TEMPLATES
from stayline.llm.licenses import scan_licenses
from stayline.llm.maxscore import quantize, top_k
from stayline.llm.mixing import mix_sources
from stayline.llm.packing import pack_sequences, unpack_pieces
from stayline.llm.subwords import SubwordClassifier
from stayline.llm.token_files import read_token_files, write_token_files
from stayline.llm.toxicity import TOXIC_FROM, toxicity_score, train_toxicity
from stayline.operators.balance import repartition_if_needed
from stayline.sources.tables import read_table
from stayline.sources.workspace import new_workspace_path


def get_default_tokenizer_path() -> str:
    """Return the path of the tokenizer file used by the queries."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return pack_and_list_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def pack_and_list_pieces(docs_df: DataFrame) -> DataFrame:
    """Pack documents with end token ID 2 and return each piece with its token IDs and checksum."""
    pieces_df = unpack_pieces(
        pack_sequences(docs_df, get_default_tokenizer_path(), end_id=2)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    model = toxicity_model(spark, data_dir)
    docs_df = repartition_if_needed(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    scored_df = docs_df.withColumns(
        {"held_out": _is_held_out(), "score": toxicity_score(model)}
    )
    return scored_df.drop("text").withColumn(
        "predicted", (col("score") >= TOXIC_FROM).cast("int")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier, holding out a quarter of the labels for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by quantized inner product."""
    vectors_df = quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_k(vectors_df.where("id % 50 = 0"), vectors_df, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents")).drop("document")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size.

    The total size stays about the same.
    """
    mixed_df = mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return mixed_df.select("document.*", "copy_no", "copies", "rate", "shuffle_key")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files with end token ID 1 and summarize what is read back."""
    docs_df = read_table(spark, data_dir, "documents")
    output_dir = new_workspace_path(spark, "tokens")
    write_token_files(docs_df, output_dir, get_default_tokenizer_path(), end_id=1)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with match count and positions for the base templates."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template_no"] < len(BASE_TEMPLATES)
    )
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        array_size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
