"""Queries that run the corpus operators with production settings on full tables in `data_dir`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lotledger.llm import bit_sliced_search, bpe
from lotledger.llm.embedding_dedup import find_near_duplicate_vectors
from lotledger.llm.language_id import fit_dictionaries, identify_language
from lotledger.llm.line_dedup import dedupe_lines
from lotledger.llm.packing import split_into_pieces, pack_pieces
from lotledger.llm.passage_dedup import dedupe_passages
from lotledger.llm.simhash import find_near_duplicate_groups
from lotledger.llm.toxicity import fit_lexicon, score_toxicity
from lotledger.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from lotledger.sources.tables import read_table

# Crawl allow/block rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
PASSAGE_WORDS = 50
TOXICITY_THRESHOLD = 0.7


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _load_vocabulary(tokenizer_dir: str | None) -> bpe.Vocabulary:
    return bpe.load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with its `ids` and their checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokens = bpe.encode_token_stream("text", _load_vocabulary(tokenizer_dir)).alias(
        "tokens"
    )
    pieces = split_into_pieces(
        docs.select("doc_id", tokens), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier lines removed."""
    deduplicated = dedupe_lines(_read_texts(spark, data_dir))
    return deduplicated.withColumn("n_removed_lines", size("removed_lines"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict under `URL_RULES`, with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds."""
    is_held_out = _assign_fold(5).eqNullSafe(0)
    dictionaries = fit_dictionaries(
        read_table(spark, data_dir, "documents").filter(_assign_fold(5) != 0)
    )
    predictions = identify_language(_read_texts(spark, data_dir), dictionaries)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its group, linked at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), radius=3, shingle_words=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), _load_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = training_pieces(_read_texts(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group and its keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by quantised inner product, excluding itself."""
    quantised = bit_sliced_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    index = bit_sliced_search.build_index(quantised)
    neighbours = bit_sliced_search.search(index, quantised.filter("id % 50 = 0"), k=5)
    return neighbours.withColumnRenamed("id", "vec_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines and runs of 50 or more words removed."""
    removed_chars = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    deduplicated = dedupe_passages(
        _read_texts(spark, data_dir), min_words=1, window_words=PASSAGE_WORDS
    )
    return deduplicated.withColumn("n_removed_chars", removed_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels from two of three folds."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return score_toxicity(
        docs, fit_lexicon(docs, labels.filter(_assign_fold(3) != 1))
    ).select(
        "doc_id",
        _assign_fold(3).eqNullSafe(1).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
    )
