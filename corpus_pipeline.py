"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) applied to the full output of the previous stage.
All but the last preserve the input columns. Nulls, empty or very long texts, duplicate rows and
extra columns are handled as in the underlying operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lotledger.llm.frames import store
from lotledger.llm.language_id import fit_dictionaries, identify_language
from lotledger.llm.line_dedup import dedupe_lines
from lotledger.llm.packing import pack_pieces
from lotledger.llm.passage_dedup import dedupe_passages
from lotledger.llm.queries import PASSAGE_WORDS, SEQUENCE_TOKENS, training_pieces
from lotledger.llm.simhash import drop_near_duplicates
from lotledger.sources.tables import read_table


def _protect_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that an operator's output columns cannot overwrite them."""
    input_columns = ("doc_id", "text", "n_chars")
    aliases = (
        name if name in input_columns else f"other{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*aliases)


def _drop_emptied_documents(deduped_df: DataFrame, removals_col: str) -> DataFrame:
    """Drop documents left blank by deduplication and recompute `n_chars` for modified ones."""
    is_unchanged = size(removals_col) == 0
    remaining_df = deduped_df.filter(is_unchanged | col("text").rlike(r"(?U)\S"))
    if "n_chars" in deduped_df.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        remaining_df = remaining_df.withColumn("n_chars", n_chars)
    return remaining_df.drop(removals_col)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not clearly in a labelled language.

    If no document is labelled, there are no known languages and every document is dropped.
    """
    predictions_df = identify_language(
        _protect_passthrough_columns(docs), fit_dictionaries(docs)
    )
    return (
        predictions_df.filter("NOT rejected")
        .drop("lang_pred", "score", "rejected")
        .toDF(*docs.columns)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank as a result."""
    return _drop_emptied_documents(
        dedupe_lines(_protect_passthrough_columns(docs)), "removed_lines"
    ).toDF(*docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs, radius=3, shingle_words=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier lines and long passages, and drop documents left blank."""
    deduped_df = dedupe_passages(
        _protect_passthrough_columns(docs), min_words=1, window_words=PASSAGE_WORDS
    )
    return _drop_emptied_documents(deduped_df, "removed_spans").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token `ids`, sequence and offset. Null text is treated as empty."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
