"""Exact similarity join for strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, lit, md5, sequence, unhex


def find_one_edit_pairs(texts_df: DataFrame) -> DataFrame:
    """Return pairs (text_a < text_b) of distinct strings one insertion or substitution apart.

    Each string is split into a (prefix, suffix) blocking key around every character and at every
    gap. Two strings share a key if and only if they are one edit apart, so every pair in a block
    is a match, and block size is bounded by the alphabet size. Candidate generation shuffles only
    hashes, which keeps long strings cheap, and a Levenshtein check filters out hash collisions.
    """
    hashed_df = texts_df.toDF("text").select(unhex(md5("text")).alias("id"), "text")
    blocking_keys_df = (
        hashed_df.withColumn("kept", explode(sequence(lit(0), length("text"))))
        .withColumn("skipped", explode(lit([0, 1])))
        .filter("kept + skipped <= length(text)")
        .selectExpr(
            "xxhash64(kept, left(text, kept), substr(text, kept + skipped + 1))", "id"
        )
    )
    # Force a sort-merge join: Spark cannot estimate the exploded row count and might broadcast.
    candidates_df = blocking_keys_df.toDF("cut", "id_a").join(
        blocking_keys_df.toDF("cut", "id_b").hint("merge"), "cut"
    )
    return (
        candidates_df.filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
        .join(hashed_df.toDF("id_a", "one"), "id_a")
        .join(hashed_df.toDF("id_b", "other"), "id_b")
        .filter("levenshtein(one, other, 1) = 1")
        .selectExpr("least(one, other) AS text_a", "greatest(one, other) AS text_b")
    )
