"""Fuzzy matching of rare operator names that are likely misspellings of more frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.operators.sequences import with_running_total
from chargelens.sources.scratch import checkpoint


def operator_name_variants(cleaned: DataFrame) -> DataFrame:
    """Suggest the most frequent name within one edit of each name, if it has strictly more rows.

    Case and leading or trailing spaces are ignored. To avoid pairwise comparison, each name
    generates blocking keys, and only the most frequent name is tracked for each key.
    """
    counts = cleaned.groupBy("operator").agg(F.count("*").alias("row_count"))
    ranked = with_running_total(
        counts.withColumn("rarity", -F.col("row_count")),
        [],
        ["rarity", "operator"],
        F.lit(1),
    )
    names = checkpoint(
        ranked.select(F.col("total_before").alias("rank"), "operator", "row_count")
    )

    keys = _build_blocking_keys(names)
    blocks = (
        keys.groupBy("template")
        .agg(F.min("rank").alias("best"), F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    suggestions = (
        keys.join(blocks, "template").groupBy("rank").agg(F.min("best").alias("best"))
    )
    names_differ = _normalize_name("operator") != _normalize_name("suggested_operator")
    return (
        names.join(suggestions, "rank")
        .join(names.toDF("best", "suggested_operator", "suggested_row_count"), "best")
        .filter(F.col("suggested_row_count") > F.col("row_count"))
        .drop("rank", "best")
        .withColumn("edit_distance", names_differ.cast("int"))
    )


def _normalize_name(column: str) -> Column:
    return F.lower(F.trim(column))


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Hash every split of each name into a prefix, at most one skipped character, and a suffix.

    Two names share a prefix and suffix pair if and only if they are at most one edit apart. The
    128-bit digest is the XOR of per-character hashes: prefix characters are hashed with their
    offset from the start, and suffix characters with their offset from the end. Running aggregates
    therefore produce all of a name's keys in linear time. A sentinel character, excluded from every
    suffix, is appended so that the whole name is also a prefix.
    """
    text = F.concat(_normalize_name("operator"), F.lit("$"))
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    prefix_window = Window.partitionBy("rank").orderBy("place")
    suffix_window = Window.partitionBy("rank").orderBy(F.desc("place"))
    end_offset = F.col("place") - F.col("length")

    no_skip_hashes, skip_one_hashes = [], []
    for half in ("high", "low"):
        prefix_term = F.xxhash64(F.lit(half), "character", "place")
        suffix_term = F.when(
            end_offset < -1, F.xxhash64(F.lit(half), "character", end_offset)
        ).otherwise(0)
        prefix_hash = F.bit_xor(prefix_term).over(prefix_window).bitwiseXOR(prefix_term)
        digest = prefix_hash.bitwiseXOR(F.bit_xor(suffix_term).over(suffix_window))
        no_skip_hashes.append(digest.alias(half))
        skip_one_hashes.append(digest.bitwiseXOR(suffix_term).alias(half))
    blocking_keys = F.array_distinct(
        F.array(F.struct(*no_skip_hashes), F.struct(*skip_one_hashes))
    )
    return (
        names.select("rank", characters.alias("characters"))
        .withColumn("length", F.size("characters"))
        .select(
            "rank",
            "length",
            F.posexplode_outer("characters").alias("place", "character"),
        )
        .select("rank", blocking_keys.alias("templates"))
        .select("rank", F.explode("templates").alias("template"))
    )
