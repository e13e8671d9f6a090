"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.llm import (
    credentials,
    embeddings,
    html_text,
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from chargelens.llm.expressions import text_or_empty, total, words
from chargelens.llm.piece_vocabulary import load_vocabulary
from chargelens.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SHARDS = 16

# Curated sources are upweighted. Unlisted sources default to the web domain.
RECIPE = mixing.MixtureConfig(
    domains={
        **dict.fromkeys(["src1", "src2", "src3", "src4"], "news"),
        **dict.fromkeys(["src5", "src6", "src7"], "books"),
        **dict.fromkeys(["src8", "src9"], "encyclopedia"),
    },
    weights={
        ("web",): 0.45,
        ("news",): 0.2,
        ("books",): 0.2,
        ("encyclopedia",): 0.15,
        ("encyclopedia", "en"): 0.4,
        ("encyclopedia", "de"): 0.2,
        ("encyclopedia", "es"): 0.2,
        ("encyclopedia", "fr"): 0.2,
    },
    max_epochs=3,
    seed=42,
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, load_training_labels(spark, data_dir))
    return toxicity.score(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's cutoff."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(documents, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 byte-balanced shards and checksum its text.

    ``grown_shard`` is null because adding shards to a byte-balanced layout requires a full reshard.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(documents, SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier ones, and hash the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return (
        substrings.remove_repeated_passages(documents)
        .select("doc_id", words().alias("kept"), total(span_lengths).alias("n_removed"))
        .select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        )
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to ``RECIPE``, with one row per sampled document and epoch."""
    return mixing.sample_mixture(read_table(spark, data_dir, "documents"), RECIPE)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count and the minimum id in its group."""
    return embeddings.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(documents, load_vocabulary()).withColumn(
        "n_pieces", F.size("ids")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets detected in each document, with counts by kind and verdict."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column | str) -> Column:
        def format_span(finding: Column) -> Column:
            return F.concat_ws(":", finding["kind"], finding["start"], finding["end"])

        return F.concat_ws(",", F.transform(findings, format_span))

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    return credentials.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_by("kind", *credentials.BASE_KINDS),
        F.sha2(
            format_spans(filter_findings("kind", *credentials.BASE_KINDS)), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        *count_by("verdict", credentials.LIVE, credentials.EXAMPLE),
    )


JOBS = (
    toxicity_scores,
    simhash_groups,
    quality_verdicts,
    page_texts,
    shard_assignments,
    repeated_passages,
    training_mixture,
    embedding_groups,
    piece_segmentations,
    secret_findings,
)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the third held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
