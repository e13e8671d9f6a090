"""From raw documents to token ids: filter, deduplicate, mask secrets, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including any extra ones. Every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.llm import credentials, jobs, mixing, pieces, simhash, toxicity
from chargelens.llm.piece_vocabulary import load_vocabulary
from chargelens.sources.scratch import materialize
from chargelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and the labels in ``sf_dir``, then drop documents scored as toxic.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null and empty
    texts have no toxicity features.
    """
    model = toxicity.fit(docs, jobs.load_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each group of near-duplicates.

    Null and empty texts form one group. Rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, tagging widely copied ones as examples. All rows are kept; null text stays null."""
    length = F.coalesce(F.length("text"), "n_chars")
    return credentials.redact(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the recipe's weights, emitting a row for each epoch they are sampled in.

    Null and empty texts are never sampled. A null language or source is treated as a regular value.
    """
    wrapped_df = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("given")
    )
    return mixing.sample_mixture(wrapped_df, jobs.RECIPE).select("given.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its best segmentations; null and empty texts get no token ids."""
    return pieces.encode(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
