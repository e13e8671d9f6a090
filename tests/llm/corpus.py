"""Synthetic documents for the corpus tests."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = "ka lo mi ne ru ta ve zo bra dri fen gol hé jü".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block component_id count document domain end epoch fingerprint hash ids key key_rows node "
    "owner part path removed row runs score secrets shard size start stratum words a.b"
).split()


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def document(doc_id: int | None, text: str | Sequence[str] | None, **columns) -> dict:
    text = text if text is None or isinstance(text, str) else " ".join(text)
    return {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"} | columns


def build_edge_case_documents(first_id: int = 9000) -> list[dict]:
    """Build documents with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = Random(first_id)
    duplicate_doc = document(first_id + 5, generate_words(rng, 70))
    return [
        document(first_id, None),
        document(first_id + 1, ""),
        document(first_id + 2, " \t\n\x0b\x0c\r"),
        document(
            first_id + 3,
            "\n İstanbul ẞ\xa0joined 😀 é \x00 ▁ ",
            lang=None,
            source=None,
        ),
        document(first_id + 4, generate_words(rng, 60_000)),
        duplicate_doc,
        duplicate_doc,
        document(first_id + 5, generate_words(rng, 60)),
        document(None, duplicate_doc["text"]),
        document(None, None, lang=None, source=None),
    ]


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("given")))


def labels(spark: SparkSession, column: str, values: Sequence[tuple]) -> DataFrame:
    rows = [{"doc_id": doc_id, column: value} for doc_id, value in values]
    return create_df(spark, rows, pa.schema({"doc_id": pa.int64(), column: pa.int32()}))


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def find_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
