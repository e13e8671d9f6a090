"""Sample a training mixture with target weights over a domain, language and source hierarchy.

The token budget is allocated top-down. Siblings split their parent's budget by weight, and any
shortfall is redistributed proportionally among the others. A node's capacity is the sum over its
leaves, so a shortfall reaches an ancestor's siblings only once closer siblings are at capacity.

Each leaf then samples its documents in a seeded per-epoch order until its budget is met. Only the
cutoff of the final epoch needs to be computed, so document text is never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.llm.expressions import words
from chargelens.llm.skew import lookup_join
from chargelens.sources.scratch import materialize, materialize_with_metrics

LEVELS = ("domain", "lang", "source")

# Number of sort key bits resolved in each pass of the cutoff search. This limits each task to
# sorting roughly a thousand rows per leaf.
SLICE_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and token budget of a training mixture.

    ``weights`` maps a node's path, such as ``("web",)`` or ``("web", "en")``, to its weight among
    its siblings; zero excludes it. Unlisted nodes default to their share of the siblings' token
    counts, each raised to the power ``smoothing``: 1 keeps natural proportions and 0 is uniform.
    ``domains`` maps sources to domains. ``tokens`` is the budget and defaults to the corpus token
    count. ``max_epochs`` caps the number of passes over each leaf.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    max_epochs: float = 4.0
    smoothing: float = 0.7
    seed: int = 0

    def __post_init__(self):
        if min(self.tokens or 0, self.max_epochs, *self.weights.values()) < 0:
            raise ValueError("tokens, max_epochs and weights must not be negative")


def sample_mixture(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``n_tokens`` and ``epoch``.

    ``tokens`` is the per-document token count and defaults to the word count. Each leaf includes
    the document that reaches its budget, so it overshoots by less than that document's size. If the
    budget exceeds the corpus capacity, every leaf with a nonzero weight is sampled to capacity.

    Documents with no tokens, such as null or empty texts, are never sampled. A null language or
    source is treated as a regular node. Rows with the same id and text are sampled together, and
    ids may be null. Other columns pass through; any named like an output column are overwritten.
    """
    sources = F.lit(list(config.domains)).cast("array<string>")
    domain_map = F.map_from_arrays(sources, F.lit(list(config.domains.values())))
    domain = F.coalesce(
        F.try_element_at(domain_map, F.col("source")), F.lit(config.default_domain)
    )
    keyed_docs = documents.select(
        F.array(domain, F.col("lang"), F.col("source")).alias("path"),
        F.xxhash64("doc_id", "text").alias("identity"),
        (F.size(words()) if tokens is None else tokens).cast("long").alias("n_tokens"),
        F.struct("*").dropFields("domain", "n_tokens", "epoch").alias("document"),
    )
    doc_sizes = materialize(keyed_docs.drop("document"), "mixture-sizes").filter(
        "n_tokens > 0"
    )
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("key_rows")
    )
    cutoffs = _compute_epoch_cutoffs(
        doc_sizes, allocate_token_budgets(leaves, config), config.seed
    )

    in_last_epoch = F.coalesce(_position(config.seed) <= F.col("stop"), F.lit(False))
    n_epochs = F.col("epochs") + in_last_epoch.cast("int")
    epochs = F.when(
        (F.col("n_tokens") > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    return lookup_join(keyed_docs, cutoffs, ["path"], F.col("identity")).select(
        "document.*",
        F.col("path")[0].alias("domain"),
        "n_tokens",
        F.explode(epochs).alias("epoch"),
    )


def allocate_token_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its three-level ``path`` and ``tokens`` count."""
    leaves, metrics = materialize_with_metrics(
        leaves, "mixture-leaves", tokens=F.sum("tokens")
    )
    total_budget = (metrics["tokens"] or 0) if config.tokens is None else config.tokens
    prefixes = [F.slice("path", 1, depth) for depth in range(1, len(LEVELS) + 1)]
    is_excluded = F.array_contains(
        F.array(*(_lookup_weight(prefix, config) for prefix in prefixes)), 0.0
    )
    capacity = F.when(is_excluded, 0).otherwise(
        F.floor(F.col("tokens") * config.max_epochs)
    )

    budgets = None
    for depth, prefix in enumerate(prefixes):
        children = (
            leaves.groupBy(prefix.alias("path"))
            .agg(F.sum("tokens").alias("tokens"), F.sum(capacity).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth))
        )
        if budgets is None:
            children = children.withColumn("available", F.lit(float(total_budget)))
        else:
            children = children.join(budgets.toDF("parent", "available"), "parent")
        budgets = _allocate_sibling_budgets(children, config)
    return leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _lookup_weight(path: Column, config: MixtureConfig) -> Column:
    if not config.weights:
        return F.lit(None).cast("double")
    paths = F.array(
        *(F.lit(list(node)).cast("array<string>") for node in config.weights)
    )
    weights = F.lit([float(weight) for weight in config.weights.values()])
    return F.try_element_at(F.map_from_arrays(paths, weights), path)


def _allocate_sibling_budgets(children: DataFrame, config: MixtureConfig) -> DataFrame:
    """Split each parent's budget by water-filling: equal tokens per unit weight, up to capacity.

    Children saturate in order of capacity per unit weight. For each child, assuming that all
    earlier ones are saturated gives a lower bound on the shared rate. The largest bound is exact.
    """
    sibling_window = Window.partitionBy("parent")
    smoothed_tokens = F.pow("tokens", F.lit(config.smoothing))
    default_weight = smoothed_tokens / F.sum(smoothed_tokens).over(sibling_window)
    weight = F.coalesce(_lookup_weight(F.col("path"), config), default_weight)
    saturation_order = [F.try_divide("capacity", "weight"), F.col("path")]
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(*saturation_order)
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(key.desc() for key in saturation_order))
    )
    rate = F.coalesce(F.max("rate").over(sibling_window), F.lit(0.0))
    return (
        children.withColumn("weight", weight)
        .withColumn(
            "rate",
            F.try_divide(F.col("available") - preceding_capacity, remaining_weight),
        )
        .select("path", F.least("capacity", rate * F.col("weight")).alias("budget"))
    )


def _position(seed: int) -> Column:
    """Return a document's pseudorandom sort key for its leaf's final, partial epoch."""
    return F.xxhash64("identity", "epochs", F.lit(seed))


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's full ``epochs`` and the ``stop`` position of its partial epoch, if any."""
    remainder = F.col("budget") % F.col("tokens")
    full_epochs = F.round((F.col("budget") - remainder) / F.col("tokens")).cast("int")
    plan, metrics = materialize_with_metrics(
        budgets.select(
            "path", "key_rows", full_epochs.alias("epochs"), remainder.alias("rest")
        ),
        "mixture-plan",
        largest=F.max("key_rows"),
    )
    candidates = lookup_join(
        doc_sizes, plan, ["path"], F.col("identity"), metrics["rows"]
    )
    candidates = candidates.withColumn("position", _position(seed))
    for bits in range(SLICE_BITS, (metrics["largest"] or 0).bit_length(), SLICE_BITS):
        candidates = candidates.withColumn("slice", F.shiftright("position", 64 - bits))
        cutoff_slices = _find_remainder_cutoff(candidates, "slice")
        candidates = lookup_join(
            candidates.drop("rest"), cutoff_slices, ["path", "slice"], F.col("identity")
        )
    cutoff_positions = _find_remainder_cutoff(candidates, "position").select(
        "path", "position"
    )
    return plan.join(cutoff_positions, "path", "left").select(
        "path", "key_rows", "epochs", F.col("position").alias("stop")
    )


def _find_remainder_cutoff(rows: DataFrame, step: str) -> DataFrame:
    """Find the ``step`` value at which each leaf's cumulative token count reaches ``rest``.

    In the result, ``rest`` is the budget remaining for that step.
    """
    cumulative_tokens = F.sum("tokens").over(Window.partitionBy("path").orderBy(step))
    return (
        rows.filter("rest > 0")
        .groupBy("path", step, "rest")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("key_rows"))
        .withColumn("rest", F.col("rest") - cumulative_tokens + F.col("tokens"))
        .filter(F.col("rest").between(1, F.col("tokens")))
        .drop("tokens")
    )
