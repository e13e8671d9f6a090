"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a nominal limit, and a document's *severity* is its largest metric-to-limit ratio.
Calibration follows Learn then Test (Angelopoulos et al., 2021): for each stratum and each severity
cutoff on a fixed grid, an exact binomial test on labelled holdout documents checks whether the
false rejection rate could exceed the target. Only cutoffs that pass the test can be selected.

Only built-in Spark expressions are used, and only per-document metrics are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions.binding import bind_once
from chargelens.llm.expressions import (
    WORD_PATTERN,
    join_token_range,
    text_or_empty,
    total,
    words,
)
from chargelens.llm.skew import lookup_join
from chargelens.sources.scratch import materialize, materialize_with_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Severity cutoffs from 0.25x to 8x the nominal limits.
CUTOFF_GRID = tuple(2 ** (step / 4) for step in range(-8, 13))


@dataclass(frozen=True)
class Rule:
    """A nominal upper limit on the ratio of two ``measure`` columns."""

    numerator: str
    denominator: str
    limit: float


RULES = {
    "symbols": Rule("n_symbols", "n_words", 0.1),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.3),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.3),
    "capitals": Rule("n_capitals", "word_chars", 0.2),
    "digits": Rule("n_digits", "word_chars", 0.25),
    "long_words": Rule("word_chars", "n_words", 10.0),
}


@dataclass(frozen=True)
class CalibrationTarget:
    """A maximum ``false_rejection`` rate that all strata meet with probability ``confidence``.

    The rate is relative to the good documents that pass the base rules, which are not calibrated.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self):
        if not (0 < self.false_rejection <= 0.5 and 0 < self.confidence < 1):
            raise ValueError(
                "false_rejection must be in (0, 0.5] and confidence in (0, 1)"
            )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Mapping[str, Rule] = RULES,
    target: CalibrationTarget = CalibrationTarget(),
) -> DataFrame:
    """Return the ``measure`` columns plus ``severity``, ``worst_rule``, ``cutoff`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for a random holdout that was not used
    to choose ``rules``. Null and conflicting labels are ignored, and duplicates count once. A
    document is kept if it passes the base rules and its severity is at most the cutoff. If no
    cutoff passes calibration, ``cutoff`` is null and only the base rules apply.

    Returns one row per input row, including rows with null or duplicate ids. Null is a valid
    stratum, null text has zero words, and other columns are ignored.
    """
    max_severity = F.greatest(
        F.struct(
            F.lit(0.0).alias("severity"), F.lit(None).cast("string").alias("worst_rule")
        ),
        *(_rule_severity(name, rule) for name, rule in rules.items()),
    )
    measured = measure(documents, strata).withColumn("worst", max_severity)
    scored = materialize(
        measured.select("*", "worst.*").drop("worst"), "quality-measures"
    )
    cutoffs = calibrate_cutoffs(scored, labels, target).select(
        "stratum", "cutoff", "key_rows"
    )
    within_cutoff = F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True))
    return lookup_join(scored, cutoffs, ["stratum"], F.col("doc_id")).select(
        *scored.columns, "cutoff", (~F.col("base_failed") & within_cutoff).alias("kept")
    )


def measure(documents: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words inside eight-word windows that occur more than once in the text.
    """
    stratum = F.array(*(F.col(name).cast("string") for name in strata)).cast(
        "array<string>"
    )
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = documents.select(
        "doc_id",
        stratum.alias("stratum"),
        text_or_empty().alias("text"),
        words().alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("text", F.lit("[0-9]")),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)


def calibrate_cutoffs(
    scored: DataFrame, labels: DataFrame, target: CalibrationTarget
) -> DataFrame:
    """Return the calibrated ``cutoff`` and its test statistics for each ``stratum``.

    Strata with too few good labels for any cutoff to pass are pooled, and the guarantee then holds
    for the pool as a whole. The significance level is split equally across pools (Bonferroni). No
    correction is needed across the cutoff grid, because p-values only increase as cutoffs tighten
    and the tests form a fixed sequence. The passing cutoff that misclassifies the fewest labelled
    documents is selected, with ties broken by the highest cutoff.
    """
    counts = materialize(_label_counts(scored, labels), "quality-labels")
    stratum_sizes, metrics = materialize_with_metrics(
        counts.groupBy("stratum").agg(
            F.sum("rows").alias("key_rows"), F.sum("good").alias("good")
        ),
        "quality-strata",
        labelled=F.count_if(F.col("good") > 0),
    )
    alpha = (1 - target.confidence) / max(metrics["labelled"], 1)
    min_good_labels = ceil(log(alpha) / log(1 - target.false_rejection))
    pool = F.struct(
        F.when(F.col("good") >= min_good_labels, F.col("stratum")).alias("stratum")
    )
    pools = stratum_sizes.select("stratum", "key_rows", pool.alias("pool"))

    is_rejected = F.col("rungs_exceeded") > F.col("rung")
    cutoff_stats = (
        counts.join(pools, "stratum")
        .select("*", F.posexplode(F.lit(list(CUTOFF_GRID))).alias("rung", "cutoff"))
        .groupBy("pool", "cutoff")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias(
                "good_rejected"
            ),
            F.sum(F.when(is_rejected, F.col("bad")).otherwise(0)).alias("bad_rejected"),
        )
    )
    p_value = binomial_cdf(
        F.col("good_rejected"), F.col("n_good"), target.false_rejection
    )
    rank_window = Window.partitionBy("pool").orderBy(
        F.col("good_rejected") - F.col("bad_rejected"), F.desc("cutoff")
    )
    best_cutoffs = (
        cutoff_stats.withColumn("p_value", p_value)
        .filter(F.col("p_value") <= alpha)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
    return pools.join(best_cutoffs, "pool", "left").drop("pool", "place")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the probability of at most ``successes`` in ``trials`` by direct summation.

    Terms more than twelve standard deviations from the mean are negligible in double precision and
    are skipped, so the cost grows with the square root of ``trials``.
    """
    mean = trials * probability
    half_width = 12 * F.sqrt(mean * (1 - probability)) + 50
    outcomes = F.sequence(
        F.greatest(F.floor(mean - half_width), F.lit(0)),
        F.least(F.ceil(mean + half_width), trials),
    )

    def make_state(term: Column, tail_sum: Column, total_sum: Column) -> Column:
        return F.struct(
            term.alias("term"), tail_sum.alias("below"), total_sum.alias("overall")
        )

    def add_term(acc: Column, outcome: Column) -> Column:
        term = acc["term"]
        return make_state(
            term
            * (trials - outcome)
            / (outcome + 1)
            * (probability / (1 - probability)),
            acc["below"] + F.when(outcome <= successes, term).otherwise(0.0),
            acc["overall"] + term,
        )

    initial_state = make_state(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        outcomes, initial_state, add_term, lambda acc: acc["below"] / acc["overall"]
    )


def _rule_severity(name: str, rule: Rule) -> Column:
    ratio = F.try_divide(F.col(rule.numerator), F.col(rule.denominator))
    return F.struct(
        (ratio / rule.limit).alias("severity"), F.lit(name).alias("worst_rule")
    )


def _label_counts(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Count rows, and labelled documents passing the base rules, by stratum and severity bucket."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    n_exceeded = F.size(
        F.filter(F.lit(list(CUTOFF_GRID)), lambda cutoff: F.col("severity") > cutoff)
    )
    return (
        scored.groupBy(
            "doc_id", "stratum", "base_failed", n_exceeded.alias("rungs_exceeded")
        )
        .count()
        .join(doc_labels, "doc_id", "left")
        .groupBy("stratum", "rungs_exceeded")
        .agg(
            F.sum("count").alias("rows"),
            F.count_if(~F.col("base_failed") & (F.col("quality") == 1)).alias("good"),
            F.count_if(~F.col("base_failed") & (F.col("quality") == 0)).alias("bad"),
        )
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated windows, skipping the exact comparison if all hashes are distinct."""
    n_windows = F.size(tokens) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), n_windows - 1)

    def window_text(start: Column) -> Column:
        return join_token_range(tokens, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            previous = F.get(sorted_entries, idx - 1)
            following = F.get(sorted_entries, idx + 1)
            return (entry["window"] == previous["window"]) | (
                entry["window"] == following["window"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return F.least(
                start - F.get(repeated_starts, idx - 1), F.lit(REPEAT_WINDOW)
            )

        return total(F.transform(repeated_starts, count_new_words))

    hashes = F.transform(starts, lambda start: F.xxhash64(window_text(start)))
    entries = F.transform(
        starts,
        lambda start: F.struct(
            window_text(start).alias("window"), start.alias("start")
        ),
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            bind_once(
                bind_once(F.sort_array(entries), find_repeated_starts),
                count_covered_words,
            )
        )
    )
