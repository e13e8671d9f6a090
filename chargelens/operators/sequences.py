"""Ordered window operations that stay parallel when the partition key is skewed or absent.

A standard window sorts each key in a single task. This module uses a small random sample to detect
hot keys and choose boundaries that split them into even slices, much like range partitioning.
Windows run per key and slice, and the small amount of state that crosses a boundary is propagated
separately. Every row is processed; the boundaries affect only performance, never the result.

The key and ordering columns together must identify a row: rows that match on them are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chargelens.schemas import build_schema
from chargelens.session import get_shuffle_partitions
from chargelens.sources.scratch import checkpoint, checkpoint_with_metrics

MIN_SLICE_ROWS = 500
SLICES_PER_SHUFFLE_PARTITION = 4
MAX_SLICES = 16_000
SAMPLES_PER_SLICE = 8

_SLICE = "_slice"
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate and add ``previous``, a struct of ``columns`` from the key's preceding row."""
    return _SkewedKeySlicer(df, keys, order_by).with_previous(columns).drop(_SLICE)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal ``value_columns``, per key.

    Rows are deduplicated first. Adds ``run_no`` (1-based within the key), ``run_length`` and
    ``next_run``, a struct of the ``order_by`` columns at the start of the next run.
    """
    slicer = _SkewedKeySlicer(df, keys, order_by)
    slice_window = slicer.window
    ordered_window = slicer.window.orderBy(*order_by)
    end_index = F.coalesce(
        F.lead("_index").over(ordered_window), F.col("_slice_rows") + 1
    )

    # A segment is the part of a run that falls within one slice.
    segments = (
        slicer.with_previous(value_columns)
        .withColumns(
            {
                "_starts": ~F.struct(*value_columns).eqNullSafe(F.col("previous")),
                "_index": F.row_number().over(ordered_window),
                "_slice_rows": F.count("*").over(slice_window),
            }
        )
        .filter(F.col("_starts") | (F.col("_index") == 1))
        .select(
            *df.columns,
            _SLICE,
            "_starts",
            F.count_if("_starts").over(ordered_window).alias("run_no"),
            (end_index - F.col("_index")).alias("run_length"),
            F.lead(F.struct(*order_by)).over(ordered_window).alias("next_run"),
        )
    )
    if slicer.cut_count:
        segments = _merge_runs_across_slices(checkpoint(segments), slicer)
    return segments.filter("_starts").select(
        *df.columns, "run_no", "run_length", "next_run"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add per-key sums of ``weight``: ``total_before`` (preceding rows) and ``key_total`` (all).

    Rows must be unique on ``keys`` and ``order_by``. The input is evaluated only once.
    """
    checkpointed, metrics = checkpoint_with_metrics(df)
    slicer = _SkewedKeySlicer(checkpointed, keys, order_by, metrics["rows"])
    sliced = checkpointed.withColumn(_SLICE, slicer.slice_no())
    totals = sliced.withColumns(
        {
            "total_before": F.sum(weight).over(slicer.window.orderBy(*order_by))
            - weight,
            "key_total": F.sum(weight).over(slicer.window),
        }
    )
    if slicer.cut_count:
        by_key = Window.partitionBy(*keys)
        slice_weight = F.col("_weight")
        offsets = (
            sliced.filter(slicer.key_is_cut)
            .groupBy(*keys, _SLICE)
            .agg(F.sum(weight).alias("_weight"))
            .withColumn(
                "_offset",
                F.sum(slice_weight).over(by_key.orderBy(_SLICE)) - slice_weight,
            )
            .withColumn("_total", F.sum(slice_weight).over(by_key))
        )
        totals = slicer.attach(totals, offsets).withColumns(
            {
                "total_before": F.col("total_before") + F.zeroifnull("_offset"),
                "key_total": F.coalesce("_total", "key_total"),
            }
        )
    return totals.select(*df.columns, "total_before", "key_total")


def _merge_runs_across_slices(
    segments: DataFrame, slicer: _SkewedKeySlicer
) -> DataFrame:
    """Number runs across slices and extend each slice's last run into the slices that follow."""
    keys, is_run_start = slicer.keys, F.col("_starts")
    slices = (
        segments.filter(slicer.key_is_cut)
        .groupBy(*keys, _SLICE)
        .agg(
            F.count_if(is_run_start).alias("_runs"),
            F.sum("run_length").alias("_rows"),
            F.sum(F.when(is_run_start, F.col("run_length"))).alias(
                "_rows_from_first_start"
            ),
            F.min(F.when(is_run_start, F.struct(*slicer.order))).alias("_first_start"),
        )
    )
    # A slice's last run continues through later slices until the key's next run starts.
    by_key = Window.partitionBy(*keys)
    preceding = by_key.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    following = by_key.orderBy(F.desc(_SLICE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_after = F.col("_rows_later")
    rows_from_next_run = F.last(
        F.col("_rows_from_first_start") + rows_after, True
    ).over(following)
    offsets = slices.withColumn(
        "_rows_later", F.zeroifnull(F.sum("_rows").over(following))
    ).select(
        *keys,
        _SLICE,
        F.sum("_runs").over(preceding).alias("_runs_before"),
        (rows_after - F.zeroifnull(rows_from_next_run)).alias("_overhang"),
        F.last("_first_start", True).over(following).alias("_next_start"),
    )
    extra_length = F.when(F.col("next_run").isNull(), F.col("_overhang"))
    return slicer.attach(segments, offsets).withColumns(
        {
            "run_no": F.col("run_no") + F.zeroifnull("_runs_before"),
            "run_length": F.col("run_length") + F.zeroifnull(extra_length),
            "next_run": F.coalesce("next_run", "_next_start"),
        }
    )


class _SkewedKeySlicer:
    """Splits a table's hot keys into slices. Each boundary (cut) is the last row of its slice.

    Only the boundaries' key and ordering columns are embedded in the query plan. Their other
    columns stay in shared scratch storage.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        rows: int | None = None,
    ):
        self.df = df
        self.keys = list(keys)
        self.order = list(order_by)
        self.window = Window.partitionBy(*keys, _SLICE)
        self._position = F.struct(*keys, *order_by)
        self._key_hash = F.xxhash64(F.lit(0), *keys)
        self._cuts = self._choose_cuts(df.count() if rows is None else rows)
        positions_json, self.cut_count, hot_key_hashes = self._describe_cuts()
        self.key_is_cut = self._key_hash.isin(hot_key_hashes)
        schema = build_schema(
            **{name: df.schema[name].dataType for name in (*keys, *order_by)}
        )
        self._cut_positions = F.from_json(
            F.lit(positions_json), ArrayType(schema), _EXACT_JSON
        )

    def _choose_cuts(self, rows: int) -> DataFrame | None:
        """Sample and checkpoint boundary rows. Return None if the table is too small to split."""
        partitions = get_shuffle_partitions(self.df.sparkSession)
        slices = min(
            rows // MIN_SLICE_ROWS,
            partitions * SLICES_PER_SHUFFLE_PARTITION,
            MAX_SLICES,
        )
        if slices < 2:
            return None
        sample_size = slices * SAMPLES_PER_SLICE
        sample_no = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return checkpoint(
            self.df.sample(sample_size / rows, seed=1)
            .limit(2 * sample_size)
            .withColumn("_sample_no", sample_no)
            .filter(F.col("_sample_no") % SAMPLES_PER_SLICE == 0)
            .drop("_sample_no")
            .dropDuplicates([*self.keys, *self.order])
        )

    def _describe_cuts(self) -> tuple[str, int, list[int]]:
        """Return the boundaries' sorted positions (JSON for the plan), count and key hashes."""
        if self._cuts is None:
            return "[]", 0, []
        positions_json = F.to_json(
            F.sort_array(F.collect_list(self._position)), _EXACT_JSON
        )
        return self._cuts.agg(
            positions_json, F.count("*"), F.collect_set(self._key_hash)
        ).first()

    def slice_no(self) -> Column:
        """Count the boundaries before the row by binary search. Keys that are not split get 0."""
        if not self.cut_count:
            return F.lit(0)

        def advance(index: Column, step: Column) -> Column:
            precedes_row = F.get(self._cut_positions, index + step - 1) < self._position
            return F.when(precedes_row, index + step).otherwise(index)

        steps = [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        return F.when(
            self.key_is_cut, F.aggregate(F.lit(steps), F.lit(0), advance)
        ).otherwise(0)

    def with_previous(self, columns: Sequence[str]) -> DataFrame:
        """Deduplicate rows and add their slice number and ``previous`` in a single shuffle.

        Each boundary row is replicated into the next slice so that ``lag`` works for that slice's
        first row. Boundary rows are read from their checkpoint instead of the input. This also
        removes skew from a heavily duplicated row, which is almost certain to be a boundary.
        """
        sliced = self.df.withColumns({_SLICE: self.slice_no(), "_lent": F.lit(False)})
        if self.cut_count:
            is_boundary = self.key_is_cut & self._position.eqNullSafe(
                F.get(self._cut_positions, _SLICE)
            )
            replicas = self._cuts.withColumn("_lent", F.explode(F.lit([False, True])))
            boundaries = replicas.withColumn(
                _SLICE, self.slice_no() + F.col("_lent").cast("int")
            )
            sliced = sliced.filter(~is_boundary).unionByName(boundaries)
        window = self.window.orderBy(*self.order)
        is_duplicate = (
            F.lag(F.struct(*self.order)).over(window).eqNullSafe(F.struct(*self.order))
        )
        return (
            sliced.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .withColumn("previous", F.lag(F.struct(*columns)).over(window))
            .filter(~F.col("_lent"))
            .drop("_is_copy", "_lent")
        )

    def attach(self, rows: DataFrame, slice_stats: DataFrame) -> DataFrame:
        """Left-join the per-slice statistics of hot keys onto ``rows``.

        There are at most two such slices per boundary, so the statistics are safe to broadcast.
        """
        join_keys = [*self.keys, _SLICE]
        keyed_stats = slice_stats.withColumn("_owner", F.struct(*join_keys)).drop(
            *join_keys
        )
        return rows.withColumn("_owner", F.struct(*join_keys)).join(
            F.broadcast(keyed_stats), "_owner", "left"
        )
