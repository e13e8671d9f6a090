"""Jobs that load cleaned exports into the station table by full load, append or upsert.

Each load writes the table to ``stations`` and rejected lines to ``quarantine`` in its output
location. If that location has no station table yet, appends and upserts start from a copy of the
one in ``data_dir``. See ``registry_files.read_exports`` for the ``exports`` parameter.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.operators import loading, merging
from chargelens.operators.columns import require_columns
from chargelens.plans.export_loader import (
    APPEND_OUTCOMES_SCHEMA,
    LEDGER_SCHEMA,
    STATIONS_TABLE,
    ExportLoader,
    read_ledger,
)
from chargelens.sources.csv_files import read_csv, write_csv
from chargelens.sources.registry_files import read_exports
from chargelens.sources.scratch import checkpoint_with_metrics, new_scratch_path
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, create_local_dataframe, spread

log = logging.getLogger(__name__)

# A fixed default keeps reruns deterministic; the CLI passes the actual run timestamp.
LOAD_TIME = datetime(2025, 4, 1)


def prepare_load(
    spark: SparkSession, data_dir: str, exports: Sequence[str] = ()
) -> DataFrame:
    """Cast export strings to the loader's types and drop lines without an ID or coordinates.

    Nothing is rounded or published, so the result shows how the loader parses an export.
    """
    lines = spread(read_exports(spark, data_dir, exports))
    is_usable = loading.is_usable()
    coerced, counts = checkpoint_with_metrics(
        loading.coerce_lines(lines), kept=F.count_if(is_usable)
    )
    log.info("Read %(rows)d export lines and kept %(kept)d", counts)
    return coerced.filter(is_usable)


def constraint_violations(
    spark: SparkSession, data_dir: str, exports: Sequence[str] = ()
) -> DataFrame:
    """List the export lines that violate the station table's constraints, with the reasons.

    This dry run checks for missing values, duplicate IDs, overlong strings and numeric overflow.
    """
    lines = spread(read_exports(spark, data_dir, exports))
    return loading.constraint_violations(loading.check_exports(lines))


def conform_stations(
    spark: SparkSession,
    data_dir: str,
    exports: Sequence[str] = (),
    columns: Sequence[str] = (),
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Conform exports to the full station table schema without writing anything.

    Missing columns are logged and filled with the table's defaults. If ``columns`` is given, only
    those are used and the rest are treated as missing.
    """
    lines = read_exports(spark, data_dir, exports)
    require_columns(lines, columns, "The export")
    return loading.conform_export(spread(lines.select(*columns or ["*"])), loaded_at)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded stations and those with a missing coordinate."""
    return loading.verify_load(read_table(spark, data_dir, "stations"))


def load_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = (),
    loaded_at: datetime = LOAD_TIME,
    splittable: bool = False,
) -> DataFrame:
    """Load CSV exports into a new station table, keeping the earliest valid line per station.

    Without ``exports``, the files are first restored from the archive table. A station's later
    lines are published as ``conflicts``. See ``csv_files.read_csv`` for ``splittable``.
    """
    lines = read_exports(spark, data_dir, exports, splittable=splittable)
    if not exports:
        staging_dir = new_scratch_path(spark, "export-files")
        write_csv(lines, staging_dir, partition_by=["export_no"])
        lines = read_csv(spark, staging_dir, lines.schema, missing_marks=False)

    validated = loading.check_exports(spread(lines))
    stations, conflicts = loading.split_conflicts(
        loading.sound_rows(validated, loaded_at)
    )
    quarantine = loading.rejected_lines(validated)
    with Store(spark, output_dir).transaction() as output:
        tables = {
            "stations": stations,
            "conflicts": conflicts,
            "quarantine": quarantine,
        }
        output.notes["lines_by_destination"] = output.replace_all(tables)
        # Reset the ledger because no exports have been merged into the new table.
        output.notes.pop("ledger", None)
    return loading.report_load(output.read("stations"))


def upsert_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = (),
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert all exports into the station table in one pass and return the merged table.

    This rewrites the entire table. ``merge_exports`` is cheaper for small updates.
    """
    validated = loading.check_exports(spread(read_exports(spark, data_dir, exports)))
    with Store(spark, output_dir).transaction() as output:
        stations = read_table(
            spark, output.root if "stations" in output else data_dir, "stations"
        )
        merged = merging.upsert_stations(
            stations, loading.sound_rows(validated, loaded_at)
        )
        output.replace_all(
            {"stations": merged, "quarantine": loading.rejected_lines(validated)}
        )
    return output.read("stations")


def append_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = (),
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Append each export atomically, rejecting any export that contains an existing station ID.

    Returns each export's outcome. Conflicting keys are published as ``refused_keys``.
    """
    store = _open_seeded_store(spark, data_dir, output_dir)
    loader = ExportLoader(
        store, _read_numbered_exports(store, data_dir, exports), loaded_at
    )
    return create_local_dataframe(spark, loader.append_all(), APPEND_OUTCOMES_SCHEMA)


def merge_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = (),
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge exports not yet in the load ledger, one at a time, and return the ledger."""
    store = _open_seeded_store(spark, data_dir, output_dir)
    for transaction in _build_pending_loader(
        store, data_dir, exports, loaded_at
    ).staged_merges():
        transaction.commit()
    return create_local_dataframe(spark, read_ledger(store), LEDGER_SCHEMA)


def resume_export_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = (),
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Simulate a crash while merging exports, then resume from the ledger.

    The middle export's rows are written but left uncommitted, as they would be after a crash.
    """
    store = _open_seeded_store(spark, data_dir, output_dir)
    loader = _build_pending_loader(store, data_dir, exports, loaded_at)
    staged = loader.staged_merges()
    for transaction in islice(staged, len(loader.exports) // 2):
        transaction.commit()
    if next(staged, None) is not None:
        log.info("Stopped with an export written but not committed")
    return merge_exports(spark, data_dir, store.root, exports, loaded_at)


def _open_seeded_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_dir)
    if "stations" not in store.snapshot():
        with store.transaction() as output:
            STATIONS_TABLE.replace(
                output, loading.as_loaded(read_table(spark, data_dir, "stations"))
            )
    return store


def _read_numbered_exports(
    store: Store, data_dir: str, exports: Sequence[str]
) -> DataFrame:
    """Read export lines, assigning each named export a number that is stable across runs."""
    with store.transaction() as output:
        export_numbers = output.notes.setdefault("export_numbers", {})
        merged_numbers = [entry["export_no"] for entry in read_ledger(store)]
        for name in exports:
            export_numbers.setdefault(
                name, max([0, *merged_numbers, *export_numbers.values()]) + 1
            )
    return spread(read_exports(store.spark, data_dir, exports, export_numbers))


def _build_pending_loader(
    store: Store, data_dir: str, exports: Sequence[str], loaded_at: datetime
) -> ExportLoader:
    merged_numbers = [entry["export_no"] for entry in read_ledger(store)]
    lines = _read_numbered_exports(store, data_dir, exports)
    return ExportLoader(
        store, lines.filter(~F.col("export_no").isin(merged_numbers)), loaded_at
    )
