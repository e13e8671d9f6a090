"""DuckDB reference query for ``end_to_end``."""

from chargelens.plans.acquisition_sql import DOCUMENTS_CTES
from chargelens.plans.cleaning_sql import build_cleaning_ctes
from chargelens.plans.loading_sql import build_export_cte, build_loading_ctes
from chargelens.plans.pricing_sql import OPERATOR_STRATEGY

RESPONSES_TO_REPORTS = f"""
WITH {DOCUMENTS_CTES}, latest AS (
    SELECT * EXCLUDE (station_id), station_id AS id, station_id AS row_no
    FROM documents WHERE station_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, response_id DESC, pos DESC)
), {build_cleaning_ctes("latest")}, {build_export_cte("1")}, {build_loading_ctes("lines")},
stations AS (FROM sound)
{OPERATOR_STRATEGY}
"""
