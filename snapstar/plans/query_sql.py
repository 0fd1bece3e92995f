"""SQL (DuckDB dialect) stating what some queries return, over the
input tables registered as views under their own names. Tests compare each
query with its SQL; the files sit beside this module, named by query."""

from __future__ import annotations

import re
from importlib import resources

QUERIES_WITH_SQL = (
    "clean_chargers",
    "dock_status_summary",
    "network_bikes_by_poll",
    "dock_net_flow_daily",
    "dock_name_history",
    "station_availability_by_poll",
    "station_uptime_daily",
    "disruption_daily_footprint",
    "street_closure_top10",
    "disruptions_active_in_window",
    "missing_polls",
    "route_feeds",
    "colliding_connector_ids",
    "transform_arrivals",
    "dock_occupancy_hourly",
    "connector_fault_streaks",
    "docks_near_closed_segments",
    "json_roundtrip_docks",
    "load_late_older_batch",
    "upsert_dock_dimension",
    "new_dock_members",
    "load_bike_star",
    "upsert_station_dimension",
    "upsert_connector_dimension",
    "load_charger_star",
    "upsert_disruption_dimension",
    "upsert_segment_dimension",
    "insert_closure_kinds",
    "load_road_star",
    "idle_docks",
    "dock_empty_spells",
    "connector_status_durations",
    "disruption_versions",
    "segment_closure_changes",
    "hub_vs_network_availability",
    "stage_chargers",
    "stage_roads",
    "stage_bike_points",
    "purge_loaded_batches",
    "hot_disruption_share",
    "closure_pairs_by_batch",
    "file_lineage",
    "late_files_report",
    "arrival_lag_by_feed",
    "retired_docks",
    "clean_bike_points",
    "clean_roads",
    "load_announced_files",
    "profile_star_tables",
    "nearest_dock_with_bikes",
    "station_outage_daily",
    "closure_effect_on_docks",
    "recover_rejected_batches",
    "road_disruptions_hourly",
    "lapsed_road_facts",
    "disruption_end_slippage",
    "station_peak_use_daily",
    "dock_state_timeline",
    "unrecorded_dock_states",
)


_PART = re.compile(r"\{([a-z_]+)\}")


def query_sql(name: str) -> str:
    """The SQL of ``name``, with every ``{other}`` replaced by the SQL of
    ``other`` (shared steps such as the cleaners are written once)."""
    text = resources.files("snapstar.plans").joinpath(f"{name}.sql").read_text()
    return _PART.sub(lambda m: query_sql(m.group(1)), text)


def all_query_sql() -> dict[str, str]:
    return {name: query_sql(name) for name in QUERIES_WITH_SQL}
