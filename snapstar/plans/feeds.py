"""What distinguishes the three feeds: declared property keys, staging
constraints and dimension shapes."""

from __future__ import annotations

from dataclasses import dataclass, field

from snapstar.functions.geo import round_coord

# The column that each declared property key is cleaned into.
KEY_COLUMNS = {
    "NbBikes": "nb_bikes",
    "NbEmptyDocks": "nb_empty_docks",
    "NbDocks": "nb_docks",
    "NbStandardBikes": "nb_standard_bikes",
    "NbEBikes": "nb_e_bikes",
    "TerminalName": "terminal_name",
    "Installed": "installed",
    "Locked": "locked",
    "InstallDate": "install_date",
    "RemovalDate": "removal_date",
    "Temporary": "temporary",
    "ParentStation": "parent_station",
    "Status": "status",
    "ConnectorType": "connector_type",
    "Power": "power",
}


@dataclass(frozen=True)
class FeedSpec:
    """Static description of one feed."""

    name: str
    table: str
    kept_keys: tuple[str, ...] = ()
    dropped_keys: tuple[str, ...] = ()
    staging_key: tuple[str, ...] = ()
    length_limits: dict[str, int] = field(default_factory=dict)

    @property
    def kept_columns(self) -> dict[str, str]:
        """The column of each kept key."""
        return {key: KEY_COLUMNS[key] for key in self.kept_keys}

    @property
    def declared_keys(self) -> tuple[str, ...]:
        return self.dropped_keys + self.kept_keys


# Bike docks: availability counts are kept; descriptive keys are dropped.
BIKE_POINTS = FeedSpec(
    name="bike_points",
    table="dock_polls",
    kept_keys=("NbBikes", "NbEmptyDocks", "NbDocks", "NbStandardBikes", "NbEBikes"),
    dropped_keys=("TerminalName", "Installed", "Locked", "InstallDate", "RemovalDate", "Temporary"),
    staging_key=("bike_point_id",),
    length_limits={"common_name": 100},
)

# Charge connectors: the connector's station, status, type and power are kept.
CHARGERS = FeedSpec(
    name="chargers",
    table="connector_polls",
    kept_keys=("ParentStation", "Status", "ConnectorType", "Power"),
    dropped_keys=("ConnectorDescription", "LastUpdated"),
    staging_key=("connector_id",),
    length_limits={
        "connector_id": 22,
        "station_name": 200,
        "connector_type": 30,
        "parent_station": 40,
        "status": 20,
    },
)

# Road disruptions: flat records, one per disrupted street segment.
ROADS = FeedSpec(
    name="roads",
    table="road_polls",
    staging_key=("disrupted_road_id",),
    length_limits={
        "street_name": 50,
        "closure": 20,
        "directions": 30,
        "disrupted_road_id": 17,
        "severity": 20,
        "category": 20,
        "sub_category": 30,
    },
)

FEEDS = {spec.name: spec for spec in (BIKE_POINTS, CHARGERS, ROADS)}

# A staged batch is ambiguous when one natural key of a dimension that is not
# the staging key carries two attribute sets in it.
def station_ambiguity():
    """Stations whose connectors give two (name, stored position) tuples."""
    return (
        ("parent_station",),
        ("station_name", round_coord("lat").alias("lat"), round_coord("lon").alias("lon")),
        "ambiguous_stations",
    )


def disruption_ambiguity():
    """Disruptions whose records give two (category, subcategory, severity) tuples."""
    return (("disruption_id",), ("category", "sub_category", "severity"), "ambiguous_disruptions")

# The lake root of dataset URIs, and each feed's poll interval in seconds.
LAKE_ROOT = "store://transit-lake/"
POLL_INTERVAL_S = {"bike_points": 30 * 60, "chargers": 30 * 60, "roads": 24 * 60 * 60}

