"""The warehouse: three staging tables, six dimensions and three facts, kept
as Parquet folders under one root, and the loads that move batches from
staging into the stars.

Dimensions are rewritten and versioned: a new
version is written to its own folder and becomes current once Spark has
committed it (``_SUCCESS``), so a job never overwrites a path it is reading and
a stop mid-write leaves the previous version current.
Staging and the road fact are kept in parts: batches, and groups of disruptions.
Their rows are written once. What is versioned is only a small list that says which
write holds each part: writing a part again points to its new rows, and purging it
takes it off the list, so neither reads or writes any other part. Files of parts off
the list can be expired by age.
Change facts are append-only and partitioned by day; the conflict check of an
append reads only the days present in the new batches.
No column of a dimension or fact takes nulls: a write that holds one fails.

A load validates every staged batch first, then writes the dimensions, then
the fact, then purges the loaded batches from staging. Rerunning a load that
stopped between writes converges to the same tables: dimension upserts are
idempotent and fact appends skip keys already present.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapstar.functions.geo import round_coord
from snapstar.plans import stars
from snapstar.plans.validation import accepted_rows, validate_bike_batches, validate_charger_batches, validate_road_batches
from snapstar.sources.storage import child_dirs, exists, materialize

COORD = T.DecimalType(8, 5)
#: Disruptions whose facts are kept together. New disruptions get the highest ids, so a load
#: mostly touches the last groups.
GROUP_SIZE = 10_000
#: Partition columns that are not columns of their table.
DERIVED = {"updated_date": "to_date(updated_at)", "disruption_group": f"string(disruption_id div {GROUP_SIZE})"}


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


STAGING_BIKE_POINTS = _schema(
    ("bike_point_id", T.IntegerType()),
    ("common_name", T.StringType()),
    ("lat", COORD),
    ("lon", COORD),
    ("nb_bikes", T.IntegerType()),
    ("nb_docks", T.IntegerType()),
    ("nb_e_bikes", T.IntegerType()),
    ("nb_empty_docks", T.IntegerType()),
    ("nb_standard_bikes", T.IntegerType()),
    ("updated_at", T.TimestampType()),
    ("batch_id", T.StringType()),
)
STAGING_CHARGERS = _schema(
    ("connector_id", T.StringType()),
    ("station_name", T.StringType()),
    ("lat", COORD),
    ("lon", COORD),
    ("connector_type", T.StringType()),
    ("parent_station", T.StringType()),
    ("power_kw", T.IntegerType()),
    ("status", T.StringType()),
    ("updated_at", T.TimestampType()),
    ("batch_id", T.StringType()),
)
STAGING_ROADS = _schema(
    ("street_name", T.StringType()),
    ("closure", T.StringType()),
    ("directions", T.StringType()),
    ("disrupted_segment_id", T.StringType()),
    ("disruption_id", T.IntegerType()),
    ("start_lat", COORD),
    ("start_lon", COORD),
    ("end_lat", COORD),
    ("end_lon", COORD),
    ("severity", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("start_date_time", T.TimestampType()),
    ("end_date_time", T.TimestampType()),
    ("batch_id", T.StringType()),
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, keys and storage layout."""

    name: str
    kind: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    versioned: bool = True
    foreign_keys: dict[str, str] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def not_null(self) -> bool:
        """Whether writes refuse nulls. Staging takes them; validation rejects their batches."""
        return self.kind != "staging"

    @property
    def in_parts(self) -> bool:
        """Whether single partitions are replaced."""
        return self.versioned and bool(self.partition_by)


TABLES = {
    spec.name: spec
    for spec in (
        TableSpec(
            "staging_bike_points", "staging", STAGING_BIKE_POINTS, ("bike_point_id", "batch_id"),
            partition_by=("batch_id",), lengths={"common_name": 100, "batch_id": 13},
        ),
        TableSpec(
            "staging_chargers", "staging", STAGING_CHARGERS, ("connector_id", "batch_id"), partition_by=("batch_id",),
            lengths={"connector_id": 22, "station_name": 200, "connector_type": 30, "parent_station": 40,
                     "status": 20, "batch_id": 13},
        ),
        TableSpec(
            "staging_roads", "staging", STAGING_ROADS, ("disrupted_segment_id", "batch_id"), partition_by=("batch_id",),
            lengths={"street_name": 50, "closure": 20, "directions": 30, "disrupted_segment_id": 17, "severity": 20,
                     "category": 20, "subcategory": 30, "batch_id": 13},
        ),
        TableSpec("dim_bike_point", "dimension", stars.DIM_BIKE_POINT, ("id",), ("source_id",),
                  lengths={"common_name": 100}),
        TableSpec("dim_charging_station", "dimension", stars.DIM_CHARGING_STATION, ("id",), ("source_station_id",),
                  lengths={"source_station_id": 40, "name": 200}),
        TableSpec("dim_connector", "dimension", stars.DIM_CONNECTOR, ("id",), ("source_id",),
                  lengths={"source_id": 22, "connector_type": 30}),
        TableSpec("dim_disruption", "dimension", stars.DIM_DISRUPTION, ("id",), ("source_id",),
                  lengths={"category": 20, "subcategory": 30, "severity": 20}),
        TableSpec("dim_street_segment", "dimension", stars.DIM_STREET_SEGMENT, ("id",), ("source_id",),
                  lengths={"source_id": 17, "street_name": 50}),
        TableSpec("dim_closure_type", "dimension", stars.DIM_CLOSURE_TYPE, ("id",), ("closure", "directions"),
                  lengths={"closure": 20, "directions": 30}),
        TableSpec(
            "fct_bikes_availability_change", "fact", stars.FCT_BIKES, ("bike_point_id", "updated_at"),
            partition_by=("updated_date",), versioned=False, foreign_keys={"bike_point_id": "dim_bike_point"},
        ),
        TableSpec(
            "fct_connector_availability_change", "fact", stars.FCT_CONNECTORS,
            ("charging_station_id", "connector_id", "updated_at"), partition_by=("updated_date",), versioned=False,
            foreign_keys={"charging_station_id": "dim_charging_station", "connector_id": "dim_connector"},
            lengths={"status": 20},
        ),
        TableSpec(
            "fct_disrupted_segment", "fact", stars.FCT_SEGMENTS, ("closure_type_id", "disruption_id", "segment_id"),
            partition_by=("disruption_group",),
            foreign_keys={"closure_type_id": "dim_closure_type", "disruption_id": "dim_disruption",
                          "segment_id": "dim_street_segment"},
        ),
    )
}


class LoadStopped(RuntimeError):
    """Raised when a load is asked to stop after a given write."""


class Warehouse:
    """The warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = []
        for d in child_dirs(self.spark, self.path(name)):
            if d.startswith("v=") and exists(self.spark, f"{self.path(name)}/{d}/_SUCCESS"):
                found.append(int(d[2:]))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        spec = TABLES[name]
        if not spec.versioned:
            return self.path(name) if exists(self.spark, self.path(name)) else None
        versions = self._versions(name)
        return f"{self.path(name)}/v={versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- reads and writes -----------------------------------------------------

    def _storage_schema(self, spec: TableSpec) -> T.StructType:
        extra = [T.StructField(p, T.DateType()) for p in spec.partition_by if p not in spec.schema.names]
        return T.StructType(list(spec.schema.fields) + extra)

    def read(self, name: str) -> DataFrame:
        spec = TABLES[name]
        if spec.in_parts:
            return self._read_parts(spec, self.parts(name))
        where = self.current_path(name)
        if where is None:
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(self._storage_schema(spec)).parquet(where)
        return df.select(*spec.schema.names)

    def _prepare(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        out = df.select(*[self._column(spec, f) for f in spec.schema.fields])
        return out.withColumns({c: F.expr(DERIVED[c]) for c in spec.partition_by if c in DERIVED})

    def _column(self, spec: TableSpec, field: T.StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if spec.not_null:
            refusal = F.raise_error(F.lit(f"{spec.name}.{field.name} takes no nulls"))
            value = F.coalesce(value, refusal.cast(field.dataType))
        return value.alias(field.name)

    def _next_version(self, name: str) -> str:
        # An interrupted write leaves an unfinished version, whose number is not used again.
        found = [int(d[2:]) for d in child_dirs(self.spark, self.path(name)) if d.startswith("v=")]
        return f"{self.path(name)}/v={1 + max(found, default=0):06d}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and return it read back."""
        self._prepare(TABLES[name], df).write.mode("errorifexists").parquet(self._next_version(name))
        return self.read(name)

    def create(self, name: str) -> None:
        """Make the table, without rows, unless it exists."""
        spec = TABLES[name]
        if spec.in_parts:
            if not self.exists(name):
                self.write_parts(name, self.spark.createDataFrame([], spec.schema))
        elif not self.exists(name):
            self.append(name, self.spark.createDataFrame([], spec.schema)) if not spec.versioned else self.replace(name, self.read(name))

    def append(self, name: str, df: DataFrame) -> None:
        spec = TABLES[name]
        out = self._prepare(spec, df)
        if spec.partition_by:
            out = out.hint("rebalance", *spec.partition_by)
        writer = out.write.mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(name))

    # -- tables kept in parts -------------------------------------------------

    def parts(self, name: str) -> DataFrame:
        """Which write holds each part: the partition column and ``write_id``."""
        schema = f"{TABLES[name].partition_by[0]} string, write_id string"
        where = self.current_path(name)
        return self.spark.read.schema(schema).parquet(where) if where else self.spark.createDataFrame([], schema)

    def _read_parts(self, spec: TableSpec, parts: DataFrame) -> DataFrame:
        (part,) = spec.partition_by
        writes: dict[str, list[str]] = {}
        for r in parts.collect():  # one row for each part
            writes.setdefault(r.write_id, []).append(r[part])
        if not writes:
            return self.spark.createDataFrame([], spec.schema)
        columns = {f.name: f for f in [*spec.schema.fields, T.StructField(part, T.StringType()), T.StructField("write_id", T.StringType())]}
        rows = f"{self.path(spec.name)}/rows"
        stored = self.spark.read.schema(T.StructType(list(columns.values()))).option("basePath", rows).parquet(*[f"{rows}/write_id={w}" for w in writes])
        current = F.lit(False)
        for write_id, held in writes.items():
            current = current | ((F.col("write_id") == write_id) & F.col(part).isin(held))
        return stored.where(current).select(*spec.schema.names)

    def read_same_parts(self, name: str, rows: DataFrame) -> DataFrame:
        """The table's rows in the parts that ``rows`` fall in. No other files are read."""
        spec = TABLES[name]
        (part,) = spec.partition_by
        touched = rows.select(F.expr(DERIVED.get(part, part)).alias(part)).distinct()
        return self._read_parts(spec, self.parts(name).join(touched, part, "left_semi"))

    def write_parts(self, name: str, df: DataFrame, again: DataFrame | None = None) -> None:
        """Write the parts in ``df``, replacing any earlier copy of each and leaving other parts
        alone. ``again`` (a frame with the partition column) names all parts that are written
        again; those of which ``df`` has no rows lose their earlier copy."""
        spec = TABLES[name]
        (part,) = spec.partition_by
        write_id = f"w{uuid.uuid4().hex}"
        where = f"{self.path(name)}/rows/write_id={write_id}"
        self._prepare(spec, df).hint("rebalance", part).write.partitionBy(part).parquet(where)
        written = self.spark.read.schema(f"{part} string").parquet(where).distinct()
        written = materialize(written, "written-parts")
        replaced = written if again is None else written.unionByName(again.select(part))
        others = self.parts(name).join(replaced, part, "left_anti")
        self._list_parts(name, others.unionByName(written.withColumn("write_id", F.lit(write_id))))

    def _list_parts(self, name: str, parts: DataFrame) -> None:
        parts.coalesce(1).write.mode("errorifexists").parquet(self._next_version(name))

    def stage(self, name: str, df: DataFrame, batches: DataFrame | None = None) -> None:
        """Stage the batches in ``df``, replacing any earlier copy of each. ``batches`` (a frame
        with ``batch_id``) names all batches that are staged again."""
        self.write_parts(name, df, batches)

    def purge(self, name: str, batches: DataFrame) -> None:
        """Drop ``batches`` (a frame with ``batch_id``) from a staging table. Rows are neither
        read nor written."""
        self._list_parts(name, self.parts(name).join(batches.select("batch_id"), "batch_id", "left_anti"))

    def fact_days(self, name: str, days: DataFrame) -> DataFrame:
        """The fact's rows on the given days only (partition pruning)."""
        spec = TABLES[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], spec.schema)
        wanted = sorted({r[0] for r in days.distinct().collect() if r[0] is not None})
        df = self.spark.read.schema(self._storage_schema(spec)).parquet(self.path(name))
        return df.where(F.col("updated_date").isin(wanted)).select(*spec.schema.names)

    def init_dimension(self, name: str, rows: DataFrame) -> None:
        """Seed a dimension with already loaded members, once."""
        if not self.exists(name):
            self.replace(name, rows)


# ---- staging ----------------------------------------------------------------


def staged_bike_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns({"lat": round_coord("lat"), "lon": round_coord("lon")})


def staged_charger_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns({"lat": round_coord("lat"), "lon": round_coord("lon")})


def staged_road_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned road rows under the staging names. The segment id keeps its trailing spaces,
    as batches are validated with them; the merges remove them."""
    return cleaned.select(
        "street_name",
        "closure",
        "directions",
        F.col("disrupted_road_id").alias("disrupted_segment_id"),
        "disruption_id",
        *[round_coord(c).alias(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")],
        "severity",
        "category",
        F.col("sub_category").alias("subcategory"),
        "start_date_time",
        "end_date_time",
        "batch_id",
    )


def roads_from_staging(staged: DataFrame) -> DataFrame:
    """Staged road rows back under the cleaner's names, for validation and merging."""
    return staged.withColumnsRenamed({"disrupted_segment_id": "disrupted_road_id", "subcategory": "sub_category"})


# ---- loads ------------------------------------------------------------------


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadStopped(f"stopped after {step}")


@dataclass(frozen=True)
class Staged:
    """What a load works on: the verdict on every staged batch, and the accepted rows with
    ``load_order``, in which their batches count as loaded."""

    report: DataFrame
    accepted: DataFrame


def _staged(rows: DataFrame, report: DataFrame, order: DataFrame | None) -> Staged:
    report = materialize(report, "report")
    ok = accepted_rows(rows, report)
    ok = ok.withColumn("load_order", F.col("batch_id")) if order is None else ok.join(order, "batch_id")
    return Staged(report, materialize(ok, "accepted"))


def staged_bikes(wh: Warehouse, order: DataFrame | None = None) -> Staged:
    """The staged dock batches. ``order`` (batch_id, load_order as text) says in which order
    they are loaded, by default that of their ids."""
    rows = wh.read("staging_bike_points")
    return _staged(rows, validate_bike_batches(rows), order)


def staged_chargers(wh: Warehouse, order: DataFrame | None = None) -> Staged:
    rows = wh.read("staging_chargers")
    return _staged(rows, validate_charger_batches(rows), order)


def staged_roads(wh: Warehouse, order: DataFrame | None = None) -> Staged:
    rows = roads_from_staging(wh.read("staging_roads"))
    return _staged(rows, validate_road_batches(rows), order)


def load_bike_star(wh: Warehouse, stop_after: str | None = None, staged: Staged | None = None) -> DataFrame:
    """Validate staged dock batches, upsert the dock dimension, append unseen
    availability changes, purge loaded batches. Returns the validation report."""
    staged = staged or staged_bikes(wh)
    ok = staged.accepted
    dim = wh.replace("dim_bike_point", stars.upsert_dock_dimension(wh.read("dim_bike_point"), ok, "load_order"))
    _maybe_stop(stop_after, "dimension")
    fact = wh.fact_days("fct_bikes_availability_change", ok.select(F.to_date("updated_at")))
    wh.append("fct_bikes_availability_change", stars.new_bike_facts(fact, dim, ok, "load_order"))
    _maybe_stop(stop_after, "fact")
    wh.purge("staging_bike_points", staged.report.where("accepted"))
    return staged.report


def load_charger_star(wh: Warehouse, stop_after: str | None = None, staged: Staged | None = None) -> DataFrame:
    staged = staged or staged_chargers(wh)
    ok = staged.accepted
    stations = wh.replace("dim_charging_station", stars.upsert_station_dimension(wh.read("dim_charging_station"), ok, "load_order"))
    connectors = wh.replace("dim_connector", stars.upsert_connector_dimension(wh.read("dim_connector"), ok, "load_order"))
    _maybe_stop(stop_after, "dimension")
    fact = wh.fact_days("fct_connector_availability_change", ok.select(F.to_date("updated_at")))
    wh.append("fct_connector_availability_change", stars.new_connector_facts(fact, stations, connectors, ok, "load_order"))
    _maybe_stop(stop_after, "fact")
    wh.purge("staging_chargers", staged.report.where("accepted"))
    return staged.report


def load_road_star(wh: Warehouse, stop_after: str | None = None, staged: Staged | None = None) -> DataFrame:
    staged = staged or staged_roads(wh)
    ok = staged.accepted
    disruptions = wh.replace("dim_disruption", stars.upsert_disruption_dimension(wh.read("dim_disruption"), ok, "load_order"))
    segments = wh.replace("dim_street_segment", stars.upsert_segment_dimension(wh.read("dim_street_segment"), ok, "load_order"))
    closures = wh.replace("dim_closure_type", stars.insert_closure_kinds(wh.read("dim_closure_type"), ok, "load_order"))
    _maybe_stop(stop_after, "dimension")
    reported = ok.select(F.col("disruption_id").alias("source_id")).distinct()
    known = wh.read_same_parts("fct_disrupted_segment", disruptions.join(reported, "source_id", "left_semi").select(F.col("id").alias("disruption_id")))
    wh.write_parts("fct_disrupted_segment", stars.upsert_segment_facts(known, closures, disruptions, segments, ok, "load_order"))
    _maybe_stop(stop_after, "fact")
    wh.purge("staging_roads", staged.report.where("accepted"))
    return staged.report
