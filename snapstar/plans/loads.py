"""Jobs that write: landing payloads, staging cleaned batches and loading
the three stars, each in its own fresh folder under the shared folder.

Each job returns its result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapstar.operators.keys import assign_dense_ids
from snapstar.operators.snapshots import tag_batch
from snapstar.plans import warehouse as W
from snapstar.plans.cleaning import clean_bike_points, clean_chargers, clean_roads
from snapstar.plans.inputs import cleaned_bikes, cleaned_chargers, cleaned_roads
from snapstar.plans.validation import accepted_rows, validate_bike_batches
from snapstar.session import fresh_dir
from snapstar.sources.payloads import SOURCE_PLACE, land_payloads, parse_payloads, place_as_source, to_payloads, write_payloads
from snapstar.sources.staging_csv import export_csv, read_csv_positional
from snapstar.sources.tables import read_table
from snapstar.sources.storage import materialize

POLL_TABLES = {"bike_points": "dock_polls", "chargers": "connector_polls", "roads": "road_polls"}


# ---- landing ------------------------------------------------------------------


def raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot file of the three feeds as one JSON payload."""
    out = None
    for table in POLL_TABLES.values():
        rows = read_table(spark, root, table)
        element = F.struct(*[F.col(c) for c in rows.columns])
        files = tag_batch(to_payloads(rows, element))
        out = files if out is None else out.unionByName(files)
    return out.select("feed", "batch_id", "snapshot_path", "n_elements", "payload")


def land_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Land every snapshot file's payload, then land them all again: the
    second landing replaces the first, batch by batch."""
    where = fresh_dir(spark, "landing")
    rendered, ready = raw_payloads(spark, root), fresh_dir(spark, "payloads")
    write_payloads(rendered).parquet(ready)
    payloads = spark.read.schema(rendered.schema).parquet(ready)
    land_payloads(payloads, where)
    land_payloads(payloads, where)
    landed = spark.read.schema(
        "snapshot_path string, n_elements long, payload string, feed string, batch_id string"
    ).parquet(where)
    return landed.select("feed", "batch_id", "snapshot_path", "n_elements", "payload")


def json_roundtrip_docks(spark: SparkSession, root: str) -> DataFrame:
    """Dock files rendered as source-named JSON arrays, stored, and parsed
    back with the declared source schema."""
    where = fresh_dir(spark, "dock-json")
    write_payloads(to_payloads(read_table(spark, root, "dock_polls"), place_as_source())).parquet(where)
    stored = spark.read.schema("snapshot_path string, payload string, n_elements long").parquet(where)
    parsed = parse_payloads(stored, SOURCE_PLACE)
    return parsed.select(
        "snapshot_path",
        "position",
        "id",
        F.col("commonName").alias("common_name"),
        "lat",
        "lon",
        F.size("additionalProperties").cast("int").alias("n_properties"),
    )


# ---- staging ------------------------------------------------------------------


def _warehouse(spark: SparkSession, label: str) -> W.Warehouse:
    return W.Warehouse(spark, fresh_dir(spark, label))


def stage_bike_points(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned dock rows twice (the second run replaces each batch),
    export staging as CSV and read it back by position."""
    wh = _warehouse(spark, "stage-bikes")
    rows = materialize(W.staged_bike_rows(clean_bike_points(read_table(spark, root, "dock_polls"))), "cleaned")
    wh.stage("staging_bike_points", rows)
    wh.stage("staging_bike_points", rows)
    staged = wh.read("staging_bike_points")
    csv_dir = f"{wh.root}/export/staging_bike_points"
    export_csv(staged, csv_dir)
    return read_csv_positional(spark, csv_dir, W.STAGING_BIKE_POINTS)


def stage_chargers(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned connector rows twice (the second run replaces each batch)
    and return the staging table: coordinates stored as decimal(8,5)."""
    wh = _warehouse(spark, "stage-chargers")
    rows = materialize(W.staged_charger_rows(clean_chargers(read_table(spark, root, "connector_polls"))), "cleaned")
    wh.stage("staging_chargers", rows)
    wh.stage("staging_chargers", rows)
    return wh.read("staging_chargers")


def stage_roads(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned road rows twice under the staging column names (segment id
    right-trimmed, coordinates as decimal(8,5)) and return the staging table."""
    wh = _warehouse(spark, "stage-roads")
    rows = materialize(W.staged_road_rows(clean_roads(read_table(spark, root, "road_polls"))), "cleaned")
    wh.stage("staging_roads", rows)
    wh.stage("staging_roads", rows)
    return wh.read("staging_roads").withColumn("disrupted_segment_id", F.rtrim("disrupted_segment_id"))


# ---- loads --------------------------------------------------------------------


def bike_warehouse(spark: SparkSession, root: str, label: str = "bike-star") -> W.Warehouse:
    """A warehouse seeded with the loaded dock registry and every cleaned dock
    batch staged."""
    wh = _warehouse(spark, label)
    wh.init_dimension("dim_bike_point", read_table(spark, root, "dock_registry"))
    wh.stage("staging_bike_points", W.staged_bike_rows(cleaned_bikes(spark, root)))
    return wh


def charger_warehouse(spark: SparkSession, root: str, label: str = "charger-star") -> W.Warehouse:
    wh = _warehouse(spark, label)
    wh.stage("staging_chargers", W.staged_charger_rows(cleaned_chargers(spark, root)))
    return wh


def road_warehouse(spark: SparkSession, root: str, label: str = "road-star") -> W.Warehouse:
    wh = _warehouse(spark, label)
    wh.init_dimension("dim_closure_type", read_table(spark, root, "closure_kinds"))
    wh.stage("staging_roads", W.staged_road_rows(cleaned_roads(spark, root)))
    return wh


def load_bike_star(spark: SparkSession, root: str) -> DataFrame:
    """Stage every cleaned dock batch, load the accepted ones into the bike star
    (dimension first, then new availability changes, then purge) and return
    the availability fact."""
    wh = bike_warehouse(spark, root)
    W.load_bike_star(wh)
    return wh.read("fct_bikes_availability_change")


def load_charger_star(spark: SparkSession, root: str) -> DataFrame:
    """Stage every cleaned connector batch, load the accepted ones into the
    charger star (station and connector dimensions, then new status changes,
    then purge) and return the status fact."""
    wh = charger_warehouse(spark, root)
    W.load_charger_star(wh)
    return wh.read("fct_connector_availability_change")


def load_road_star(spark: SparkSession, root: str) -> DataFrame:
    """Stage every cleaned road batch, load the accepted ones into the road star
    (disruption, segment and closure-type dimensions, then the upserted
    disrupted-segment fact, then purge) and return the fact."""
    wh = road_warehouse(spark, root)
    W.load_road_star(wh)
    return wh.read("fct_disrupted_segment")


def load_all(spark: SparkSession, root: str, label: str = "warehouse") -> W.Warehouse:
    """Stage and load all three feeds into one warehouse."""
    wh = _warehouse(spark, label)
    wh.init_dimension("dim_bike_point", read_table(spark, root, "dock_registry"))
    wh.init_dimension("dim_closure_type", read_table(spark, root, "closure_kinds"))
    wh.stage("staging_bike_points", W.staged_bike_rows(cleaned_bikes(spark, root)))
    wh.stage("staging_chargers", W.staged_charger_rows(cleaned_chargers(spark, root)))
    wh.stage("staging_roads", W.staged_road_rows(cleaned_roads(spark, root)))
    W.load_bike_star(wh)
    W.load_charger_star(wh)
    W.load_road_star(wh)
    return wh


def purge_loaded_batches(spark: SparkSession, root: str) -> DataFrame:
    """What stays in staging after loading all three feeds."""
    wh = load_all(spark, root, "purge")
    left = [
        wh.read(table).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("feed", F.lit(feed))
        for feed, table in (
            ("bike_points", "staging_bike_points"),
            ("chargers", "staging_chargers"),
            ("roads", "staging_roads"),
        )
    ]
    return left[0].unionByName(left[1]).unionByName(left[2]).select("feed", "batch_id", "n_rows")


def replay_bike_load(spark: SparkSession, root: str) -> DataFrame:
    """Load docks, stopping once between the dimension and fact writes; rerun
    to completion; then restage every batch and load again."""
    wh = bike_warehouse(spark, root, "replay")
    try:
        W.load_bike_star(wh, stop_after="dimension")
    except W.LoadStopped:
        pass
    W.load_bike_star(wh)
    wh.stage("staging_bike_points", W.staged_bike_rows(cleaned_bikes(spark, root)))
    W.load_bike_star(wh)
    return wh.read("fct_bikes_availability_change")


def load_late_older_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load the newer half of accepted dock batches, then the older half as
    a late backfill; return the dock dimension."""
    cleaned = cleaned_bikes(spark, root)
    ok = accepted_rows(cleaned, validate_bike_batches(cleaned))
    # Rank the distinct batch ids (distributed), then split at ceil(n / 2):
    # the first half, rounded up, is the older one.
    ranked = assign_dense_ids(ok.select("batch_id").distinct(), ["batch_id"], id_col="_rank")
    n_batches = ranked.count()
    older = (n_batches + 1) // 2
    halves = ranked.select("batch_id", F.when(F.col("_rank") <= older, 1).otherwise(2).alias("_half"))
    tagged = materialize(ok.join(halves, "batch_id"), "loads")
    wh = _warehouse(spark, "late-backfill")
    wh.init_dimension("dim_bike_point", read_table(spark, root, "dock_registry"))
    for half in (2, 1):
        wh.stage("staging_bike_points", W.staged_bike_rows(tagged.where(F.col("_half") == half).drop("_half")))
        W.load_bike_star(wh)
    return wh.read("dim_bike_point")


def create_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare all twelve warehouse tables, load the three feeds into them,
    and describe each column: type, NOT NULL, keys, references, length limit, rows."""
    wh = load_all(spark, root, "declared")
    for name in W.TABLES:
        wh.create(name)
    rows = []
    counts = {}
    for name in W.TABLES:
        counts[name] = wh.read(name).count()
    for name, spec in W.TABLES.items():
        for pos, f in enumerate(spec.schema.fields, start=1):
            rows.append(
                (
                    name,
                    spec.kind,
                    pos,
                    f.name,
                    f.dataType.simpleString(),
                    spec.not_null,
                    f.name in spec.primary_key,
                    f.name in spec.unique,
                    spec.foreign_keys.get(f.name),
                    spec.lengths.get(f.name),
                    f.name in spec.partition_by,
                    counts[name],
                )
            )
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("not_null", T.BooleanType()),
            T.StructField("primary_key", T.BooleanType()),
            T.StructField("unique_key", T.BooleanType()),
            T.StructField("references", T.StringType()),
            T.StructField("max_length", T.IntegerType()),
            T.StructField("partition_column", T.BooleanType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


