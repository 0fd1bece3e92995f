from datetime import datetime

from snapstar.operators.reshape import latest_modified
from snapstar.operators.snapshots import tag_batch
from snapstar.plans.cleaning import clean_bike_points, clean_chargers, clean_roads, quarantined_batches
from snapstar.plans.validation import validate_bike_batches, validate_charger_batches

from helpers import place, places_df, prop, road, roads_df

P1 = "bike_points/raw/2026-03-02/20260302T000000.json"
P2 = "bike_points/raw/2026-03-02/20260302T003000.json"
COUNTS = [("NbBikes", "5"), ("NbDocks", "20"), ("NbEBikes", "2"), ("NbEmptyDocks", "15"), ("NbStandardBikes", "3")]


def dock_props(**over):
    values = dict(COUNTS)
    values.update(over)
    return [prop(k, v) for k, v in values.items()]


def by_id(rows):
    return {r["bike_point_id"]: r for r in rows}


def test_bike_cleaner_keeps_names_as_they_are(spark):
    name = "Kestrel  Wharf (Söder) "
    rows = [place(P1, 4, "BikePoints_815", name, 51.47, 0.02, dock_props(NbBikes="11", NbDocks="31"))]
    [r] = clean_bike_points(places_df(spark, rows)).collect()
    assert (r["bike_point_id"], r["common_name"], r["batch_id"]) == (815, name, "260302T000000")
    assert (r["nb_bikes"], r["nb_docks"], r["nb_e_bikes"]) == (11, 31, 2)


def test_first_non_null_value_and_latest_modified(spark):
    others = [prop(k, v, "2026-02-27T23:59:58Z") for k, v in COUNTS if k != "NbDocks"]
    repeated = [prop("NbDocks", None), prop("NbDocks", "18"), prop("NbDocks", "27")]
    # The latest instant stands on a key that is not kept, with the shorter fraction.
    unkept = [prop("Locked", "false", "2026-03-01T18:40:07.061Z"), prop("Temporary", "false", "2026-03-01T18:40:07.3Z")]
    [r] = clean_bike_points(places_df(spark, [place(P1, 0, "BikePoints_9", "Dock", 51.5, -0.1, others + repeated + unkept)])).collect()
    assert r["nb_docks"] == 18
    assert r["updated_at"] == datetime(2026, 3, 1, 18, 40, 7, 300000)


def test_dropped_entities_and_blank_counts(spark):
    rows = [
        place(P1, 0, "BikePoints_1", "Dock", None, -0.1, dock_props()),  # no latitude
        place(P1, 1, "BikePoints_2", "Dock two", 51.5, -0.1, []),  # no properties
        place(P1, 2, "BikePoints_3", "Dock three", 51.5, -0.1, dock_props(NbEBikes="")),
        place(P1, 3, None, "No id", 51.5, -0.1, dock_props()),
    ]
    out = by_id(clean_bike_points(places_df(spark, rows)).collect())
    assert set(out) == {3}
    assert out[3]["nb_e_bikes"] is None
    report = validate_bike_batches(clean_bike_points(places_df(spark, rows))).collect()[0]
    assert report["null_violations"] == 1 and not report["accepted"]


def test_bad_count_quarantines_whole_batch(spark):
    rows = [
        place(P1, 0, "BikePoints_1", "Dock", 51.5, -0.1, dock_props(NbBikes="many")),
        place(P1, 1, "BikePoints_2", "Dock", 51.5, -0.1, dock_props()),
        place(P2, 0, "BikePoints_1", "Dock", 51.5, -0.1, dock_props(NbBikes="40000")),
    ]
    polls = places_df(spark, rows)
    out = clean_bike_points(polls).collect()
    assert [(r["batch_id"], r["nb_bikes"]) for r in out] == [("260302T003000", 40000)]
    assert [r["batch_id"] for r in quarantined_batches(polls, "bike_points").collect()] == ["260302T000000"]


def test_relanded_file_and_renamed_duplicate(spark):
    rows = [
        place(P1, 0, "BikePoints_1", "Dock", 51.5, -0.1, dock_props()),
        place(P1, 0, "BikePoints_1", "Dock", 51.5, -0.1, dock_props()),  # re-landed copy
        place(P1, 1, "BikePoints_1", "Dock  renamed", 51.5, -0.1, dock_props()),
    ]
    cleaned = clean_bike_points(places_df(spark, rows))
    assert cleaned.count() == 2
    report = validate_bike_batches(cleaned).collect()[0]
    assert report["key_violations"] == 1 and not report["accepted"]


def connector(pos, number, power, **modified):
    """A connector of the made-up station QK9, whose address holds the word Connector."""
    values = {"ParentStation": "ChargePointVR-QK9", "Status": "Charging", "ConnectorType": "Type 2", "Power": power, "LastUpdated": "-"}
    props = [prop(k, v, modified.get(k, "2026-02-20T00:00:00Z")) for k, v in values.items()]
    path = "chargers/raw/2026-03-02/20260302T000000.json"
    return place(path, pos, f"VoltRow_ChargePointVR-QK9-{number}", f"Connector Yard 5 Station QK9 Connector {number}", 51.6, 0.1, props)


def test_charger_ids_names_units_and_instants(spark):
    rows = [connector(0, 12, "150 kW", Status="2026-03-01T05:00:00.9Z", LastUpdated="2026-03-01T05:00:01Z"), connector(1, 2, "7kW")]
    found = {r["connector_id"]: r for r in clean_chargers(places_df(spark, rows)).collect()}
    assert {i: r["power_kw"] for i, r in found.items()} == {"QK9-12": 150, "QK9-2": 7}
    assert {r["station_name"] for r in found.values()} == {"Connector Yard 5 Station QK9"}
    assert found["QK9-12"]["updated_at"] == datetime(2026, 3, 1, 5, 0, 1)


def test_fractional_power_quarantines_the_batch(spark):
    assert clean_chargers(places_df(spark, [connector(0, 1, "22kW"), connector(1, 2, "3.6kW")])).count() == 0


def test_station_ambiguity(spark):
    path = "chargers/raw/2026-03-02/20260302T000000.json"

    def conn(pos, n, lat):
        props = [prop("ParentStation", "CP-S1"), prop("Status", "Available"), prop("ConnectorType", "CCS"), prop("Power", "22kW")]
        return place(path, pos, f"P_CP-S1-{n}", f"High Road Station S1 Connector {n}", lat, -0.1, props)

    report = validate_charger_batches(clean_chargers(places_df(spark, [conn(0, 1, 51.5), conn(1, 2, 51.501)]))).collect()[0]
    assert report["ambiguous_stations"] == 1 and not report["accepted"]


def test_road_ids_of_both_spellings_and_repeated_records(spark):
    path = "roads/raw/2026-03-11/20260311T000000.json"

    def record(pos, column, number):
        return road(path, pos, **{column: f"TIMS-{number:012d}"}, disruption_id="TIMS-88", closure="Open", start_date_time="2026-02-11T22:15:00+01")

    old, new = record(0, "distrupted_street_id", 5), record(1, "disrupted_street_id", 6)
    listed_again = record(7, "distrupted_street_id", 5)  # a row of its own, unlike a re-landed copy
    found = clean_roads(roads_df(spark, [old, new, new, listed_again])).collect()
    assert sorted(r["disrupted_road_id"] for r in found) == ["TIMS-000000000005"] * 2 + ["TIMS-000000000006"]
    assert {(r["disruption_id"], r["start_date_time"], r["end_date_time"]) for r in found} == {(88, datetime(2026, 2, 11, 21, 15), None)}


def test_an_entity_counts_if_none_of_its_times_can_be_read(spark):
    path = "bike_points/raw/2026-03-02/20260302T000000.json"
    rows = [place(path, 1, "BikePoints_1", "A", 51.5, -0.1, [prop("NbBikes", "1", "soon")]), place(path, 2, "BikePoints_2", "B", 51.5, -0.1, [prop("NbBikes", "1", None)])]
    found = latest_modified(tag_batch(places_df(spark, rows))).collect()
    assert [(r.id, r.updated_at, r.n_properties) for r in found] == [("BikePoints_1", None, 1)]
