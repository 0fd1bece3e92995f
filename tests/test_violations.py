"""The rows behind a batch's violations, each with the rules it breaks."""

from snapstar.operators.quality import violating_rows


def test_reasons_of_each_row(spark):
    rows = [
        ("b1", 1, "north", "works"),
        ("b1", 2, "north", "event"),  # the same key with other attributes
        ("b1", 3, "south", "works"),
        ("b1", 3, "south", "works"),
        ("b2", 4, "north", "works"),
        ("b2", 5, "east", "far too long"),
        ("b2", 6, None, "works"),
        ("b2", 7, None, "event"),
    ]
    table = spark.createDataFrame(rows, "batch_id string, id int, area string, kind string")
    found = violating_rows(table, ["id"], {"kind": 8}, [(("area",), ("kind",), "ambiguous_areas")]).collect()
    reasons = {r["id"]: sorted(r["violations"]) for r in found}
    both = ["ambiguous_areas", "null"]
    assert reasons == {1: ["ambiguous_areas"], 2: ["ambiguous_areas"], 3: ["duplicate_key"], 5: ["too_long"], 6: both, 7: both}
    assert len(found) == 7 and found[0].__fields__ == [*table.columns, "violations"]
