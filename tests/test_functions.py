from datetime import datetime

from pyspark.sql import functions as F

from snapstar.functions import (
    after_first,
    batch_id_from_path,
    before_last,
    feed_from_uri,
    fraction_digits,
    haversine_m,
    parse_instant,
    round_coord,
    snake_case_column,
    staging_path,
    to_int_or_null,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


def test_batch_id_and_staging_path(spark):
    path = "bike_points/raw/2026-03-02/20260302T003000.json"
    assert one(spark, batch_id_from_path(F.lit(path))) == "260302T003000"
    assert one(spark, staging_path(F.lit(path))) == "bike_points/staging/2026-03-02/20260302T003000.csv"
    # Only the layer segment changes, even when another segment says "raw".
    crawl = "rawfeed/raw/2026-03-02/20260302T003000.json"
    assert one(spark, staging_path(F.lit(crawl))) == "rawfeed/staging/2026-03-02/20260302T003000.csv"
    assert one(spark, batch_id_from_path(F.lit("bike_points/raw/x.json"))) is None


def test_feed_from_uri(spark):
    assert one(spark, feed_from_uri(F.lit("store://transit-lake/roads/raw"))) == "roads"


def test_snake_case_rules(spark):
    names = {"NbEBikes": "nb_e_bikes", "ABCDef": "abc_def", "Dock2Gate": "dock2_gate", "lower": "lower"}
    assert {key: one(spark, snake_case_column(F.lit(key))) for key in names} == names


def test_declared_columns_follow_the_rule(spark):
    from snapstar.plans.feeds import KEY_COLUMNS

    assert {key: one(spark, snake_case_column(F.lit(key))) for key in KEY_COLUMNS} == KEY_COLUMNS


def test_connector_text_rules(spark):
    assert one(spark, after_first(F.lit("VoltRow_VR-QK9-12"))) == "QK9-12"
    assert one(spark, after_first(F.lit("none"))) is None
    assert one(spark, before_last(F.lit("A Connector B Connector 4"))) == "A Connector B"
    assert one(spark, before_last(F.lit("Connectors 4"))) == "Connectors 4"


def test_integer_text(spark):
    assert one(spark, to_int_or_null(F.lit(" 22 "))) == 22
    assert one(spark, to_int_or_null(F.lit("7.4"))) is None
    assert one(spark, to_int_or_null(F.lit(""))) is None
    assert one(spark, to_int_or_null(F.lit("40000"))) == 40000


def test_instants_compare_after_parsing(spark):
    short, long_ = "2026-03-01T10:00:03.5Z", "2026-03-01T10:00:03.55Z"
    assert one(spark, parse_instant(F.lit(long_))) > one(spark, parse_instant(F.lit(short)))
    assert one(spark, parse_instant(F.lit("2026-03-01T10:00:03+01:00"))) == datetime(2026, 3, 1, 9, 0, 3)
    assert one(spark, parse_instant(F.lit("2026-03-01T10:00:03-05"))) == datetime(2026, 3, 1, 15, 0, 3)
    assert one(spark, parse_instant(F.lit("2026-03-01"))) is None
    assert one(spark, parse_instant(F.lit("junk"))) is None
    assert one(spark, fraction_digits(F.lit(long_))) == 2
    assert one(spark, fraction_digits(F.lit("2026-03-01T10:00:03Z"))) == 0


def test_coordinates(spark):
    assert str(one(spark, round_coord(F.lit(-0.123455).cast("double")))) == "-0.12346"
    d = one(spark, haversine_m(F.lit(51.5), F.lit(-0.1), F.lit(51.5), F.lit(-0.1)))
    assert d == 0.0
    # One degree of latitude on the mean sphere.
    d = one(spark, haversine_m(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)))
    assert abs(d - 111195.08) < 0.1


def test_strict_instant_pattern(spark):
    from snapstar.functions.timeparse import parse_instant_strict

    assert one(spark, parse_instant_strict(F.lit("2026-03-01T10:00:03.123456Z"))) == datetime(2026, 3, 1, 10, 0, 3, 123456)
    assert one(spark, parse_instant_strict(F.lit("2026-03-01T10:00:03.1234567Z"))) is None
    assert one(spark, parse_instant_strict(F.lit("2026-03-01T10:00:03"))) is None
