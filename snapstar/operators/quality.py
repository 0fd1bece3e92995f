"""Warehouse constraints as data-quality checks.

Each check returns counts per batch (or the violating rows) instead of
failing, so a load can decide per batch and keep the violations as a
quarantine output. All counts are partial aggregates keyed by batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_or_blank(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of ``columns`` is null, or '' for text columns (the
    staging load reads an empty field as null)."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    tests = []
    for c in columns:
        test = F.col(c).isNull()
        if isinstance(types[c], T.StringType):
            test = test | (F.col(c) == "")
        tests.append(test)
    return F.coalesce(F.greatest(*tests), F.lit(False)) if len(tests) > 1 else tests[0]


def too_long(limits: Mapping[str, int]) -> Column:
    """True when a text column exceeds its length once trailing spaces are removed."""
    tests = [F.coalesce(F.char_length(F.rtrim(F.col(c))) > n, F.lit(False)) for c, n in limits.items()]
    return F.greatest(*tests) if len(tests) > 1 else tests[0]


def duplicate_keys(df: DataFrame, key: Sequence[str], batch: str = "batch_id") -> DataFrame:
    """Per batch: how many key values are held by more than one row."""
    return (
        df.groupBy(batch, *key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(batch)
        .agg(F.count(F.lit(1)).alias("key_violations"))
    )


def ambiguous_members(
    df: DataFrame, key: Sequence[str], attrs: Sequence[Column | str], name: str, batch: str = "batch_id"
) -> DataFrame:
    """Per batch: key values with more than one distinct attribute tuple, so a
    dimension upsert from that batch would be ambiguous."""
    tuples = df.select(batch, *key, F.struct(*attrs).alias("_t")).distinct()
    return (
        tuples.groupBy(batch, *key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(batch)
        .agg(F.count(F.lit(1)).alias(name))
    )


def batch_report(
    df: DataFrame,
    key: Sequence[str],
    limits: Mapping[str, int],
    ambiguity: Sequence[tuple[Sequence[str], Sequence[Column | str], str]] = (),
    batch: str = "batch_id",
) -> DataFrame:
    """One row per batch with its row count, constraint violation counts and
    whether it may load (every count zero)."""
    checked = [c for c in df.columns]
    base = df.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(null_or_blank(df, checked)).alias("null_violations"),
        F.count_if(too_long(limits)).alias("length_violations"),
    )
    report = base.join(duplicate_keys(df, key, batch), batch, "left")
    names = []
    for amb_key, amb_attrs, amb_name in ambiguity:
        report = report.join(ambiguous_members(df, amb_key, amb_attrs, amb_name, batch), batch, "left")
        names.append(amb_name)
    counts = ["null_violations", "key_violations", "length_violations", *names]
    report = report.fillna(0, subset=["key_violations", *names])
    accepted = F.lit(True)
    for c in counts:
        accepted = accepted & (F.col(c) == 0)
    return report.select(
        batch, "n_rows", *[F.col(c).cast("long").alias(c) for c in counts], accepted.alias("accepted")
    )


def with_violations(
    df: DataFrame,
    key: Sequence[str],
    limits: Mapping[str, int],
    ambiguity: Sequence[tuple[Sequence[str], Sequence[Column | str], str]] = (),
    batch: str = "batch_id",
) -> DataFrame:
    """``df`` with ``violations``, the list of rules that each row breaks."""
    from pyspark.sql import Window

    checked = list(df.columns)
    by_key = Window.partitionBy(batch, *key)
    flagged = df.withColumns(
        {
            "_null": null_or_blank(df, checked),
            "_long": too_long(limits),
            "_dup": F.count(F.lit(1)).over(by_key) > 1,
        }
    )
    reasons = [
        F.when(F.col("_null"), F.lit("null")),
        F.when(F.col("_dup"), F.lit("duplicate_key")),
        F.when(F.col("_long"), F.lit("too_long")),
    ]
    for amb_key, amb_attrs, amb_name in ambiguity:
        # One key may hold a large part of a batch, so its rows are joined to the few
        # ambiguous keys instead of meeting in a window.
        place, attrs = [batch, *amb_key], F.struct(*amb_attrs)
        found = df.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(place)]).agg((F.min(attrs) < F.max(attrs)).alias(f"_{amb_name}"))
        same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(place)]
        flagged = flagged.join(found.where(f"_{amb_name}"), same, "left").drop(*[f"_k{i}" for i in range(len(place))])
        reasons.append(F.when(F.col(f"_{amb_name}"), F.lit(amb_name)))
    flagged = flagged.withColumn("violations", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return flagged.select(*checked, "violations")


def violating_rows(df: DataFrame, *constraints, **options) -> DataFrame:
    """The rows that break a rule, of those that :func:`with_violations` judges: a quarantine
    table to inspect rejected batches."""
    return with_violations(df, *constraints, **options).where(F.size("violations") > 0)


def missing_references(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str = "id") -> DataFrame:
    """Fact rows whose foreign key has no dimension member."""
    return fact.join(dim.select(F.col(dim_key).alias(fk)), fk, "left_anti")


def schema_drift(
    elements: DataFrame, declared: Sequence[str], group: Sequence[str] = ("feed", "batch_id")
) -> DataFrame:
    """Property keys a batch adds beyond ``declared`` ('unknown'), and declared
    keys absent from every element of a batch that has elements ('missing').

    ``elements`` holds one row per distinct element; ``n_elements`` counts the
    elements holding the key (0 for missing keys).
    """
    group = list(group)
    declared_arr = F.array(*[F.lit(k) for k in declared])
    keys = elements.select(
        *group,
        F.explode(F.array_distinct(F.filter(F.transform("additional_properties", lambda p: p["key"]), lambda k: k.isNotNull()))).alias("key"),
    )
    seen = keys.groupBy(*group, "key").agg(F.count(F.lit(1)).alias("n_elements"))
    unknown = seen.where(~F.array_contains(declared_arr, F.col("key"))).withColumn("kind", F.lit("unknown"))
    batches = elements.select(*group).distinct()
    expected = batches.select(*group, F.explode(declared_arr).alias("key"))
    missing = (
        expected.join(seen.select(*group, "key"), [*group, "key"], "left_anti")
        .withColumn("kind", F.lit("missing"))
        .withColumn("n_elements", F.lit(0).cast("long"))
    )
    cols = [*group, "key", "kind", "n_elements"]
    return unknown.select(*cols).unionByName(missing.select(*cols))
