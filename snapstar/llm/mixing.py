"""Mix sources to target weights by Pareto order sampling.

Every source gets a share of the words by its weight, but no more than MOST_REPEATS
times its own words; what it can't take goes to the others by weight. If a source must
give 2.4 times its words, each of its documents is certain to be taken twice, and a
sample with inclusion probability 0.4 decides which are taken a third time: documents
are ranked by the odds of a random number divided by the odds of inclusion, and taken in
this order until the source's words are reached. The random numbers derive from a seed
and the row itself, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.sources.storage import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Parts of the order of ranks; only in the one where a source's sample ends are rows sorted.
RANGES = 1024


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)``: words to take from each
    source. Sources take the weights in turn, in code point order with null last.

    The windows without a key run over one row for each source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int")))
    # In order of the level at which they are full, sources fill up one by one.
    full = MOST_REPEATS * F.col("source_size") / F.col("weight")
    order = Window.orderBy("full", F.asc_nulls_last("source"))
    before, after, everywhere = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    taken = F.coalesce(F.sum(MOST_REPEATS * F.col("source_size")).over(before), F.lit(0))
    level = (F.sum("source_size").over(everywhere) - taken) / F.sum("weight").over(after)
    levels = totals.withColumn("full", full).withColumn("level", level)
    final = F.first(F.when(F.col("full") > F.col("level"), F.col("level")), ignorenulls=True).over(everywhere)
    target = F.least(MOST_REPEATS * F.col("source_size").cast("double"), F.coalesce(final * F.col("weight"), F.lit(float("inf"))))
    return levels.select("source", "source_size", target.alias("target"))


def count_words(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, keep: list[str], seed: int = 17, weight: Column | None = None) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` as struct ``row``, with ``size``,
    ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A null source is a source of its
    own. Texts without words have size 0, and taking them changes no sum. ``weight`` is a
    whole number above 0 made of ``size`` and ``row``: a row's chance to be taken once more
    than is certain is in proportion to it. By default all rows of a source have the same
    chance. Rows that are equal are taken equally often. All rows are returned.

    Only a few numbers of each row are sorted to find where the sample of each source
    ends; the rows themselves are then compared with that where they are.
    """
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    sized = docs.select(F.struct(*keep).alias("row"), "source", count_words(F.col("text")).alias("size"), chance.alias("chance"))
    sized = sized.withColumn("weight", F.lit(1) if weight is None else weight.cast("long"))
    plan = materialize(_sample_ends(materialize(sized.select("source", "size", "chance", "weight"), "sizes")), "mix-plan")
    rows = _with_ranks(sized, plan)
    sampled = (F.col("part") < F.col("last_part")) | ((F.col("part") == F.col("last_part")) & (F.col("rank") <= F.col("last_rank")))
    return rows.select("row", "size", "source_size", "target", (F.col("certain") + F.coalesce(sampled, F.lit(False)).cast("long")).alias("copies"))


def _with_ranks(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their sources' columns of ``plan``, their rank in the Pareto order, null
    where no row is sampled, and the part of the order that it lies in."""
    rows = rows.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    inclusion = F.least(F.col("inclusion") * F.col("weight") / F.col("usual_weight"), F.lit(1 - 1e-9))
    odds = F.col("chance") / (1 - F.col("chance")) * (1 - inclusion) / inclusion
    rows = rows.withColumn("rank", F.when(F.col("inclusion") > 0, odds))
    return rows.withColumn("part", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))


def _sample_ends(sized: DataFrame) -> DataFrame:
    """One row for each source: how many copies of every row are certain, and the part and
    rank up to which rows are taken once more, so that the source's words are reached."""
    targets = source_targets(sized)
    weights = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("weight")).alias("weights")).withColumnRenamed("source", "s")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.join(weights, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("certain", F.floor(ratio))
    plan = plan.withColumn("inclusion", ratio - F.col("certain")).withColumn("usual_weight", F.try_divide("weights", "source_size")).drop("weights")
    plan = materialize(plan.withColumn("wanted", F.col("inclusion") * F.col("source_size")), "targets")
    ranked = _with_ranks(sized, plan).where("rank is not null")

    # The part in which the wanted words are reached: one small row for each source and part.
    parts = ranked.groupBy("source", "part", "wanted").agg(F.sum("size").alias("words"))
    until = Window.partitionBy("source").orderBy("part")
    parts = parts.withColumn("earlier", F.sum("words").over(until) - F.col("words"))
    last = parts.where("earlier < wanted and earlier + words >= wanted").select(F.col("source").alias("s"), F.col("part").alias("last_part"), "earlier")
    here = ranked.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("last_part")))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("earlier") + F.coalesce(before, F.lit(0)) + F.col("size") / 2
    inside = here.withColumn("middle", middle).groupBy("source", "last_part").agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))).alias("last_rank"))
    inside = inside.select(F.col("source").alias("s"), "last_part", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank"))
    plan = plan.join(inside, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "wanted")
    # Rounding can put the end behind the last row.
    return plan.withColumn("last_part", F.coalesce("last_part", F.lit(RANGES + 1)))


def by_length() -> Column:
    """Long texts are likelier to be taken, by the square root of their words."""
    return F.ceil(F.sqrt(F.col("size") + 1))


def take_mix(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    mixed = mix_sources(docs, docs.columns, weight=weight).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def report_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken from it."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"], weight=by_length())
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
