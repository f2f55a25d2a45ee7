"""Sweeps over interval ends and over thresholds: overlaps and what-ifs without a row per second or value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.operators.frames import with_present
from dwellspark.operators.rules import needs, phase
from dwellspark.sources.rule_sets import Rule

SWEPT_TESTS = ("cold", "hot", "cw")


def edges(intervals: DataFrame, keys: list[str], *kept: str) -> DataFrame:
    """Two rows for each interval [s, e]: x = s with change 1, and x = e + 1 with change -1."""
    ends = F.array(F.struct(F.col("s").alias("x"), F.lit(1).alias("change")),
                   F.struct((F.col("e") + 1).alias("x"), F.lit(-1).alias("change")))
    return intervals.select(*keys, *kept, F.explode(ends).alias("edge")).select(*keys, *kept, "edge.*")


def overlap_seconds(intervals: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """run_id, rule_a, rule_b, seconds: how long the two rules of each pair hold at once in a run.

    One sweep over the ends of a run's intervals counts, for each rule of `pairs`, how many of its
    intervals are open.
    """
    names = sorted({rule for pair in pairs for rule in pair})
    changes = edges(intervals.where(F.col("rule_id").isin(names)), ["run_id"], "rule_id").groupBy("run_id", "x").agg(
        *[F.sum(F.when(F.col("rule_id") == rule, F.col("change")).otherwise(0)).alias(f"c{n}") for n, rule in enumerate(names)])
    order = Window.partitionBy("run_id").orderBy("x")
    held = {rule: F.sum(f"c{n}").over(order) > 0 for n, rule in enumerate(names)}
    swept = changes.select("run_id", (F.lead("x").over(order) - F.col("x")).alias("seconds"), F.array_compact(F.array(
        *[F.when(held[a] & held[b], F.struct(F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"))) for a, b in pairs])).alias("both"))
    return swept.select("run_id", "seconds", F.explode("both").alias("pair")) \
        .groupBy("run_id", "pair.rule_a", "pair.rule_b").agg(F.sum("seconds").alias("seconds"))


def _unflagged(rule: Rule, steps: int, per_unit: int) -> Column:
    """How many of the thresholds k / per_unit, in order of rising sensitivity, leave a row unflagged."""
    cold = rule.spec.test == "cold"
    reading = F.col("cw_cv") if rule.spec.test == "cw" else (F.least if cold else F.greatest)("temp1", "temp2")
    beyond = steps / per_unit + 1.0
    reading = F.when(reading.isNull(), F.lit(beyond if cold else -1.0)) \
        .otherwise(F.greatest(F.lit(-1.0), F.least(reading, F.lit(beyond))))        # a missing one flags nothing
    base = F.floor(reading * per_unit)
    # Thresholds at most the reading (cold), or below it: all before `base`, and perhaps the next two.
    near = [(base + n) / per_unit for n in (0, 1)]
    count = base + sum((x <= reading if cold else x < reading).cast("int") for x in near)
    count = F.greatest(F.lit(0), F.least(count, F.lit(steps)))
    return (count if cold else steps - count).cast("int")


def threshold_sweep(segments: DataFrame, rule_list: list[Rule], steps: int, per_unit: int) -> DataFrame:
    """rule_id, k, threshold, runs, episodes and seconds of each rule with k / per_unit as its threshold.

    A row that one threshold flags is flagged by all more sensitive ones. So each row adds its seconds at
    the first threshold that flags it, and an episode from there up to the threshold that also flags the
    row before; running sums over the thresholds give all results at once.
    """
    rule_list = [r for r in rule_list if r.spec.test in SWEPT_TESTS]
    spark = segments.sparkSession
    if not rule_list:
        return spark.createDataFrame([], "rule_id string, k int, threshold double, runs bigint, episodes bigint, seconds bigint")
    found = F.array(*[F.when(needs(r) & phase(r) & (F.col("valve") == F.lit(r.text("pv"))), F.struct(
        F.lit(r.rule_id).alias("rule_id"), _unflagged(r, steps, per_unit).alias("at"))) for r in rule_list])
    rows = with_present(segments).select("run_id", "day", "s", "e", F.explode(F.array_compact(found)).alias("f")) \
        .select("run_id", "day", "s", "e", "f.*").where(F.col("at") < steps)
    order = Window.partitionBy("run_id", "day", "rule_id").orderBy("s")
    before = F.when(F.lag("e").over(order) + 1 == F.col("s"), F.lag("at").over(order)).otherwise(steps)

    def change(at: Column, runs: Column, episodes: Column, seconds: Column) -> Column:
        return F.struct(at.alias("at"), runs.cast("long").alias("runs"), episodes.cast("long").alias("episodes"),
                        seconds.cast("long").alias("seconds"))

    none, opens = F.lit(0), (F.col("before") > F.col("at")).cast("int")
    changes = rows.withColumn("before", before).select("rule_id", F.explode(F.array(
        change(F.col("at"), none, opens, F.col("e") - F.col("s") + 1), change(F.col("before"), none, -opens, none))).alias("c"))
    runs = rows.groupBy("run_id", "rule_id").agg(F.min("at").alias("at")) \
        .select("rule_id", change(F.col("at"), F.lit(1), none, none).alias("c"))
    grid = spark.range(steps).select(F.explode(F.array(*[F.lit(r.rule_id) for r in rule_list])).alias("rule_id"),
                                     change(F.col("id").cast("int"), none, none, none).alias("c"))
    sums = changes.unionByName(runs).unionByName(grid).select("rule_id", "c.*").where(F.col("at") < steps) \
        .groupBy("rule_id", "at").agg(*[F.sum(c).alias(c) for c in ("runs", "episodes", "seconds")])
    upto = Window.partitionBy("rule_id").orderBy("at")
    cold = F.col("rule_id").isin([r.rule_id for r in rule_list if r.spec.test == "cold"])
    k = F.when(cold, F.col("at")).otherwise(steps - 1 - F.col("at")).cast("int")
    return sums.select("rule_id", k.alias("k"), (k / per_unit).alias("threshold"),
                       *[F.sum(c).over(upto).alias(c) for c in ("runs", "episodes", "seconds")])
