"""Rule evaluation on frame segments.

Each rule compiles to one boolean column over the segment columns, so all threshold rules of
one or many rule sets are evaluated in a single projection and only flagged segments are kept.
Rules that do not hold leave NULLs, which are filtered after the explode: `array_compact` would have
Spark interpret all conditions instead of compiling them.
A comparison with NULL is false, and a rule whose needed signals are absent that day never
fires, whatever the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.operators.frames import holds, with_present
from dwellspark.sources.rule_sets import Rule


def _num(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _level_equals(signal: str, value: str | None) -> Column:
    """Level switch test: numerically when the rule value is a number, else as text."""
    if value is None:
        return F.lit(None).cast("boolean")
    try:
        number = float(value)
    except ValueError:
        return F.col(signal) == F.lit(value)
    return F.nanvl(F.col(signal).try_cast("double"), F.lit(None).cast("double")) == _num(number)


def needs(rule: Rule) -> Column:
    return holds(*rule.spec.needs)


def phase(rule: Rule) -> Column:
    """Operating phase of a rule: before (B), during (D) or at the end (E) of operation."""
    p = rule.spec.phase
    if p == "D":
        return (F.col("current") >= _num(rule.number("amp1"))) & (F.col("current") <= _num(rule.number("amp2")))
    before = F.col("amp_sum") < _num(rule.number("ampsum"))
    low_current = F.col("current") < _num(rule.number("amp"))
    if p == "B":
        return before & low_current
    return (F.col("amp_sum") >= _num(rule.number("ampsum"))) & low_current


def _test(rule: Rule) -> Column:
    t = rule.spec.test
    if t == "cold":
        return (F.col("temp1") < _num(rule.number("tz1"))) | (F.col("temp2") < _num(rule.number("tz2")))
    if t == "hot":
        return (F.col("temp1") > _num(rule.number("tz1"))) | (F.col("temp2") > _num(rule.number("tz2")))
    if t == "cw":
        return F.col("cw_cv") > _num(rule.number("cw"))
    if t == "low":
        return _level_equals("level_l", rule.text("lv1")) | _level_equals("level_ll", rule.text("lv2"))
    raise ValueError(f"{rule.rule_id}: hunting rules have no threshold test")


def condition(rule: Rule) -> Column:
    """True where a threshold rule holds; never NULL."""
    cond = phase(rule) & _test(rule)
    if rule.spec.valve:
        cond = cond & (F.col("valve") == F.lit(rule.text("pv")))
    return F.coalesce(cond & needs(rule), F.lit(False))


def phase_condition(rule: Rule) -> Column:
    """True on the phase rows a hunting rule looks at; never NULL."""
    return F.coalesce(phase(rule) & needs(rule), F.lit(False))


def is_hunting(rule: Rule) -> bool:
    return rule.spec.test == "hunting"


_RULE_KEY = "struct<set_id: string, rule_id: string>"


def flagged_intervals(segments: DataFrame, rules: list[Rule]) -> DataFrame:
    """(run_id, day, set_id, rule_id, s, e) for every segment where a threshold rule holds."""
    rules = [r for r in rules if not is_hunting(r)]
    if not rules:
        return _empty_intervals(segments)
    hits = F.array(*[F.when(condition(r), F.struct(F.lit(r.set_id).alias("set_id"),
                                                    F.lit(r.rule_id).alias("rule_id")))
                     for r in rules])
    return (with_present(segments).select("run_id", "day", "s", "e", F.explode(hits).alias("k")).where("k is not null")
            .select("run_id", "day", "k.set_id", "k.rule_id", "s", "e"))


def phase_segments(segments: DataFrame, rules: list[Rule]) -> DataFrame:
    """Segments in the phase of each hunting rule, with that rule's window and threshold.

    Output: run_id, day, set_id, rule_id, s, e, dp_level, window_s (dpl1 minutes in seconds),
    dpl2.
    """
    rules = [r for r in rules if is_hunting(r)]
    if not rules:
        return None
    keyed = F.array(*[F.when(phase_condition(r), F.struct(
        F.lit(r.set_id).alias("set_id"), F.lit(r.rule_id).alias("rule_id"),
        _num(None if r.number("dpl1") is None else r.number("dpl1") * 60).alias("window_s"),
        _num(r.number("dpl2")).alias("dpl2"))) for r in rules])
    return (with_present(segments).select("run_id", "day", "s", "e", "dp_level",
                            F.explode(keyed).alias("k")).where("k is not null")
            .select("run_id", "day", "k.set_id", "k.rule_id", "s", "e", "dp_level",
                    "k.window_s", "k.dpl2"))


def _empty_intervals(segments: DataFrame) -> DataFrame:
    return segments.select("run_id", "day", F.lit(None).cast("string").alias("set_id"),
                           F.lit(None).cast("string").alias("rule_id"), "s", "e").where(F.lit(False))
