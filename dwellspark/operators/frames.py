"""The aligned one-second frame, stored run-length encoded.

Every signal of an equipment-day is a step function: it holds the value of its latest sample
until the next one. So the frame is kept as *segments*: maximal intervals [s, e] of whole
epoch seconds in which no rule signal has a new sample. A day with 86,400 frame seconds and a
few thousand samples becomes a few thousand rows, and rule evaluation, gating, episode
building and hunting all run on segments. `expand_seconds` turns segments back into the
per-second frame when that is what the caller wants.

Fill semantics per signal and day: before the signal's first sample the value is 0; a signal
with no sample that day is NULL; a bad reading ('System.__error' or empty) is NULL until the
next sample. Numeric signals are doubles (unparsable text or NaN is NULL); valve states map
OPEN to ON and CLOSE to OFF; level switches stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.functions.text import to_double
from dwellspark.functions.timecols import epoch_seconds, epoch_seconds_ceil, to_timestamp_ntz
from dwellspark.operators.day_fill import one_row_a_run, segment_filler
from dwellspark.sources.tag_files import DAY_KEYS

DK = list(DAY_KEYS)
SIGNALS = list(config.SIGNALS)
RUN_DAY = ["run_id", "plant_no", "code", "day", "present"]


def _typed(signal: str, raw: Column) -> Column:
    """Clean value of a raw reading as the type of `signal` (numeric, valve or text)."""
    value = F.when(~raw.isin(*config.BAD_READINGS), raw)
    if signal == "valve":
        out = value
        for old, new in config.VALVE_CODES.items():
            out = F.when(value == old, F.lit(new)).otherwise(out)
        return out
    if signal in config.TEXT_SIGNALS:
        return value
    return to_double(value)


def with_present(segments: DataFrame) -> DataFrame:
    """Add `present`, one number with a bit for each name in `signals`, to segments that lack it."""
    if "present" in segments.columns:
        return segments
    bits = [F.when(F.array_contains("signals", s), 1 << n).otherwise(0) for n, s in enumerate(SIGNALS)]
    return segments.withColumn("present", sum(bits, F.lit(0)))


def holds(*signals: str) -> Column:
    """Whether the day of a segment has samples of all these signals, by the bits in `present`."""
    bits = sum(1 << SIGNALS.index(s) for s in signals)
    return F.col("present").bitwiseAND(F.lit(bits)) == bits


def with_signal_names(segments: DataFrame) -> DataFrame:
    """Add `signals`, the sorted names of the signals in `present`."""
    return segments.withColumn("signals", F.array_compact(F.array(*[F.when(holds(s), F.lit(s)) for s in sorted(SIGNALS)])))


def run_day_windows(runs_meta: DataFrame, run_days: DataFrame) -> DataFrame:
    """Run-days with the run's inclusive second range [lo_run, hi_run]."""
    times = runs_meta.select("run_id", epoch_seconds_ceil("op_start").alias("lo_run"),
                             epoch_seconds("op_end").alias("hi_run"))
    # A run that starts and ends within one second, after its start, holds no whole second.
    return run_days.select("run_id", "code", "plant_no", "day").join(
        times.where(F.col("lo_run") <= F.col("hi_run")), "run_id")


def run_frames(mapped: DataFrame, windows: DataFrame, zero_fill: bool = True, latest_end: bool = False) -> DataFrame:
    """Run-length encoded frame of every run-day, one row each with its segments as arrays (see `segments_of`).

    `mapped` holds samples with `tag_id`, `signal`, `t` (epoch seconds; rows without are left out), `seq` and `raw`. Samples and runs
    of an equipment-day meet in one group, so all of this takes a single shuffle. A day lasts from its
    first sample to the last one of the tag that stops first, with `latest_end` of any tag. Of a signal's
    samples in one second the greatest `seq` counts.

    A signal is 0 before its first sample and after its last one; without `zero_fill` it is NULL there.
    `present` has a bit for each signal that has samples that day.

    Rows of `mapped` with `times` are packs of samples (see `dwellspark.sources.line_packs`).
    """
    raw, signal = F.col("raw"), F.col("signal")
    sig = F.coalesce(*[F.when(signal == s, n) for n, s in enumerate(SIGNALS)]).cast("tinyint")
    text = F.when(signal == "valve", _typed("valve", raw)).when(signal.isin("level_l", "level_ll"), _typed("level_l", raw))
    number = F.when(signal.isin(*[s for s in SIGNALS if s not in config.TEXT_SIGNALS]), _typed("amp_sum", raw))
    rows = mapped.select(*DK, F.lit(None).cast("bigint").alias("run_id"), "tag_id", sig.alias("sig"), "t",
                         F.coalesce("seq", F.lit(-1)).alias("seq"), number.alias("number"), text.alias("text"),
                         *[c for c in ("times", "seqs", "readings") if c in mapped.columns])
    runs = windows.select(*DK, "run_id", F.col("lo_run").alias("t"), F.col("hi_run").alias("seq"))
    values = ", ".join(f"{s} array<{'string' if s in config.TEXT_SIGNALS else 'double'}>" for s in SIGNALS)
    schema = f"run_id bigint, plant_no int, code int, day date, s array<bigint>, e array<bigint>, {values}, present int"
    fill = one_row_a_run(segment_filler(SIGNALS, sorted(config.TEXT_SIGNALS), zero_fill, latest_end), RUN_DAY)
    return rows.unionByName(runs, allowMissingColumns=True).groupBy("code", "day", "plant_no").applyInArrow(fill, schema)


def segments_of(run_days: DataFrame) -> DataFrame:
    """The segments of `run_frames`, one row each, with the names of the day's signals."""
    values = {c: F.get(f"_{c}", F.col("_n")).alias(c) for c in ("e", *SIGNALS)}
    arrays = with_signal_names(run_days).select(*RUN_DAY, "signals", "s", *[F.col(c).alias(f"_{c}") for c in values])
    return arrays.select("*", F.posexplode("s").alias("_n", "_s")).select(
        "run_id", "plant_no", "code", "day", F.col("_s").alias("s"), *values.values(), "present", "signals")


def expand_seconds(segments: DataFrame) -> DataFrame:
    """The per-second frame: one row per second of every run segment."""
    return (segments.select("*", F.explode(F.sequence("s", "e")).alias("t"))
            .select("run_id", "day", to_timestamp_ntz("t").alias("ts"), *SIGNALS, "signals"))


def run_day_gate(segments: DataFrame, run_days: DataFrame) -> DataFrame:
    """Per run-day: frame seconds, the signals present and whether rule evaluation may run."""
    per_day = (segments.groupBy("run_id", "day")
               .agg(F.sum(F.col("e") - F.col("s") + 1).alias("seconds"),
                    F.first("present").alias("present")))
    out = with_signal_names(run_days.select("run_id", "day").join(per_day, ["run_id", "day"], "left"))
    seconds = F.coalesce(F.col("seconds"), F.lit(0)).cast("bigint")
    passes = F.coalesce(holds(*config.REQUIRED_SIGNALS), F.lit(False))
    return out.select("run_id", "day", seconds.alias("seconds"), "signals", ((seconds > 0) & passes).alias("passes"))


def passing(segments: DataFrame) -> DataFrame:
    """Segments of run-days that hold all required signals (a segment implies seconds > 0)."""
    return with_present(segments).where(holds(*config.REQUIRED_SIGNALS))
