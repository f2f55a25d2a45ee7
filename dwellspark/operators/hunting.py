"""Level hunting of the pressure-difference gauge.

Per run, day and hunting rule, on that rule's phase rows only:

1. change points undo the one-second fill: the first phase second, and each phase second
   whose level differs from the previous phase second's level (NULL differs from everything,
   NULL included, so every second of a NULL stretch is a change point);
2. hits compare the level just before each anchor point with the minimum level of a trailing
   window of `dpl1` minutes (snapped to the nearest change points, see `hunting_hits_kernel`);
3. hits at most 100 s apart form a section, and the phase seconds inside a section are
   flagged.

Steps 1 and 3 are window functions over segments. Step 2 is a range-minimum search whose
window bounds depend on each row, which Spark windows cannot express; it runs as a vectorised
NumPy kernel per group via `applyInPandas`. A group is one run-day, so it holds at most 86,400
change points.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark import config

# The kernels below run in Python workers; shipping this module by value keeps them
# self-contained, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = ["run_id", "day", "set_id", "rule_id"]
HIT_SCHEMA = "run_id bigint, day date, set_id string, rule_id string, t bigint"


def change_points(phase: DataFrame) -> DataFrame:
    """(run_id, day, set_id, rule_id, t, dp_level, window_s, dpl2) for every change point."""
    w = Window.partitionBy(*GROUP).orderBy("s")
    prev_dp = F.lag("dp_level").over(w)
    first = F.lag("s").over(w).isNull()
    marked = phase.select("*", first.alias("_first"), prev_dp.alias("_prev"))
    dp = F.col("dp_level")
    changed = F.col("_first") | F.col("_prev").isNull() | (dp != F.col("_prev"))
    # A NULL level is a change point at each of its seconds; a value only where it changes.
    seconds = (F.when(dp.isNull(), F.sequence("s", "e"))
               .when(changed, F.array("s"))
               .otherwise(F.array().cast("array<bigint>")))
    return marked.select(*GROUP, F.explode(seconds).alias("t"), "dp_level", "window_s", "dpl2")


def _range_nanmin(v: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Minimum of v[lo..hi] (inclusive) ignoring NaN, per query; NaN for empty or all-NaN."""
    out = np.full(len(lo), np.nan)
    ok = lo <= hi
    if not ok.any():
        return out
    levels = [v]
    while (1 << len(levels)) <= len(v):
        half = 1 << (len(levels) - 1)
        prev = levels[-1]
        levels.append(np.fmin(prev[:-half], prev[half:]))
    idx = np.nonzero(ok)[0]
    length = hi[idx] - lo[idx] + 1
    lvl = np.frexp(length.astype(float))[1] - 1
    for k in np.unique(lvl):
        sel = idx[lvl == k]
        table = levels[k]
        out[sel] = np.fmin(table[lo[sel]], table[hi[sel] - (1 << k) + 1])
    return out


def hunting_hits_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hits of one run-day and rule from its change points (t ascending, v level, NaN = NULL).

    With window W and threshold d: near(x) is the point nearest in time to x, the earlier on
    a tie. Anchors are e >= max(1, near(t[0] + W)). For anchor e the probe is v[e-1] and the
    baseline is the minimum non-NULL level of v[near(t[e] - W) .. e-2]; a hit is recorded at
    t[e-1] when |probe - baseline| > d. near(x) <= i exactly when i is the last point or
    t[i] + t[i+1] >= 2x, so every nearest-point search is one `searchsorted`.
    """
    cols = ["run_id", "day", "set_id", "rule_id", "t"]
    pdf = pdf.sort_values("t", kind="stable")
    none = pdf.iloc[:0][cols]
    t = pdf["t"].to_numpy(dtype=np.int64)
    n = len(t)
    window = pdf["window_s"].iloc[0] if n else None
    dpl2 = pdf["dpl2"].iloc[0] if n else None
    if n < 2 or window is None or dpl2 is None or pd.isna(window) or pd.isna(dpl2):
        return none
    v = pdf["dp_level"].to_numpy(dtype=float, na_value=np.nan)
    twice_mid = (t[:-1] + t[1:]).astype(float)

    def near(x: np.ndarray) -> np.ndarray:
        return np.searchsorted(twice_mid, 2.0 * x, side="left")

    first = max(int(near(np.array([t[0] + window]))[0]), 1)
    e = np.arange(first, n)
    if len(e) == 0:
        return none
    s = near(t[e] - window)
    probe = v[e - 1]
    baseline = _range_nanmin(v, s, e - 2)
    hit = ~np.isnan(probe) & ~np.isnan(baseline) & (np.abs(probe - baseline) > float(dpl2))
    return pdf.iloc[(e - 1)[hit]][cols]


def hunting_hits(points: DataFrame) -> DataFrame:
    """(run_id, day, set_id, rule_id, t) of every hunting hit."""
    return (points.select(*GROUP, "t", "dp_level", "window_s", "dpl2")
            .groupBy(*GROUP).applyInPandas(hunting_hits_kernel, HIT_SCHEMA))


def hunting_sections(hits: DataFrame, gap: int = config.HUNTING_GAP_SECONDS) -> DataFrame:
    """Sections of hits split where consecutive hits are more than `gap` seconds apart."""
    w = Window.partitionBy(*GROUP).orderBy("t")
    new = F.when(F.lag("t").over(w).isNull() | (F.col("t") - F.lag("t").over(w) > gap), 1).otherwise(0)
    section = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (hits.withColumn("_new", new).withColumn("_sec", section)
            .groupBy(*GROUP, "_sec")
            .agg(F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.count("*").alias("hits"))
            .drop("_sec"))


def section_phase_intervals(phase: DataFrame, sections: DataFrame) -> DataFrame:
    """Intersect hunting sections with phase segments by a sweep over interval boundaries.

    Each interval contributes +1 at its start and -1 after its end; the running sums tell,
    between consecutive boundaries, whether a phase segment and a section both cover the
    piece. No pair of intervals is ever formed, so a day with many sections and many phase
    segments costs only a sort of their boundaries.
    """
    ph = phase.select(*GROUP, "s", "e")
    sec = sections.select(*GROUP, F.col("start_t").alias("s"), F.col("end_t").alias("e"))

    def edges(df: DataFrame, dp: int, ds: int) -> DataFrame:
        return df.select(*GROUP, F.explode(F.array(
            F.struct(F.col("s").alias("x"), F.lit(dp).alias("dp"), F.lit(ds).alias("ds")),
            F.struct((F.col("e") + 1).alias("x"), F.lit(-dp).alias("dp"), F.lit(-ds).alias("ds")),
        )).alias("ev")).select(*GROUP, "ev.x", "ev.dp", "ev.ds")

    ev = (edges(ph, 1, 0).unionByName(edges(sec, 0, 1))
          .groupBy(*GROUP, "x").agg(F.sum("dp").alias("dp"), F.sum("ds").alias("ds")))
    w = Window.partitionBy(*GROUP).orderBy("x")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ev.select(*GROUP, "x", F.sum("dp").over(run).alias("in_phase"),
                      F.sum("ds").over(run).alias("in_section"), F.lead("x").over(w).alias("_next"))
    return (swept.where((F.col("in_phase") > 0) & (F.col("in_section") > 0) & F.col("_next").isNotNull())
            .select(*GROUP, F.col("x").alias("s"), (F.col("_next") - 1).alias("e")))
