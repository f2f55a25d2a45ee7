"""Stage outputs and operational reports: ingestion, frames, gates, hunting, coverage, backlog.

Every public function takes a SparkSession and the folder holding the job's tables and
returns a DataFrame; those built on the frame pipeline return a materialised result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.functions.text import category_of
from dwellspark.functions.timecols import epoch_seconds, to_timestamp_ntz
from dwellspark.operators import episodes as ep
from dwellspark.operators import frames
from dwellspark.operators import samples as samples_ops
from dwellspark.operators.sweeps import overlap_seconds
from dwellspark.plans.context import DwellPlan
from dwellspark.sources import archives, day_sources, metadata, tag_files
from dwellspark.sources.tables import read_table

DK = list(tag_files.DAY_KEYS)


def _plan(spark: SparkSession, folder: str) -> DwellPlan:
    return DwellPlan.from_folder(spark, folder)


# Ingestion ----------------------------------------------------------------------------------


def ingest_tag_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples of every per-tag day file line that parses, with keys from the path."""
    return tag_files.ingest_tag_files(read_table(spark, folder, "sample_lines"))


def dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per day file: number of lines and of lines dropped by parsing."""
    return tag_files.dropped_lines_per_file(read_table(spark, folder, "sample_lines"))


def ingest_tag_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples of every `.dat` member of every day archive, unzipped on the cluster."""
    return archives.ingest_tag_archives(read_table(spark, folder, "day_archives"))


def archive_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Day archives that cannot be opened, with the error."""
    return archives.archive_failures(read_table(spark, folder, "day_archives"))


def resolve_day_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of each equipment-day from its folder, or from its archive if it has no folder."""
    return day_sources.resolve_day_sources(read_table(spark, folder, "sample_lines"),
                                           read_table(spark, folder, "day_archives"))


def dedupe_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One sample per tag and second of the resolved samples: the greatest seq wins."""
    plan = _plan(spark, folder)
    return samples_ops.dedupe_samples(plan.samples)


# Metadata -----------------------------------------------------------------------------------


def scan_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with their equipment's plant id and plant folder number."""
    return metadata.scan_metadata(read_table(spark, folder, "op_runs"), read_table(spark, folder, "equipment"))


def run_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed run's calendar days with the folder and archive paths to read."""
    return metadata.run_days(scan_metadata(spark, folder))


def tag_signal_map(spark: SparkSession, folder: str) -> DataFrame:
    """One signal per usable tag id of the catalog."""
    return metadata.tag_signal_map(read_table(spark, folder, "tag_catalog"))


def catalog_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows the job cannot use as given, with the reason."""
    return metadata.catalog_issues(read_table(spark, folder, "tag_catalog"))


# Frames and gates ---------------------------------------------------------------------------


def day_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment-day: earliest first and earliest last sample over its mapped tags."""
    plan = _plan(spark, folder)
    bounds = samples_ops.day_bounds(samples_ops.map_signals(plan.samples, plan.signal_map))
    out = bounds.select(*DK, to_timestamp_ntz("start_t").alias("start_ts"),
                             to_timestamp_ntz("end_t").alias("end_ts"), F.col("tags").cast("bigint"))
    return plan.finish(out)


def prepare_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, aligned one-second frame of every run and day."""
    plan = _plan(spark, folder)
    # Materialise the compact segments, not the per-second rows; the explode stays lazy.
    return frames.expand_seconds(plan.finish(plan.segments))


def write_frames(frames: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store frames as Parquet partitioned by day."""
    frames.write.mode(mode).partitionBy("day").parquet(path)


def frame_gaps(spark: SparkSession, folder: str, min_seconds: int = 100) -> DataFrame:
    """Sensor outages: stretches of a run-day's frame, longer than `min_seconds`, in which a required
    signal has no usable reading."""
    plan = _plan(spark, folder)
    keys = ["run_id", "day", "signal"]
    empty = F.filter(F.array(*[F.when(F.col(s).isNull(), F.lit(s)) for s in config.REQUIRED_SIGNALS]),
                     lambda name: name.isNotNull())
    gaps = ep.merge_intervals(plan.segments.select("run_id", "day", F.explode(empty).alias("signal"), "s", "e"), keys)
    seconds = (F.col("e") - F.col("s") + 1).cast("bigint")
    return plan.finish(gaps.where(seconds > min_seconds).select(
        *keys, to_timestamp_ntz("s").alias("start_ts"), to_timestamp_ntz("e").alias("end_ts"), seconds.alias("seconds")))


def required_signal_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run-day: frame seconds, signals present and whether rule evaluation runs."""
    plan = _plan(spark, folder)
    return plan.finish(plan.gate)


def flag_seconds(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Every second at which each rule of the set holds, as a long table."""
    plan = _plan(spark, folder)
    # Materialise the flagged intervals; the per-second rows are exploded lazily from them.
    iv = plan.finish(plan.flagged_intervals(plan.rules(set_id)))
    return iv.select("run_id", "day", F.explode(F.sequence("s", "e")).alias("t"), "rule_id").select(
        "run_id", "day", to_timestamp_ntz("t").alias("ts"), "rule_id")


def active_rules(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Rules that fired on each run-day, with their flagged second counts."""
    plan = _plan(spark, folder)
    iv = plan.flagged_intervals(plan.rules(set_id))
    out = (iv.groupBy("run_id", "day", "rule_id")
           .agg(F.sum(F.col("e") - F.col("s") + 1).cast("bigint").alias("flagged")))
    return plan.finish(out)


def rule_overlap(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Per run, seconds in which two rules of one category hold at once, to review overlapping ids."""
    plan = _plan(spark, folder)
    rule_list = plan.rules(set_id)
    category = {r.rule_id: r.category for r in rule_list}
    pairs = [(a, b) for a, b in combinations(sorted(category), 2) if category[a] == category[b]]
    if not pairs:
        return spark.createDataFrame([], "run_id bigint, category string, rule_a string, rule_b string, seconds bigint")
    return plan.finish(overlap_seconds(plan.flagged_intervals(rule_list), pairs)
                       .select("run_id", category_of("rule_a").alias("category"), "rule_a", "rule_b", "seconds"))


def _hunting(spark: SparkSession, folder: str, set_id: str):
    plan = _plan(spark, folder)
    stages = plan.hunting_stages(plan.rules(set_id))
    return plan, stages


def change_points(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Phase seconds of each hunting rule where the level gauge reading changes."""
    plan, st = _hunting(spark, folder, set_id)
    if st is None:
        return spark.createDataFrame([], "run_id bigint, day date, rule_id string, ts timestamp_ntz, dp_level double")
    out = st["points"].select("run_id", "day", "rule_id", to_timestamp_ntz("t").alias("ts"), "dp_level")
    return plan.finish(out)


def hunting_hits(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Change points whose level departs from the trailing window minimum by more than dpl2."""
    plan, st = _hunting(spark, folder, set_id)
    if st is None:
        return spark.createDataFrame([], "run_id bigint, day date, rule_id string, ts timestamp_ntz")
    out = st["hits"].select("run_id", "day", "rule_id", to_timestamp_ntz("t").alias("ts"))
    return plan.finish(out)


def hunting_sections(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Hunting hits grouped into sections split by gaps over 100 seconds."""
    plan, st = _hunting(spark, folder, set_id)
    if st is None:
        return spark.createDataFrame([], "run_id bigint, day date, rule_id string, start_ts timestamp_ntz, "
                                         "end_ts timestamp_ntz, hits bigint")
    out = st["sections"].select("run_id", "day", "rule_id", to_timestamp_ntz("start_t").alias("start_ts"),
                                to_timestamp_ntz("end_t").alias("end_ts"), F.col("hits").cast("bigint"))
    return plan.finish(out)


# Coverage and quality -----------------------------------------------------------------------


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run-days with neither a day folder nor a day archive."""
    rd = run_days(spark, folder)
    lines = read_table(spark, folder, "sample_lines")
    arch = read_table(spark, folder, "day_archives")
    return (rd.join(tag_files.folder_names(lines), "folder", "left_anti")
            .join(arch.select(F.col("path").alias("archive")), "archive", "left_anti")
            .select("run_id", "code", "day", "folder", "archive"))


def day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment-day: source used, tag files, unknown tags, rule signals and grid bounds."""
    plan = _plan(spark, folder)
    smap = plan.signal_map.select("tag_id", "signal")
    t = epoch_seconds("ts")
    tags = (plan.samples.groupBy(*DK, "tag_id")
            .agg(F.first("source").alias("source"), F.min(t).alias("first_t"), F.max(t).alias("last_t"))
            .join(smap, "tag_id", "left"))
    known = F.col("signal").isNotNull()
    rule = F.col("signal").isin(*config.SIGNALS)
    per_day = tags.groupBy(*DK).agg(
        F.first("source").alias("source"),
        F.count("*").alias("tag_files"),
        F.count_if(F.col("signal").isNull()).alias("unknown_tags"),
        F.array_sort(F.collect_set(F.when(rule, F.col("signal")))).alias("signals"),
        F.min(F.when(known, F.col("first_t"))).alias("start_t"),
        F.min(F.when(known, F.col("last_t"))).alias("end_t"))
    out = per_day.select(
        *DK, "source", "tag_files", "unknown_tags", "signals",
        to_timestamp_ntz("start_t").alias("start_ts"), to_timestamp_ntz("end_t").alias("end_ts"),
        (F.col("end_t") - F.col("start_t") + 1).cast("bigint").alias("grid_seconds"))
    return plan.finish(out)


def sample_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag file of the chosen source: bad lines, duplicate seconds, error and blank readings."""
    lines = read_table(spark, folder, "sample_lines")
    to_read = day_sources.archives_to_read(lines, read_table(spark, folder, "day_archives"))
    members = archives.archive_members(to_read.select("path", "content", *DK))
    return samples_ops.sample_quality(lines, archives.member_lines(members))


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each closed run the aligned frames cover, and why gaps arise."""
    plan = _plan(spark, folder)
    runs = plan.runs_meta.where(F.col("op_end").isNotNull() & (F.col("op_end") >= F.col("op_start")))
    days = plan.run_days.groupBy("run_id").agg(F.count("*").alias("days"))
    missing = missing_days(spark, folder).groupBy("run_id").agg(F.count("*").alias("missing"))
    gate = plan.gate.groupBy("run_id").agg(
        F.count_if((F.col("seconds") > 0) & ~F.col("passes")).alias("gated_out"),
        F.sum("seconds").alias("frame_seconds"))
    run_seconds = (F.timestamp_diff("SECOND", "op_start", "op_end") + 1).cast("bigint")
    out = (runs.select("run_id", "code", run_seconds.alias("run_seconds"))
           .join(days, "run_id", "left").join(missing, "run_id", "left").join(gate, "run_id", "left")
           .select("run_id", "code", "run_seconds",
                   F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                   F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                   F.coalesce("gated_out", F.lit(0)).cast("bigint").alias("gated_out"),
                   F.coalesce("frame_seconds", F.lit(0)).cast("bigint").alias("frame_seconds")))
    out = out.withColumn("covered_pct", F.try_divide(F.col("frame_seconds").cast("double"),
                                                     F.col("run_seconds").cast("double")) * 100.0)
    return plan.finish(out)


# Stored results -----------------------------------------------------------------------------


def summary_from_episodes(episodes: DataFrame, op_runs: DataFrame) -> DataFrame:
    """Dwell summary rebuilt from stored episode rows (identical rows count once)."""
    distinct = episodes.select("run_id", "rule_id", "start_time", "end_time").distinct()
    sums = distinct.groupBy("run_id", "rule_id").agg(
        F.count("*").alias("episodes"),
        F.sum(F.timestamp_diff("SECOND", "start_time", "end_time") + 1).cast("bigint").alias("duration"))
    hours = op_runs.select("run_id", "op_hour")
    return (sums.join(hours, "run_id", "left")
            .select("run_id", "rule_id", "episodes", "duration",
                    ep.occur_pct("duration", "op_hour").alias("occur_pct")))


def summary_from_stored_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dwell summary from the stored episode table alone."""
    return summary_from_episodes(read_table(spark, folder, "prior_episodes"), read_table(spark, folder, "op_runs"))


def reconcile_summary(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Pairs where a stored summary and a rebuilt one disagree or exist on one side only."""
    s = stored.select("run_id", "rule_id", F.col("duration").alias("stored_duration"),
                      F.col("occur_pct").alias("stored_pct")).distinct().withColumn("_s", F.lit(True))
    r = rebuilt.select("run_id", "rule_id", F.col("duration").alias("rebuilt_duration"),
                       F.col("occur_pct").alias("rebuilt_pct")).withColumn("_r", F.lit(True))
    j = s.join(r, ["run_id", "rule_id"], "full_outer")
    a, b = F.col("stored_pct"), F.col("rebuilt_pct")
    pct_differs = F.when(a.isNull() & b.isNull(), F.lit(False)).when(a.isNull() | b.isNull(), F.lit(True)).otherwise(
        F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)))
    issue = (F.when(F.col("_r").isNull(), F.lit("summary_only"))
             .when(F.col("_s").isNull(), F.lit("episodes_only"))
             .when(~F.col("stored_duration").eqNullSafe(F.col("rebuilt_duration")), F.lit("duration"))
             .when(pct_differs, F.lit("occur_pct")))
    return (j.select("run_id", "rule_id", issue.alias("issue"), "stored_duration", "rebuilt_duration",
                     "stored_pct", "rebuilt_pct")
            .where(F.col("issue").isNotNull()))


def summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored summary rows that disagree with the stored episodes, or exist on one side only."""
    rebuilt = summary_from_stored_episodes(spark, folder)
    return reconcile_summary(read_table(spark, folder, "prior_summary"), rebuilt)


def pending_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Closed runs with no stored episode or summary row yet: the next job run's backlog."""
    runs = scan_metadata(spark, folder).where(F.col("op_end").isNotNull())
    stored_ids = (read_table(spark, folder, "prior_episodes").select("run_id")
                  .unionByName(read_table(spark, folder, "prior_summary").select("run_id")).distinct())
    days = metadata.run_days(runs).groupBy("run_id").agg(F.count("*").alias("days"))
    return (runs.join(stored_ids, "run_id", "left_anti").join(days, "run_id", "left")
            .select("run_id", "code", "plant_no", "op_start", "op_end",
                    F.coalesce("days", F.lit(0)).cast("bigint").alias("days")))


# Reference SQL (DuckDB dialect, tables as views under their names), used to test the jobs.

MISSING_DAYS_SQL = f"""
WITH rd AS ({metadata.RUN_DAYS_SQL}),
fd AS (SELECT DISTINCT split_part(path, '/', 1) || '/' || split_part(path, '/', 2) || '/'
                       || split_part(path, '/', 3) AS folder FROM sample_lines)
SELECT run_id, code, day, folder, archive FROM rd
WHERE folder NOT IN (SELECT folder FROM fd) AND archive NOT IN (SELECT path FROM day_archives)
"""

SUMMARY_FROM_STORED_EPISODES_SQL = """
WITH d AS (SELECT DISTINCT run_id, rule_id, start_time, end_time FROM prior_episodes),
s AS (SELECT run_id, rule_id, count(*) AS episodes,
             CAST(sum(date_diff('second', start_time, end_time) + 1) AS BIGINT) AS duration
      FROM d GROUP BY run_id, rule_id)
SELECT s.run_id, s.rule_id, s.episodes, s.duration,
       s.duration / NULLIF(r.op_hour * 3600.0, 0) * 100 AS occur_pct
FROM s LEFT JOIN op_runs r USING (run_id)
"""

SUMMARY_RECONCILIATION_SQL = f"""
WITH st AS (SELECT DISTINCT run_id, rule_id, duration AS stored_duration, occur_pct AS stored_pct
            FROM prior_summary),
rb AS (SELECT run_id, rule_id, duration AS rebuilt_duration, occur_pct AS rebuilt_pct
       FROM ({SUMMARY_FROM_STORED_EPISODES_SQL})),
j AS (SELECT coalesce(st.run_id, rb.run_id) AS run_id, coalesce(st.rule_id, rb.rule_id) AS rule_id,
             st.run_id IS NOT NULL AS has_s, rb.run_id IS NOT NULL AS has_r,
             stored_duration, rebuilt_duration, stored_pct, rebuilt_pct
      FROM st FULL OUTER JOIN rb ON st.run_id = rb.run_id AND st.rule_id = rb.rule_id),
i AS (SELECT *, CASE WHEN NOT has_r THEN 'summary_only' WHEN NOT has_s THEN 'episodes_only'
                     WHEN stored_duration IS DISTINCT FROM rebuilt_duration THEN 'duration'
                     WHEN stored_pct IS NULL AND rebuilt_pct IS NULL THEN NULL
                     WHEN stored_pct IS NULL OR rebuilt_pct IS NULL THEN 'occur_pct'
                     WHEN abs(stored_pct - rebuilt_pct) > 1e-6 * greatest(abs(stored_pct), abs(rebuilt_pct))
                       THEN 'occur_pct' END AS issue FROM j)
SELECT run_id, rule_id, issue, stored_duration, rebuilt_duration, stored_pct, rebuilt_pct
FROM i WHERE issue IS NOT NULL
"""

PENDING_RUNS_SQL = f"""
WITH m AS ({metadata.SCAN_METADATA_SQL}),
rd AS ({metadata.RUN_DAYS_SQL})
SELECT m.run_id, m.code, m.plant_no, m.op_start, m.op_end,
       (SELECT count(*) FROM rd WHERE rd.run_id = m.run_id) AS days
FROM m
WHERE m.op_end IS NOT NULL
  AND m.run_id NOT IN (SELECT run_id FROM prior_episodes)
  AND m.run_id NOT IN (SELECT run_id FROM prior_summary)
"""
