"""Dwell-time jobs over a folder of the job's tables.

Every public function takes a SparkSession and the folder holding the tables
(`<folder>/<name>.parquet`) and returns a DataFrame. Functions that store results also write
them, to the tables passed in or, when none are given, to new tables under
`spark.checkpoint.dir` seeded with the folder's stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.functions.text import category_of
from dwellspark.operators import episodes as ep
from dwellspark.plans import nightly
from dwellspark.plans.context import DwellPlan
from dwellspark.session import checkpoint_root, work_dir
from dwellspark.sinks import stored
from dwellspark.sources import rule_sets as rs
from dwellspark.sources.tables import read_table

EPISODE_COLUMNS = ["run_id", "day", "rule_id", "start_time", "end_time", "duration"]


def _plan(spark: SparkSession, folder: str) -> DwellPlan:
    return DwellPlan.from_folder(spark, folder)


# Episodes -----------------------------------------------------------------------------------


def category_episodes(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                      categories: tuple[str, ...] | None = None) -> DataFrame:
    """Every episode of every rule of one set, per run-day, on run-days that pass the gate.

    `categories` restricts the evaluation to some rule categories.
    """
    plan = _plan(spark, folder)
    rule_list = plan.rules(set_id)
    if categories is not None:
        rule_list = [r for r in rule_list if r.category in categories]
    return plan.finish(plan.episodes(rule_list).select(*EPISODE_COLUMNS))


def _category_query(category: str):
    def query(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
        return category_episodes(spark, folder, set_id, categories=(category,))

    query.__name__ = f"episodes_{category.lower()}"
    query.__doc__ = (f"Episodes of the {category} rules of one set, per run-day "
                     f"(see dwellspark.config.CATEGORIES for the condition).")
    return query


episodes_d_td = _category_query("D_TD")
episodes_d_ti = _category_query("D_TI")
episodes_b_cwo = _category_query("B_CWO")
episodes_b_llu = _category_query("B_LLU")
episodes_b_td = _category_query("B_TD")
episodes_b_ti = _category_query("B_TI")
episodes_b_plh = _category_query("B_PLH")
episodes_e_td = _category_query("E_TD")
episodes_e_ti = _category_query("E_TI")
episodes_e_llu = _category_query("E_LLU")
episodes_e_plh = _category_query("E_PLH")


def stored_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes as stored: the day column dropped and identical rows kept once."""
    return episodes.select("run_id", "rule_id", "start_time", "end_time", "duration").distinct()


def dwell_episodes(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Every episode of every rule over whole runs, as the job stores them."""
    return stored_episodes(category_episodes(spark, folder, set_id))


# Flagship -----------------------------------------------------------------------------------


@dataclass
class DwellTargets:
    """The two stored result tables the flagship appends to."""

    episodes: stored.StoredTable
    summary: stored.StoredTable

    @classmethod
    def seeded(cls, spark: SparkSession, folder: str) -> "DwellTargets":
        """New tables under the checkpoint root holding the folder's stored rows."""
        root = work_dir(spark, "dwell-targets")
        return cls(*[stored.stage_copy(spark, read_table(spark, folder, f"prior_{name}"), f"{root}/{name}", schema)
                     for name, schema in (("episodes", stored.EPISODE_SCHEMA), ("summary", stored.SUMMARY_SCHEMA))])


def dwell_report_rows(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                      plan: DwellPlan | None = None) -> tuple[DataFrame, DataFrame]:
    """(episodes, summary) of the flagship, materialised once with a reliable checkpoint."""
    checkpoint_root(spark)
    plan = plan or _plan(spark, folder)
    return summarize(plan, plan.rules(set_id))


def summarize(plan: DwellPlan, rule_list: list[rs.Rule]) -> tuple[DataFrame, DataFrame]:
    """(stored episodes, dwell summary) of a plan, the episodes materialised once."""
    episodes = plan.finish(stored_episodes(plan.episodes(rule_list)))
    summary = ep.dwell_summary(episodes, plan.runs_meta)
    return episodes, summary


def run_dwell_job(spark: SparkSession, folder: str, targets: DwellTargets,
                  set_id: str = config.DEFAULT_SET_ID, hook: stored.Hook | None = None,
                  first_only: bool = False, plan: DwellPlan | None = None,
                  days: stored.StoredTable | None = None) -> DataFrame:
    """Compute episodes and summary, append what the targets lack; returns the new summary.

    With `days`, a table of `nightly.DAY_SCHEMA`, only run-days are computed that it lacks.
    """
    if days is None:
        episodes, summary = dwell_report_rows(spark, folder, set_id, plan)
    else:
        plan = plan or _plan(spark, folder)
        episodes = stored_episodes(nightly.episodes_of(nightly.update_days(plan, days, set_id)))
        summary = ep.dwell_summary(episodes, plan.runs_meta)
    stored.append_new(targets.episodes, episodes, hook=hook, name="episodes", first_only=first_only)
    summary = summary.checkpoint(eager=True)
    stored.append_new(targets.summary, summary, hook=hook, name="summary")
    return summary


def dwell_report(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                 targets: DwellTargets | None = None) -> DataFrame:
    """Flagship: per run and rule, dwell seconds and share of stored operating time.

    Rejects the rule set before reading samples if its document does not parse. Appends the
    episodes and summary rows of pairs not stored yet; returns the summary before that filter.
    """
    plan = _plan(spark, folder)
    plan.rules(set_id)
    targets = targets or DwellTargets.seeded(spark, folder)
    return run_dwell_job(spark, folder, targets, set_id, plan=plan)


def append_new_episodes(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                        target: stored.StoredTable | None = None, first_only: bool = False) -> DataFrame:
    """Append episodes of pairs the stored episode table lacks; returns the whole table after."""
    checkpoint_root(spark)
    plan = _plan(spark, folder)
    rule_list = plan.rules(set_id)
    if target is None:
        target = stored.stage_copy(spark, plan.table("prior_episodes"),
                                   f"{work_dir(spark, 'episodes')}/table", stored.EPISODE_SCHEMA)
    episodes = plan.finish(stored_episodes(plan.episodes(rule_list)))
    stored.append_new(target, episodes, name="episodes", first_only=first_only)
    return target.read()


def append_first_episode_only(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                              target: stored.StoredTable | None = None) -> DataFrame:
    """Legacy sink: for each new pair store only its earliest episode."""
    return append_new_episodes(spark, folder, set_id, target, first_only=True)


def append_new_summary(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                       target: stored.StoredTable | None = None) -> DataFrame:
    """Append summary rows of pairs the stored summary lacks; returns the whole table after."""
    checkpoint_root(spark)
    plan = _plan(spark, folder)
    plan.rules(set_id)
    if target is None:
        target = stored.stage_copy(spark, plan.table("prior_summary"),
                                   f"{work_dir(spark, 'summary')}/table", stored.SUMMARY_SCHEMA)
    _, summary = dwell_report_rows(spark, folder, set_id)
    stored.append_new(target, summary, name="summary")
    return target.read()


class StopRequested(RuntimeError):
    """Raised by a hook to stop a job at a chosen point."""


def rerun_after_stop(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                     stop_at: str = "episodes_staged") -> DataFrame:
    """Recovery drill: stop the flagship at `stop_at`, rerun it, return the episode table.

    Stop points are '<table>_staged' (batch written, not committed) and '<table>_committed'
    for table 'episodes' or 'summary'. The tables end as after one uninterrupted run. The second run
    takes all days that the first one finished from where that kept them.
    """
    targets = DwellTargets.seeded(spark, folder)
    days = stored.StoredTable(spark, work_dir(spark, "days"), nightly.DAY_SCHEMA)

    def stop(stage: str) -> None:
        if stage == stop_at:
            raise StopRequested(stage)

    try:
        run_dwell_job(spark, folder, targets, set_id, hook=stop, days=days)
    except StopRequested:
        pass
    run_dwell_job(spark, folder, targets, set_id, days=days)
    return targets.episodes.read()


# Rule-set variants ----------------------------------------------------------------------------


def ruleset_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of the start-up ('init') and operation ('op') rule sets, without the gate."""
    plan = _plan(spark, folder)
    docs = (rs.parsed_documents(plan.table("rule_sets"))
            .where(F.col("valid") & F.col("purpose").isin("init", "op"))
            .select("set_id", "purpose").collect())
    purpose = {d["set_id"]: d["purpose"] for d in docs}
    if not purpose:
        return spark.createDataFrame([], "ruleset string, run_id bigint, day date, ctgr string, "
                                         "start timestamp_ntz, end timestamp_ntz, seconds bigint")
    rule_list = rs.rules_of(plan.validated_rules, list(purpose))
    labels = F.create_map(*[x for k, v in purpose.items() for x in (F.lit(k), F.lit(v))])
    out = plan.episodes(rule_list, gated=False)
    return plan.finish(out.select(labels[F.col("set_id")].alias("ruleset"), "run_id", "day",
                                  F.col("rule_id").alias("ctgr"), F.col("start_time").alias("start"),
                                  F.col("end_time").alias("end"), F.col("duration").alias("seconds")))


def _latest_main_sets(plan: DwellPlan) -> dict[str, str]:
    """Plant id -> set id of the latest valid 'main' document of that plant."""
    docs = (rs.parsed_documents(plan.table("rule_sets"))
            .where(F.col("valid") & (F.col("purpose") == "main") & F.col("plant_id").isNotNull())
            .select("set_id", "plant_id", "issued_at").collect())
    best: dict[str, tuple] = {}
    for d in docs:
        if d["plant_id"] not in best or d["issued_at"] > best[d["plant_id"]][0]:
            best[d["plant_id"]] = (d["issued_at"], d["set_id"])
    return {p: v[1] for p, v in best.items()}


def plant_routed_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell report where each run uses the latest valid main rule set of its own plant.

    Plant-3 runs whose plant has no such set use that of plant 'P03'; plant-4 runs without one are
    left out, as the thresholds of another plant's equipment do not fit them.
    """
    plan = _plan(spark, folder)
    latest = _latest_main_sets(plan)
    fallback = latest.get("P03")
    used = sorted(set(latest.values()) | ({fallback} if fallback else set()))
    if not used:
        return spark.createDataFrame([], "set_id string, run_id bigint, rule_id string, "
                                         "duration bigint, occur_pct double")
    routing = F.coalesce(
        F.create_map(*[x for k, v in latest.items() for x in (F.lit(k), F.lit(v))])[F.col("plant_id")],
        F.when(F.col("plant_no") == 3, F.lit(fallback)))
    run_sets = plan.reuse(plan.runs_meta.select("run_id", routing.alias("set_id")).where("set_id is not null"))
    # Each run meets the rules of its own set only; runs without a set are not even read.
    plan.run_days = plan.run_days.join(run_sets, "run_id", "left_semi")
    episodes = None
    for set_id in used:
        own = plan.with_runs(run_sets.where(F.col("set_id") == set_id).select("run_id"))
        found = own.episodes(rs.rules_of(plan.validated_rules, [set_id]))
        episodes = found if episodes is None else episodes.unionByName(found)
    distinct = episodes.select("set_id", "run_id", "rule_id", "start_time", "end_time", "duration")
    summary = ep.dwell_summary(distinct, plan.runs_meta, keys=("set_id", "run_id", "rule_id"))
    return plan.finish(summary.select("set_id", "run_id", "rule_id", "duration", "occur_pct"))


def ruleset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell per set, run and rule under every valid 'main' rule set, on frames built once."""
    plan = _plan(spark, folder)
    rule_list = plan.rules_where(F.col("purpose") == "main")
    if not rule_list:
        return spark.createDataFrame([], "set_id string, run_id bigint, rule_id string, episodes bigint, "
                                         "duration bigint, occur_pct double")
    episodes = plan.episodes(rule_list).select("set_id", "run_id", "rule_id", "start_time",
                                               "end_time", "duration").distinct()
    sums = episodes.groupBy("set_id", "run_id", "rule_id").agg(
        F.count("*").alias("episodes"), F.sum("duration").cast("bigint").alias("duration"))
    return plan.finish(sums.join(plan.runs_meta.select("run_id", "op_hour"), "run_id", "left")
                       .select("set_id", "run_id", "rule_id", "episodes", "duration",
                               ep.occur_pct("duration", "op_hour").alias("occur_pct")))


def plant4_category_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of plant-4 runs under the latest valid main rule set issued for plant 'P04'.

    Plant 4's own category formulas are not published; its rule set is evaluated with the
    eleven known categories, on plant-4 runs only.
    """
    plan = _plan(spark, folder)
    set_id = _latest_main_sets(plan).get(config.PLANT4_ID)
    if set_id is None:
        return spark.createDataFrame([], "run_id bigint, day date, rule_id string, start_time timestamp_ntz, "
                                         "end_time timestamp_ntz, duration bigint")
    plan.run_days = plan.run_days.where(F.col("plant_no") == 4)     # other days are neither parsed nor unzipped
    return plan.finish(plan.episodes(plan.rules(set_id)).select(*EPISODE_COLUMNS))


def validate_rule_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter rows of every valid rule-set document, with unusable rules marked."""
    return rs.validate_rule_sets(_plan(spark, folder).table("rule_sets"))


def invalid_rule_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-set documents that do not parse."""
    return rs.invalid_documents(_plan(spark, folder).table("rule_sets"))


def daily_category_dwell(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Plant-level daily totals of episodes and flagged seconds per rule category."""
    plan = _plan(spark, folder)
    episodes = plan.episodes(plan.rules(set_id))
    runs = plan.runs_meta.select("run_id", "code", "plant_no")
    return plan.finish(
        episodes.join(runs, "run_id")
        .groupBy("plant_no", "day", category_of("rule_id").alias("category"))
        .agg(F.count("*").alias("episodes"), F.sum("duration").cast("bigint").alias("seconds"),
             F.count_distinct("run_id").alias("runs"), F.count_distinct("code").alias("equipment")))


def longest_episodes(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID,
                     top: int = 10) -> DataFrame:
    """The `top` longest stored episodes of each rule category, ranked without ties.

    A row_number filter lets Spark keep each task's own top rows per category before the
    shuffle (window group limit), so no category's episodes are gathered in one place.
    """
    plan = _plan(spark, folder)
    episodes = (stored_episodes(plan.episodes(plan.rules(set_id)))
                .join(plan.runs_meta.select("run_id", "code"), "run_id")
                .withColumn("category", category_of("rule_id")))
    w = Window.partitionBy("category").orderBy(
        F.col("duration").desc(), F.col("run_id"), F.col("start_time"), F.col("rule_id"))
    return plan.finish(episodes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
                       .select("category", F.col("rank").cast("int"), "run_id", "code", "rule_id",
                               "start_time", "end_time", "duration"))


def equipment_rule_dwell(spark: SparkSession, folder: str, set_id: str = config.DEFAULT_SET_ID) -> DataFrame:
    """Dwell per equipment and rule over the whole period, as share of its operating hours."""
    plan = _plan(spark, folder)
    _, summary = dwell_report_rows(spark, folder, set_id)
    runs = plan.runs_meta
    hours = (runs.where(F.col("op_end").isNotNull())
             .groupBy("code").agg(F.sum(F.coalesce("op_hour", F.lit(0.0))).alias("op_hours")))
    per = (summary.join(runs.select("run_id", "code"), "run_id")
           .groupBy("code", "rule_id")
           .agg(F.count("*").alias("runs"), F.sum("duration").cast("bigint").alias("duration")))
    return (per.join(hours, "code", "left")
            .select("code", "rule_id", "runs", "duration", "op_hours",
                    ep.occur_pct("duration", "op_hours").alias("occur_pct")))
