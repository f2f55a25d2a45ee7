"""One lazily built plan over the job's tables, shared by every query.

`DwellPlan` wires the operators together: raw lines and archives to resolved samples, samples
to day segments, segments to run segments, and rules to episodes. Each stage is built once
per plan object, so queries that read several stages (frames and episodes, say) share one
logical plan and Spark reuses the common shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.operators import episodes as ep
from dwellspark.operators import frames, hunting, rules, samples
from dwellspark.session import checkpoint_root
from dwellspark.sources import day_sources, metadata, rule_sets, tag_files
from dwellspark.sources.tables import TABLE_NAMES, read_table

EPISODE_KEYS = ["run_id", "day", "set_id", "rule_id"]

# Spark measures a batch for Python after each row unless its size in bytes is unlimited, which takes longer
# than to fill it. The number of rows in a batch stays limited.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
UNLIMITED = (1 << 31) - 1


class DwellPlan:
    """The job's tables and every derived stage, built on first use."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 samples: DataFrame | None = None, latest_end: bool = False, zero_fill: bool = True):
        """`samples` replaces the samples read from lines and archives, for callers that already
        hold typed samples (plant_no, code, day, tag_id, seq, ts, raw).

        With `latest_end` a day's frame ends with the last sample of any tag, by default with the
        first tag that stops. Without `zero_fill` a signal is NULL, not 0, outside its samples.
        """
        self.spark = spark
        self.tables = tables
        self._given_samples = samples
        self.latest_end, self.zero_fill = latest_end, zero_fill
        self._rules: dict[str, list[rule_sets.Rule]] = {}
        self._persisted: list[DataFrame] = []

    def reuse(self, df: DataFrame) -> DataFrame:
        """Persist a stage read by several branches and fill it at once, so upstream work runs
        once even when later branches start concurrently.

        Persisted partitions lost with an executor are recomputed from lineage.
        """
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        df.select().write.format("noop").mode("overwrite").save()
        return df

    def variant(self, latest_end: bool, zero_fill: bool) -> "DwellPlan":
        """A plan over the same readings, which stay with this plan, with other frame options."""
        if not self.readings.is_cached:
            self.reuse(self.readings)
        other = DwellPlan(self.spark, self.tables, self._given_samples, latest_end, zero_fill)
        other.readings = self.readings
        return other

    def for_days(self, run_days: DataFrame) -> "DwellPlan":
        """A plan over the same tables for some of the run-days; other days are neither parsed nor unzipped."""
        other = DwellPlan(self.spark, self.tables, self._given_samples, self.latest_end, self.zero_fill)
        other.run_days, other._rules = run_days, self._rules
        return other

    def with_runs(self, runs: DataFrame) -> "DwellPlan":
        """A plan over this one's frames for some of its runs (run_id); this plan keeps what both persist."""
        other = DwellPlan(self.spark, self.tables, self._given_samples, self.latest_end, self.zero_fill)
        other.segments = self.segments.join(runs, "run_id", "left_semi")
        other._persisted = self._persisted
        return other

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialise a result with a reliable checkpoint and release the persisted stages."""
        checkpoint_root(self.spark)
        out = result.checkpoint(eager=True)
        self.release()
        return out

    def release(self) -> None:
        """Unpersist every stage persisted by `reuse`."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "DwellPlan":
        """Read the job's tables from a folder of `<name>.parquet` datasets."""
        return cls(spark, {name: read_table(spark, folder, name) for name in TABLE_NAMES})

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    # Metadata -----------------------------------------------------------------------------

    @cached_property
    def runs_meta(self) -> DataFrame:
        return metadata.scan_metadata(self.table("op_runs"), self.table("equipment"))

    @cached_property
    def run_days(self) -> DataFrame:
        return metadata.run_days(self.runs_meta)

    @cached_property
    def signal_map(self) -> DataFrame:
        return metadata.tag_signal_map(self.table("tag_catalog"))

    # Samples ------------------------------------------------------------------------------

    @cached_property
    def samples(self) -> DataFrame:
        if self._given_samples is not None:
            return self._given_samples
        return day_sources.resolve_day_sources(self.table("sample_lines"), self.table("day_archives"))

    @cached_property
    def run_samples(self) -> DataFrame:
        """Samples of the equipment-days that runs touch; other days are neither parsed nor unzipped.

        Bad lines are among them, with ts NULL.
        """
        if self._given_samples is not None:
            return self._given_samples
        wanted, found = self._run_folders
        lines, archives = day_sources.of_folders(self.table("sample_lines"), self.table("day_archives"), wanted)
        return day_sources.resolve_day_sources(lines, archives, found, drop_bad=False)

    @cached_property
    def _run_folders(self) -> tuple[DataFrame, DataFrame]:
        """The day folders that runs touch, and all those that have lines."""
        # Persisted folder lists have a known size, by which Spark decides whether to broadcast them. They are
        # not joined before: Spark would join the lines instead, and cut the folder out of the path of each.
        return (self.reuse(self.run_days.select("folder").distinct()),
                self.reuse(tag_files.folder_names(self.table("sample_lines"))))

    @cached_property
    def mapped(self) -> DataFrame:
        # Tags that feed no rule (cell voltages and the like) only count towards the day
        # bounds, so only their times are kept; this keeps the shuffle small where one
        # equipment logs many fast tags.
        rule = F.col("signal").isin(*config.SIGNALS)
        return samples.map_signals(self.run_samples, self.signal_map).select(
            "plant_no", "code", "day", "tag_id", "signal", "t",
            F.when(rule, F.col("seq")).alias("seq"), F.when(rule, F.col("raw")).alias("raw"))

    def keep_mapped(self) -> None:
        """Persist the mapped samples, for callers that read them more than once."""
        if not self.mapped.is_cached:
            self.reuse(self.mapped)

    @cached_property
    def readings(self) -> DataFrame:
        """The mapped samples that frames are built from: in packs, unless they were given or are kept one by one."""
        if self._given_samples is not None or ("mapped" in self.__dict__ and self.mapped.is_cached):
            return self.mapped
        packed = day_sources.packed_day_sources(self.table("sample_lines"), self.table("day_archives"), *self._run_folders)
        return samples.map_packs(packed, self.signal_map)

    # Frames -------------------------------------------------------------------------------

    @cached_property
    def segments(self) -> DataFrame:
        windows = frames.run_day_windows(self.runs_meta, self.run_days)
        found, conf = frames.run_frames(self.readings, windows, self.zero_fill, self.latest_end), self.spark.conf
        before = conf.get(BATCH_BYTES_KEY)
        conf.set(BATCH_BYTES_KEY, UNLIMITED)
        try:
            return frames.segments_of(self.reuse(found))
        finally:
            conf.set(BATCH_BYTES_KEY, before)

    @cached_property
    def gate(self) -> DataFrame:
        return frames.run_day_gate(self.segments, self.run_days)

    @cached_property
    def gated_segments(self) -> DataFrame:
        return frames.passing(self.segments)

    def frame(self) -> DataFrame:
        """The per-second frame of every run-day."""
        return frames.expand_seconds(self.segments)

    # Rules --------------------------------------------------------------------------------

    @cached_property
    def validated_rules(self) -> DataFrame:
        return rule_sets.validate_rule_sets(self.table("rule_sets"))

    def rules(self, set_id: str = config.DEFAULT_SET_ID) -> list[rule_sets.Rule]:
        """Usable rules of one set; raises InvalidRuleSet before any sample is read."""
        if set_id not in self._rules:
            self._rules[set_id] = rule_sets.load_rule_set(self.table("rule_sets"), set_id)
        return self._rules[set_id]

    def rules_where(self, condition) -> list[rule_sets.Rule]:
        """Usable rules of every valid document matching a condition on rule_sets columns."""
        docs = rule_sets.parsed_documents(self.table("rule_sets")).where(F.col("valid") & condition)
        ids = [r["set_id"] for r in docs.select("set_id").collect()]
        if not ids:
            return []
        return rule_sets.rules_of(self.validated_rules, ids)

    # Flags and episodes -------------------------------------------------------------------

    def hunting_stages(self, rule_list: list[rule_sets.Rule], gated: bool = True) -> dict[str, DataFrame] | None:
        seg = self.gated_segments if gated else self.segments
        phase = rules.phase_segments(seg, rule_list)
        if phase is None:
            return None
        phase = self.reuse(phase)
        points = hunting.change_points(phase)
        hits = hunting.hunting_hits(points)
        sections = hunting.hunting_sections(hits)
        flagged = hunting.section_phase_intervals(phase, sections)
        return {"phase": phase, "points": points, "hits": hits, "sections": sections,
                "flagged": flagged}

    def flagged_intervals(self, rule_list: list[rule_sets.Rule], gated: bool = True) -> DataFrame:
        """(run_id, day, set_id, rule_id, s, e): flagged seconds of every rule as intervals."""
        seg = self.gated_segments if gated else self.segments
        out = rules.flagged_intervals(seg, rule_list)
        hunt = self.hunting_stages(rule_list, gated)
        if hunt is not None:
            out = out.unionByName(hunt["flagged"])
        return out

    def episodes(self, rule_list: list[rule_sets.Rule], gated: bool = True) -> DataFrame:
        """run_id, day, set_id, rule_id, start_time, end_time, duration of every episode."""
        merged = ep.merge_intervals(self.flagged_intervals(rule_list, gated), EPISODE_KEYS)
        return ep.with_episode_columns(merged, EPISODE_KEYS)
