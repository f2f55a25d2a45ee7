"""Sample-level operators: tag mapping, deduplication, day bounds and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.functions.timecols import epoch_seconds
from dwellspark.sources.tag_files import DAY_KEYS, parse_lines, with_file_keys

DK = list(DAY_KEYS)


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One sample per tag and whole second: the line with the greatest seq wins.

    The aggregate is keyed by tag and second, so a busy equipment spreads over many tasks.
    """
    return (samples.groupBy(*DK, "tag_id", "ts")
            .agg(F.max_by("raw", "seq").alias("raw"), F.max("seq").alias("seq"))
            .select(*DK, "tag_id", "ts", "raw", "seq"))


def map_signals(samples: DataFrame, signal_map: DataFrame) -> DataFrame:
    """Attach the signal of each sample's tag id (unknown ids dropped) and epoch seconds `t`."""
    sig = signal_map.select("tag_id", "signal")
    return samples.join(sig, "tag_id").withColumn("t", epoch_seconds("ts"))


def map_packs(packed: DataFrame, signal_map: DataFrame) -> DataFrame:
    """`map_signals` for samples in packs. Of tags that feed no rule only the first and last time are kept."""
    rule = F.col("signal").isin(*config.SIGNALS)
    ends = F.when(F.col("times").isNotNull(), F.array(F.array_min("times"), F.array_max("times")))
    valve = F.col("readings")
    for old, new in config.VALVE_CODES.items():
        valve = F.replace(valve, F.lit(old), F.lit(new))
    return map_signals(packed, signal_map).select(
        *DK, "tag_id", "signal", "t", F.when(rule, F.col("seq")).alias("seq"), F.when(rule, F.col("raw")).alias("raw"),
        F.when(rule, F.col("times")).otherwise(ends).alias("times"), F.when(rule, F.col("seqs")).alias("seqs"),
        F.when(F.col("signal") == "valve", valve).when(rule, F.col("readings")).alias("readings"))


def day_bounds(mapped: DataFrame, latest_end: bool = False) -> DataFrame:
    """Per equipment-day: earliest first sample and earliest last sample over its mapped tags.

    With `latest_end` the day lasts until the last sample of any tag instead.

    Duplicates within a second do not move a tag's first or last second, so this runs on
    mapped samples before deduplication, as two partial aggregations.
    """
    per_tag = (mapped.groupBy(*DK, "tag_id")
               .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t")))
    return (per_tag.groupBy(*DK)
            .agg(F.min("first_t").alias("start_t"),
                 (F.max if latest_end else F.min)("last_t").alias("end_t"),
                 F.count("*").alias("tags")))


def sample_quality(sample_lines: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Quality counts per tag file of the source chosen for each equipment-day.

    `archive_lines` holds (plant_no, code, day, tag_id, seq, line): the non-empty lines of the
    archive members whose day has no folder (folder lines always win).
    """
    folder = with_file_keys(sample_lines.select("path", "seq", "line")).drop("path").withColumn(
        "source", F.lit("dir"))
    zipped = archive_lines.select(*DK, "tag_id", "seq", "line").withColumn("source", F.lit("zip"))
    lines = parse_lines(folder.unionByName(zipped))
    lines = lines.where(F.col("plant_no").isNotNull() & F.col("code").isNotNull()
                        & F.col("day").isNotNull() & F.col("tag_id").isNotNull())
    key = [*DK, "tag_id"]
    kept = F.col("ts").isNotNull()
    by_file = Window.partitionBy(*key, F.col("ts").isNotNull()).orderBy("seq")
    prev_ts = F.lag("ts").over(by_file)
    flagged = lines.withColumn("_earlier", kept & prev_ts.isNotNull() & (F.col("ts") < prev_ts))
    return (flagged.groupBy(*key)
            .agg(F.first("source").alias("source"),
                 F.count("*").alias("lines"),
                 F.count_if(~kept).alias("bad_lines"),
                 F.count_if(kept).alias("kept"),
                 F.count_distinct(F.when(kept, F.col("ts"))).alias("_seconds"),
                 F.count_if(kept & F.col("raw").startswith(config.ERROR_PREFIX)).alias("error_readings"),
                 F.count_if(kept & (F.col("raw") == "")).alias("blank_readings"),
                 F.count_if(F.col("_earlier")).alias("out_of_order"))
            .select(*key, "source", "lines", "bad_lines", "kept",
                    (F.col("kept") - F.col("_seconds")).alias("dup_lines"),
                    "error_readings", "blank_readings", "out_of_order"))
