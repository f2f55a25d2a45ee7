"""Per-tag day files: `p0N/CODE/YYYYMMDD/TAG_ID.dat`, one `timestamp,value` line per sample.

The files arrive as rows of (path, seq, line), as written by `spark.read.text` with the line
number attached, or as stored in a table. Parsing is pure column expressions, so it runs inside
whole-stage codegen and scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line starts with 'yyyy-MM-dd HH:mm:ss', an optional fraction of a second and its first comma.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?,"

SAMPLE_COLUMNS = ("plant_no", "code", "day", "tag_id", "seq", "ts", "raw")
DAY_KEYS = ("plant_no", "code", "day")


def _part(path: Column, i: int) -> Column:
    """The i-th '/'-separated part of a path (1-based)."""
    return F.substring_index(F.substring_index(path, "/", i), "/", -1)


def _yyyymmdd(text: Column) -> Column:
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2),
                       F.substring(text, 7, 2)).try_cast("date")


def _tag_id(path: Column) -> Column:
    name = F.substring_index(path, "/", -1)
    return F.when(name.endswith(".dat"), name.substr(F.lit(1), F.length(name) - 4))


def path_keys(path: Column, suffix: str) -> dict[str, Column]:
    """Keys of a day path: 'p0N/CODE/YYYYMMDD/TAG.dat' (suffix '.dat') or 'p0N/CODE/YYYYMMDD.zip'.

    The keys stand at the end of the path, so absolute paths and URLs work as well. Plain substring
    functions, no regular expressions: the keys are computed for every line.
    """
    whole, path = path, F.substring_index(path, "/", -4 if suffix == ".dat" else -3)
    keys = {
        "plant_no": F.substring(_part(path, 1), 3, 9).try_cast("int"),
        "code": _part(path, 2).try_cast("int"),
    }
    if suffix == ".dat":
        keys["day"] = _yyyymmdd(_part(path, 3))
        keys["tag_id"] = _tag_id(whole)
    else:
        last = _part(path, 3)
        keys["day"] = F.when(last.endswith(suffix), _yyyymmdd(F.substring_index(last, ".", 1)))
    return keys


def with_file_keys(lines: DataFrame) -> DataFrame:
    """Add those of plant_no, code, day and tag_id that the lines lack, parsed from the `path` of each."""
    keys = {k: v for k, v in path_keys(F.col("path"), ".dat").items() if k not in lines.columns}
    return lines.select("*", *[v.alias(k) for k, v in keys.items()])


def parse_line_columns(line: Column) -> dict[str, Column]:
    """Split a line at its first comma: the timestamp text before it, raw text after it.

    `ts` is NULL when the line has no comma, when the text is not a well-formed timestamp,
    or when it names an impossible date-time; fractions of a second are floored.
    """
    # Every digit and separator must be at its place; the cast then rejects impossible dates and times.
    ts = F.when(line.rlike(TIMESTAMP_PATTERN), F.substring(line, 1, 19).try_cast("timestamp_ntz"))
    raw = F.when(F.instr(line, ",") > 0, line.substr(F.instr(line, ",") + 1, F.length(line)))
    return {"ts": ts, "raw": raw}


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse `line` into ts and raw, keeping every input row (ts NULL marks a dropped line)."""
    cols = parse_line_columns(F.col("line"))
    return df.select("*", *[v.alias(k) for k, v in cols.items()])


def ingest_tag_files(sample_lines: DataFrame, drop_bad: bool = True) -> DataFrame:
    """Typed samples from raw file lines; bad lines (no comma, header, junk, bad date) dropped.

    Repeated lines and repeated seconds are all kept; deduplication is a separate step. Without `drop_bad`
    bad lines stay, with ts NULL: Spark would parse each timestamp twice, to filter and to return it.
    """
    known = [k for k in DAY_KEYS if k in sample_lines.columns]
    parsed = parse_lines(with_file_keys(sample_lines.select("path", "seq", "line", *known)))
    return (parsed.where(F.col("ts").isNotNull()) if drop_bad else parsed).select(*SAMPLE_COLUMNS)


def dropped_lines_per_file(sample_lines: DataFrame) -> DataFrame:
    """Side output of ingestion: lines and dropped lines per file (partial aggregation per task)."""
    parsed = parse_lines(sample_lines.select("path", "line"))
    return (parsed.groupBy("path")
            .agg(F.count("*").alias("lines"),
                 F.count_if(F.col("ts").isNull()).alias("dropped")))


def folder_names(sample_lines: DataFrame) -> DataFrame:
    """Distinct day folders 'p0N/CODE/YYYYMMDD' that hold at least one file.

    Paths are de-duplicated first, so a folder is cut out once a file, not once a line; joins compare
    these strings, so no key is parsed per line.
    """
    return sample_lines.select("path").distinct().select(folder_name().alias("folder")).distinct()


def folder_name() -> Column:
    """The day folder 'p0N/CODE/YYYYMMDD' of a line's path."""
    return F.substring_index(F.substring_index("path", "/", -4), "/", 3)


def folder_days(sample_lines: DataFrame) -> DataFrame:
    """Distinct (plant_no, code, day) that have at least one file in a day folder.

    Keys are parsed from the distinct folders only. Two folder texts naming the same keys
    give the keys twice, which semi and anti joins ignore.
    """
    keys = path_keys(F.concat(F.col("folder"), F.lit(".zip")), ".zip")
    return folder_names(sample_lines).select(*[keys[k].alias(k) for k in DAY_KEYS])


def write_samples(samples: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store typed samples as Parquet partitioned by day, so later jobs prune by date."""
    samples.write.mode(mode).partitionBy("day").parquet(path)


# Reference SQL (DuckDB dialect) of `ingest_tag_files`, used to test the job.
INGEST_TAG_FILES_SQL = r"""
WITH p AS (
  SELECT path, seq, line, split_part(line, ',', 1) AS ts_text, strpos(line, ',') AS comma
  FROM sample_lines)
SELECT CAST(substr(split_part(path, '/', 1), 3) AS INTEGER) AS plant_no,
       CAST(split_part(path, '/', 2) AS INTEGER) AS code,
       CAST(strptime(split_part(path, '/', 3), '%Y%m%d') AS DATE) AS day,
       regexp_replace(split_part(path, '/', 4), '\.dat$', '') AS tag_id,
       seq,
       try_strptime(substr(ts_text, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts,
       substr(line, comma + 1) AS raw
FROM p
WHERE comma > 0
  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
  AND try_strptime(substr(ts_text, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
