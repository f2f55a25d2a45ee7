"""Runs, equipment and the tag catalog: routing runs to plant folders and tags to signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.functions.text import folder_of


def scan_metadata(op_runs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Runs joined to their equipment row (code compared as exact text) with the plant number.

    plant_no is 4 for plant id 'P04' and 3 otherwise, NULL plant ids included. Runs whose code
    has no equipment row are dropped; open runs are kept.
    """
    eq = equipment.select(F.col("code").alias("eq_code"), "plant_id")
    runs = op_runs.select("run_id", "code", "op_start", "op_end", "op_hour")
    joined = runs.join(eq, runs["code"].cast("string") == eq["eq_code"], "inner")
    plant_no = F.when(F.col("plant_id") == config.PLANT4_ID, F.lit(4)).otherwise(F.lit(3))
    return joined.select("run_id", "code", "op_start", "op_end", "op_hour", "plant_id",
                         plant_no.alias("plant_no"))


def run_days(runs_meta: DataFrame) -> DataFrame:
    """One row per run and calendar day it touches, with the folder and archive to read."""
    closed = runs_meta.where(F.col("op_end").isNotNull() & (F.col("op_end") >= F.col("op_start")))
    days = closed.select(
        "run_id", "code", "plant_no",
        F.explode(F.sequence(F.to_date("op_start"), F.to_date("op_end"))).alias("day"))
    folder = folder_of("plant_no", "code", "day")
    return days.select("run_id", "code", "plant_no", "day", folder.alias("folder"),
                       F.concat(folder, F.lit(".zip")).alias("archive"))


def _resolved_names(tag_catalog: DataFrame) -> DataFrame:
    """Catalog rows of this site with the resolved name; NULL name means excluded."""
    name0 = F.replace(F.col("tag_desc"), F.lit(" "), F.lit(""))
    excluded = (name0.startswith(config.EXCLUDED_PREFIX)
                | name0.isin(*config.EXCLUDED_NAMES) | name0.isNull())
    renamed = name0
    for old, new in config.RENAMED_NAMES.items():
        renamed = F.when(renamed == old, F.lit(new)).otherwise(renamed)
    renamed = F.replace(renamed, F.lit(config.REMOVED_TEXT), F.lit(""))
    name = F.when(~excluded & (renamed != config.DROPPED_NAME), renamed)
    return tag_catalog.select("*", name.alias("name"))


def _signal_of(name) -> F.Column:
    expr = None
    for tag_name, signal in config.NAME_TO_SIGNAL.items():
        expr = (F.when(name == tag_name, F.lit(signal)) if expr is None
                else expr.when(name == tag_name, F.lit(signal)))
    return expr.otherwise(name)


def tag_signal_map(tag_catalog: DataFrame) -> DataFrame:
    """One signal name per usable tag id of this site.

    Keeps codes starting with '1'; removes spaces from the name; drops anode tags, excluded
    placeholders and the duplicated voltage tag; drops tag ids listed with two different names; a
    tag id listed under several codes with one name is shown under the lowest code;
    where two tag ids of one code feed the same signal, keeps the greatest tag id.
    """
    site = tag_catalog.where(F.col("code").startswith("1"))
    named = _resolved_names(site).where(F.col("name").isNotNull()).select("code", "tag_id", "name")
    unique = (named.groupBy("tag_id")
              .agg(F.count_distinct("name").alias("names"), F.min("code").alias("code"), F.min("name").alias("name"))
              .where(F.col("names") == 1)
              .select(F.col("tag_id"), F.col("code").try_cast("int").alias("code"), "name",
                      _signal_of(F.col("name")).alias("signal")))
    by_signal = Window.partitionBy("code", "signal")
    return (unique.withColumn("_top", F.max("tag_id").over(by_signal))
            .where(F.col("tag_id") == F.col("_top"))
            .select("tag_id", "code", "name", "signal"))


def catalog_issues(tag_catalog: DataFrame) -> DataFrame:
    """Catalog rows the job cannot use as given, with the first reason that applies.

    other_site: code does not start with '1'; excluded: the name is dropped by the naming rules;
    ambiguous: the tag id resolves to two or more names; shadowed: a greater tag id of the same
    code feeds the same signal; repeated: the row occurs more than once.
    """
    rows = tag_catalog.groupBy("code", "tag_id", "tag_desc").agg(F.count("*").alias("copies"))
    resolved = _resolved_names(rows.select("code", "tag_id", "tag_desc", "copies"))
    usable = F.col("code").startswith("1") & F.col("name").isNotNull()
    by_tag = Window.partitionBy("tag_id")
    names = F.size(F.collect_set(F.when(usable, F.col("name"))).over(by_tag))
    top = (tag_signal_map(tag_catalog).groupBy("code", "signal")
           .agg(F.max("tag_id").alias("top_tag")).withColumnRenamed("code", "code_int"))
    ranked = (resolved.withColumn("names", names)
              .withColumn("signal", F.when(usable, _signal_of(F.col("name"))))
              .withColumn("code_int", F.col("code").try_cast("int"))
              .join(top, ["code_int", "signal"], "left"))
    issue = (F.when(~F.col("code").startswith("1"), F.lit("other_site"))
             .when(F.col("name").isNull(), F.lit("excluded"))
             .when(F.col("names") > 1, F.lit("ambiguous"))
             .when(F.col("top_tag").isNotNull() & (F.col("top_tag") > F.col("tag_id")), F.lit("shadowed"))
             .when(F.col("copies") > 1, F.lit("repeated")))
    return (ranked.select("code", "tag_id", "tag_desc", "copies", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


# Reference SQL (DuckDB dialect, tables as views under their names), used to test the jobs.

SCAN_METADATA_SQL = """
SELECT r.run_id, r.code, r.op_start, r.op_end, r.op_hour, e.plant_id,
       CASE WHEN e.plant_id = 'P04' THEN 4 ELSE 3 END AS plant_no
FROM op_runs r JOIN equipment e ON e.code = CAST(r.code AS VARCHAR)
"""

RUN_DAYS_SQL = f"""
WITH m AS ({SCAN_METADATA_SQL}),
d AS (
  SELECT run_id, code, plant_no, CAST(g.d AS DATE) AS day
  FROM m, unnest(generate_series(CAST(op_start AS DATE), CAST(op_end AS DATE), INTERVAL 1 DAY)) AS g(d)
  WHERE op_end IS NOT NULL AND op_end >= op_start)
SELECT run_id, code, plant_no, day,
       'p0' || plant_no || '/' || code || '/' || strftime(day, '%Y%m%d') AS folder,
       'p0' || plant_no || '/' || code || '/' || strftime(day, '%Y%m%d') || '.zip' AS archive
FROM d
"""

_SIGNAL_CASE = "CASE name " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in config.NAME_TO_SIGNAL.items()) + " ELSE name END"
_RESOLVED_NAME = """
CASE WHEN n0 IS NULL OR starts_with(n0, '양극') OR n0 IN ('col1', 'col2') THEN NULL
     WHEN replace(CASE WHEN n0 = 'col3' THEN 'ProcValve' ELSE n0 END, 'Cell', '') = '전압''''전압' THEN NULL
     ELSE replace(CASE WHEN n0 = 'col3' THEN 'ProcValve' ELSE n0 END, 'Cell', '') END
"""

TAG_SIGNAL_MAP_SQL = f"""
WITH r AS (SELECT code, tag_id, replace(tag_desc, ' ', '') AS n0 FROM tag_catalog WHERE code LIKE '1%'),
k AS (SELECT DISTINCT code, tag_id, {_RESOLVED_NAME} AS name FROM r),
u AS (SELECT tag_id, min(code) AS code, min(name) AS name FROM k WHERE name IS NOT NULL
      GROUP BY tag_id HAVING count(DISTINCT name) = 1),
s AS (SELECT tag_id, CAST(code AS INTEGER) AS code, name, {_SIGNAL_CASE} AS signal FROM u)
SELECT tag_id, code, name, signal FROM s
WHERE tag_id = (SELECT max(tag_id) FROM s s2 WHERE s2.code = s.code AND s2.signal = s.signal)
"""

CATALOG_ISSUES_SQL = f"""
WITH g AS (SELECT code, tag_id, tag_desc, count(*) AS copies FROM tag_catalog GROUP BY ALL),
r AS (SELECT *, replace(tag_desc, ' ', '') AS n0 FROM g),
n AS (SELECT *, {_RESOLVED_NAME} AS name FROM r),
names AS (SELECT tag_id, count(DISTINCT name) AS names FROM n
          WHERE code LIKE '1%' AND name IS NOT NULL GROUP BY tag_id),
top AS (SELECT code, signal, max(tag_id) AS top_tag FROM ({TAG_SIGNAL_MAP_SQL}) GROUP BY ALL),
j AS (SELECT n.*, names.names, top.top_tag FROM n
      LEFT JOIN names USING (tag_id)
      LEFT JOIN top ON n.code LIKE '1%' AND n.name IS NOT NULL AND top.code = TRY_CAST(n.code AS INTEGER)
                   AND top.signal = {_SIGNAL_CASE.replace('name', 'n.name')}),
i AS (SELECT code, tag_id, tag_desc, copies,
             CASE WHEN NOT code LIKE '1%' THEN 'other_site' WHEN name IS NULL THEN 'excluded'
                  WHEN names > 1 THEN 'ambiguous' WHEN top_tag > tag_id THEN 'shadowed'
                  WHEN copies > 1 THEN 'repeated' END AS issue FROM j)
SELECT * FROM i WHERE issue IS NOT NULL
"""
