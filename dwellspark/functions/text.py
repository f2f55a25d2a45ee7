"""Small string expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_of(rule_id: Column | str) -> Column:
    """Rule category: the rule id up to its first '-', or all of it when it has none."""
    rid = F.col(rule_id) if isinstance(rule_id, str) else rule_id
    return F.substring_index(rid, "-", 1)


def folder_of(plant_no: Column | str, code: Column | str, day: Column | str) -> Column:
    """Day folder path 'p0N/CODE/YYYYMMDD' of a plant number, equipment code and date."""
    p = F.col(plant_no) if isinstance(plant_no, str) else plant_no
    c = F.col(code) if isinstance(code, str) else code
    d = F.col(day) if isinstance(day, str) else day
    return F.concat_ws("/", F.concat(F.lit("p0"), p.cast("string")), c.cast("string"),
                       F.date_format(d, "yyyyMMdd"))


def to_double(text: Column) -> Column:
    """Text to double; unparsable text and NaN give NULL."""
    return F.nanvl(text.try_cast("double"), F.lit(None).cast("double"))
