"""Zipped day archives: `p0N/CODE/YYYYMMDD.zip` holding one `TAG_ID.dat` member per tag.

Only the unzip runs in Python (`mapInPandas`, on executors, one archive at a time); the member
text is split into lines and parsed by the same column expressions as folder files.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.sources.tag_files import DAY_KEYS, SAMPLE_COLUMNS, parse_lines, path_keys

# The kernels below run in Python workers; shipping this module by value keeps them
# self-contained, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _unzipper(carry: list[str]):
    """Build the unzip function; `carry` names input columns copied onto every output row."""

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io
        import zipfile

        columns = [*carry, "tag_id", "text", "error"]
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                base = tuple(rec[c] for c in carry)

                def row(tag_id: str | None, text: str | None, error: Exception | None, base=base) -> pd.DataFrame:
                    said = None if error is None else f"{type(error).__name__}: {error}"
                    return pd.DataFrame([(*base, tag_id, text, said)], columns=columns)

                try:
                    archive = zipfile.ZipFile(io.BytesIO(bytes(rec["content"])))
                except Exception as exc:  # a corrupt archive is reported, not fatal
                    yield row(None, None, exc)
                    continue
                with archive:
                    for info in archive.infolist():
                        if info.is_dir() or not info.filename.endswith(".dat"):
                            continue
                        tag_id = info.filename[:-len(".dat")]
                        try:
                            text = archive.read(info).decode("utf-8", errors="replace")
                        except Exception as exc:  # so is a corrupt member; those after it are read
                            yield row(tag_id, None, exc)
                        else:
                            yield row(tag_id, text, None)

    return unzip


def archive_members(day_archives: DataFrame) -> DataFrame:
    """Unzip every archive on the cluster: one row per `.dat` member, one error row for an archive
    that cannot be opened.

    Output: the input columns except `content`, plus tag_id, text (UTF-8 member text) and error.
    A member that cannot be read has an error instead of text. Members leave the worker one by one.
    """
    carry = [f.name for f in day_archives.schema.fields if f.name != "content"]
    schema = T.StructType([f for f in day_archives.schema.fields if f.name != "content"] + [
        T.StructField("tag_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("error", T.StringType()),
    ])
    return day_archives.mapInPandas(_unzipper(carry), schema)


def archive_failures(day_archives: DataFrame) -> DataFrame:
    """Archives and members that could not be read: path, tag_id (NULL for a whole archive), error."""
    return (archive_members(day_archives.select("path", "content"))
            .where(F.col("error").isNotNull()).select("path", "tag_id", "error"))


def member_lines(members: DataFrame) -> DataFrame:
    """Split member text at CRLF or LF; seq counts every line, empty lines are then dropped.

    The empty piece after a final line end is dropped like any empty line, so a last line
    without a line end is kept.
    """
    carry = [c for c in members.columns if c not in ("text", "error")]
    return (members.where(F.col("error").isNull())
            .select(*carry, F.posexplode(F.split("text", "\r?\n")).alias("seq", "line"))
            .where(F.col("line") != "")
            .withColumn("seq", F.col("seq").cast("bigint")))


def with_archive_keys(df: DataFrame) -> DataFrame:
    keys = path_keys(F.col("path"), ".zip")
    return df.select("*", *[keys[k].alias(k) for k in DAY_KEYS])


def ingest_tag_archives(day_archives: DataFrame) -> DataFrame:
    """Typed samples from zipped day archives, parsed exactly like folder files."""
    keyed = with_archive_keys(day_archives.select("path", "content"))
    keyed = keyed.where(F.col("plant_no").isNotNull() & F.col("code").isNotNull()
                        & F.col("day").isNotNull())
    return archive_samples(keyed)


def archive_samples(keyed_archives: DataFrame) -> DataFrame:
    """Samples of archives that already carry plant_no, code and day columns."""
    members = archive_members(keyed_archives.select("path", "content", *DAY_KEYS))
    parsed = parse_lines(member_lines(members))
    return parsed.where(F.col("ts").isNotNull()).select(*SAMPLE_COLUMNS)
