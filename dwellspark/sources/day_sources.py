"""Choose one source per equipment-day: the day folder wins over that day's archive.

The choice is made on day keys before anything is unzipped, so archives shadowed by a folder
are never opened. Folder and archive samples are never mixed for one day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.sources.archives import archive_members, archive_samples, member_lines, with_archive_keys
from dwellspark.sources.line_packs import pack_lines
from dwellspark.sources.tag_files import (
    DAY_KEYS, folder_name, folder_names, ingest_tag_files, parse_lines, path_keys, with_file_keys)


def of_folders(sample_lines: DataFrame, day_archives: DataFrame, folders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines and archives of some equipment-days, given as distinct `folder`; always whole days.

    Lines get plant_no, code and day from their folder, so these are parsed once a folder, not once a line.
    """
    keys = path_keys(F.concat("folder", F.lit(".zip")), ".zip")
    keyed = folders.select("folder", *[keys[k].alias(k) for k in DAY_KEYS])
    lines = sample_lines.withColumn("folder", folder_name()).join(keyed, "folder")
    archives = day_archives.withColumn("folder", _archive_folder()).join(folders, "folder", "left_semi")
    return lines.drop("folder"), archives.drop("folder")


def archives_to_read(sample_lines: DataFrame, day_archives: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """Archives (path, content, plant_no, code, day) whose day has no folder file.

    `folders` are the day folders of the lines, for callers that hold them already: where Spark knows
    that they are few, it broadcasts them and does not shuffle the archives.

    The archive 'p0N/CODE/YYYYMMDD.zip' is compared with the folder 'p0N/CODE/YYYYMMDD' as
    text, before anything is unzipped.
    """
    todo = (day_archives.select("path", "content", _archive_folder().alias("folder"))
            .join(folder_names(sample_lines) if folders is None else folders, "folder", "left_anti").drop("folder"))
    keyed = with_archive_keys(todo)
    return keyed.where(F.col("plant_no").isNotNull() & F.col("code").isNotNull()
                       & F.col("day").isNotNull())


def resolve_day_sources(sample_lines: DataFrame, day_archives: DataFrame, folders: DataFrame | None = None,
                        drop_bad: bool = True) -> DataFrame:
    """Samples of every equipment-day from its folder ('dir') or else its archive ('zip').

    Without `drop_bad` bad lines of folders stay, with ts NULL.
    """
    from_dir = ingest_tag_files(sample_lines, drop_bad).withColumn("source", F.lit("dir"))
    from_zip = archive_samples(archives_to_read(sample_lines, day_archives, folders)).withColumn(
        "source", F.lit("zip"))
    return from_dir.unionByName(from_zip)


def packed_day_sources(sample_lines: DataFrame, day_archives: DataFrame, wanted: DataFrame, found: DataFrame) -> DataFrame:
    """Like `resolve_day_sources` for the folders `wanted`, with the lines of each tag file in packs.

    `found` are all folders that have lines. Lines that are not packed are parsed to `ts` and `raw`.
    """
    lines, archives = of_folders(pack_lines(sample_lines, ["path"]), day_archives, wanted)
    members = archive_members(archives_to_read(sample_lines, archives, found).select("path", "content", *DAY_KEYS))
    keys = [*DAY_KEYS, "tag_id"]
    packed = with_file_keys(lines).drop("path").unionByName(pack_lines(member_lines(members), keys))
    return parse_lines(packed).drop("line")


def _archive_folder() -> Column:
    """The day folder 'p0N/CODE/YYYYMMDD' that an archive's path stands for."""
    path = F.substring_index("path", "/", -3)
    return path.substr(F.lit(1), F.length(path) - 4)


def lines_without_archive(sample_lines: DataFrame, day_archives: DataFrame) -> DataFrame:
    """Lines of the day folders that have no archive, as if the other folders had not arrived yet."""
    return sample_lines.withColumn("folder", folder_name()).join(
        day_archives.select(_archive_folder().alias("folder")).distinct(), "folder", "left_anti").drop("folder")


def last_day(sample_lines: DataFrame, day_archives: DataFrame) -> date | None:
    """The latest day that has a folder or an archive."""
    folders = folder_names(sample_lines).unionByName(day_archives.select(_archive_folder().alias("folder")))
    day = path_keys(F.concat("folder", F.lit(".zip")), ".zip")["day"]
    return folders.agg(F.max(day)).first()[0]
