"""Find the CSV snapshots in a landing folder."""

from pyspark.sql import SparkSession

from roadsieve.session import scratch_folder
from roadsieve.sources.filesystem import Entry, is_hidden, list_entries, mounted_path

SNAPSHOT_SUFFIX = ".csv"


def list_snapshots(spark: SparkSession, folder: str) -> list[Entry]:
    """List the folder's ``*.csv`` entries by modification time, newest first, breaking ties by name.

    A snapshot is one file or a folder of part files. Dates in names are ignored, and the listing is not recursive.
    """
    snapshots = [
        entry
        for entry in list_entries(spark, folder, hidden=True)
        if entry.name.endswith(SNAPSHOT_SUFFIX)
    ]
    return sorted(
        snapshots, key=lambda entry: (-entry.modified_at.timestamp(), entry.name)
    )


def newest_snapshot(spark: SparkSession, folder: str) -> Entry:
    """Return the most recently modified snapshot, or raise ``FileNotFoundError`` if there is none."""
    snapshots = list_snapshots(spark, folder)
    if not snapshots:
        raise FileNotFoundError(f"{folder} holds no CSV snapshot")
    return snapshots[0]


def readable_path(spark: SparkSession, path: str) -> str:
    """Return a path that Spark can use to read the snapshot.

    Spark skips names that start with ``_`` or ``.``, and Hadoop cannot open a name with a colon. On a mounted file
    system such a snapshot is read through a symlink in the shared scratch folder. Otherwise ``ValueError`` is raised.
    """
    name = path.rstrip("/").rpartition("/")[2]
    if not is_hidden(name) and ":" not in name:
        return path
    link_path = f"{scratch_folder(spark, 'link')}/snapshot{SNAPSHOT_SUFFIX}"
    local_link = mounted_path(spark, link_path)
    local_target = mounted_path(spark, path)
    if not local_link or not local_target:
        raise ValueError(
            f"{path}: Spark cannot read a name that has a colon or starts with '_' or '.'; rename it"
        )
    local_link.symlink_to(local_target)
    return link_path
