"""File utilities built on the Hadoop FileSystem API, for any path Spark can read (HDFS, object stores, local)."""

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Entry:
    """Metadata for a file or directory."""

    path: str
    modified_at: datetime

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path. Spark's readers would otherwise treat ``trial [a].csv`` as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark treats a file with this name as metadata and skips it on read."""
    return name.startswith(("_", "."))


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local filesystem path, or ``None`` if the path is only accessible through Hadoop."""
    fs, hadoop_path = resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_blocks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Yield a file's content in blocks, decompressed based on its extension. Meant for reading the start of a file."""
    fs, hadoop_path = resolve(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        while block := stream.readNBytes(4096):
            yield bytes(block)


def list_entries(spark: SparkSession, path: str, hidden: bool = False) -> list[Entry]:
    """List a directory's direct children, including hidden ones if ``hidden`` is set. Empty if the path is missing."""
    fs, hadoop_path = resolve(spark, path)
    entries = map(
        _entry_from_status, fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    )
    return [entry for entry in entries if hidden or not is_hidden(entry.name)]


def _entry_from_status(status: JavaObject) -> Entry:
    modified_at = _EPOCH + timedelta(milliseconds=status.getModificationTime())
    return Entry(status.getPath().toString(), modified_at)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path).close()


def rename_files(spark: SparkSession, pattern: str, name: str) -> None:
    """Rename each file matching ``pattern`` to ``name`` within its directory. Existing files are never overwritten."""
    fs, hadoop_path = resolve(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        source = status.getPath()
        target = _path_class(spark)(source.getParent(), name)
        if not fs.exists(target) and not fs.rename(source, target):
            raise OSError(f"could not rename {source.toString()} to {name}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raises ``FileExistsError`` if the path exists."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory created by ``make_temporary_folder``. No-op for any other path."""
    fs, hadoop_path = resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
