"""Lightweight metadata operations on any Hadoop-compatible file system, using the session's credentials."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from contextlib import closing, suppress
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Spark's null placeholder, and the characters that it percent-encodes, in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

_SCHEME_AND_AUTHORITY = re.compile(r"(?:[^:/]+:)?(?://[^/]*)?")
_FILE_SYSTEM_CACHE: WeakKeyDictionary[
    SparkSession, dict[str, tuple[JavaClass, JavaObject]]
] = WeakKeyDictionary()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the file system and qualified path. Lookups copy the Hadoop config, so they are cached per session."""
    session_cache = _FILE_SYSTEM_CACHE.setdefault(spark, {})
    cache_key = _SCHEME_AND_AUTHORITY.match(path)[0]
    if cache_key not in session_cache:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        session_cache[cache_key] = path_class, path_class(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
    path_class, file_system = session_cache[cache_key]
    return file_system, file_system.makeQualified(path_class(path))


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    return _resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


class ManagedFolder:
    """A uniquely named folder under ``parent``. Only managed folders can be removed through this module."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = prefix + uuid.uuid4().hex
        self._file_system, self._location = _resolve(spark, f"{parent}/{self.name}")
        self.path: str = self._location.toString()

    def remove(self) -> None:
        """Recursively remove the folder and its contents."""
        self._file_system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A new, empty folder that is removed at the end of a ``with`` block, or else when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent, f"{label}-")
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"could not create a folder in {parent}")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Remove the folder immediately."""
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden and marker files, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        name for name in names if "=" in name or not name.startswith(("_", "."))
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    file_system, target_path = _resolve(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        _resolve(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False without changing anything if the path already exists."""
    file_system, target_path = _resolve(spark, path)
    temp_path = _resolve(spark, f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}")[
        1
    ]
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if target_path.toUri().getScheme() == "file":
            # A POSIX rename silently overwrites an existing target, whereas creating a hard link fails.
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
        if not file_system.exists(target_path) and file_system.rename(
            temp_path, target_path
        ):
            return True
        if not file_system.exists(target_path):
            raise OSError(f"could not publish {path}")
        return False
    finally:
        file_system.delete(temp_path, False)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style ``column=value`` folder name that Spark writes for a partition value."""
    text = NULL_PARTITION if value is None or value == "" else str(value)
    return (
        column
        + "="
        + _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
    )


def partition_value(folder: str) -> str | None:
    """Parse the last partition value in a folder path as a string, or None for the null partition."""
    text = folder.rpartition("=")[2]
    return None if text == NULL_PARTITION else unquote(text)
