"""Marker files and JSON metadata stored alongside the data on any Hadoop file system: local, HDFS or an object store."""

import json
from typing import Any

from pyspark.sql import SparkSession

from flowlens.errors import InputError


class HadoopFileSystem:
    """File operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_complete(self, directory: str) -> bool:
        """Return whether ``directory`` has the ``_SUCCESS`` marker of a fully committed Spark write."""
        return self.exists(f"{directory}/_SUCCESS")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that a catalog can't resolve it against another directory."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries."""
        fs, hadoop_path = self.locate(directory)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        fs, hadoop_path = self.locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_record(self, path: str, record: dict[str, Any]) -> None:
        """Write a small JSON record, overwriting any existing file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()

    def read_record(self, path: str) -> dict[str, Any] | None:
        """Read a small JSON record. Return None if it is missing or malformed, e.g. truncated by a crash."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def pin(
        self, directory: str, setting: str, requested: Any, default: Any = None
    ) -> Any:
        """Persist a data layout setting for ``directory`` on first use, and return the stored value.

        Requesting a different value later raises ``InputError``, since reads would look for rows in the wrong place.
        """
        path = f"{directory}/_{setting}.json"
        record = self.read_record(path)
        if record is None:
            record = {setting: default if requested is None else requested}
            self.write_record(path, record)
        if requested not in (None, record[setting]):
            raise InputError(
                f"{directory} was written with {setting} {record[setting]!r}, not {requested!r}"
            )
        return record[setting]
