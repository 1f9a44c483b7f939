"""Versioned storage for job outputs, on any file system that Spark can write to.

Each output is written to a new version directory, such as ``<root>/<name>/v00001``, and gets a commit
marker once complete. Readers use the latest committed version. A rerun therefore replaces the output
atomically, a failed run leaves the last committed version in place, and nothing is ever deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import shared_dir

log = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_RECORD_FILE = "record.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class Store:
    """Named, versioned tables, records and reports under one root. Assumes one writer per name at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, out_dir: str | None
    ) -> "Store":
        """Return a store at ``out_dir``, defaulting to a new path in the application's shared directory."""
        return cls(
            spark, out_dir or f"{shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> "Store":
        """Return a store rooted at a subdirectory, for grouping related outputs."""
        return Store(self.spark, f"{self.root}/{name}")

    @contextmanager
    def new_version(self, name: str, start_version: int | None = None) -> Iterator[str]:
        """Yield an unused path and commit it as the current version if the block succeeds.

        Writers that track their own versions can pass ``start_version`` to avoid listing the existing ones.
        """
        start_version = (
            max(self._versions(name), default=0) + 1
            if start_version is None
            else start_version
        )
        paths = (self._version_path(name, version) for version in count(start_version))
        path = next(
            path for path in paths if not self._files.exists(self._hadoop_path(path))
        )
        yield path
        self._write_text(f"{path}/{_COMPLETE}", "")
        log.info("wrote %s", path)

    def has(self, name: str) -> bool:
        """Return whether a committed version of ``name`` exists."""
        return self._newest_complete(name) is not None

    def path(self, name: str) -> str:
        """Return the directory of the current version of ``name``."""
        path = self._newest_complete(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {name!r} in {self.root}")
        return path

    def publish(self, name: str) -> None:
        """List the current version's files in ``<name>/MANIFEST``, for tools that are not version-aware."""
        files = (
            entry.getPath()
            for entry in self._files.listStatus(self._hadoop_path(self.path(name)))
        )
        lines = sorted(
            f"{file.toString()}\n"
            for file in files
            if not file.getName().startswith(("_", "."))
        )
        self._write_text(f"{self.root}/{name}/MANIFEST", "".join(lines), overwrite=True)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the new files."""
        with self.new_version(name) as path:
            df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines and return a DataFrame backed by the new files."""
        with self.new_version(name) as path:
            df.write.json(path, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(path)

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a small record as one line of JSON."""
        with self.new_version(name) as path:
            self._write_text(f"{path}/{_RECORD_FILE}", json.dumps(record) + "\n")

    def read_record(self, name: str) -> dict[str, Any]:
        """Read the current version of a record."""
        stream = self._files.open(
            self._hadoop_path(f"{self.path(name)}/{_RECORD_FILE}")
        )
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def report(self, name: str, results: DataFrame | dict[str, Any]) -> None:
        """Write ``results`` as JSON Lines under ``reports/``. Single records are also logged."""
        if isinstance(results, DataFrame):
            self.write_json(f"reports/{name}", results)
        else:
            log.info("%s: %s", name, results)
            self.write_record(f"reports/{name}", results)

    def read_report(self, name: str) -> DataFrame:
        """Read the current version of a report."""
        return self.spark.read.json(self.path(f"reports/{name}"))

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"

    def _versions(self, name: str) -> list[int]:
        directory = self._hadoop_path(f"{self.root}/{name}")
        if not self._files.exists(directory):
            return []
        matches = (
            _VERSION_PATTERN.fullmatch(entry.getPath().getName())
            for entry in self._files.listStatus(directory)
        )
        return [int(match[1]) for match in matches if match]

    def _newest_complete(self, name: str) -> str | None:
        paths = (
            self._version_path(name, version)
            for version in sorted(self._versions(name), reverse=True)
        )
        return next(
            (
                path
                for path in paths
                if self._files.exists(self._hadoop_path(f"{path}/{_COMPLETE}"))
            ),
            None,
        )

    def _write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        stream = self._files.create(self._hadoop_path(path), overwrite)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
