"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_MARKER = ".tallyglass"


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        if not len(paths):
            return []
        # Fetch as one string, '{path,path}', because thousands of Py4J calls would take seconds.
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        _, *names = f",{joined_paths[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file in the directory."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically, so readers never see a partial file."""
        self.publish(name, json.dumps(content, indent=1, sort_keys=True).encode())

    def read_latest(self) -> dict:
        """Return the latest version written by :meth:`publish_next`, or an empty dict if none."""
        names = self.names()
        return self.read_json(names[-1]) if names else {}

    def publish_next(self, content: dict) -> None:
        """Write a JSON file named with the next sequential version number."""
        latest_version = max(self.names(), default="0").removesuffix(".json")
        self.publish_json(f"{int(latest_version) + 1:010d}.json", content)

    def publish(self, name: str, content: bytes) -> None:
        """Write a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was published by another writer"
            )

    @contextmanager
    def as_output(self) -> Iterator[None]:
        """Guard an overwrite of the directory, raising an error if it contains unrelated data.

        A completed output contains ``OUTPUT_MARKER``, which also covers its partitions. Overwriting
        deletes that marker, so a second one is placed next to the directory during the write and
        remains if the write is interrupted.
        """
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        parent = self._path.getParent()
        in_progress_marker = hadoop_path(
            parent, f".{self._path.getName()}{OUTPUT_MARKER}"
        )
        was_interrupted = self._files.exists(in_progress_marker)
        if not was_interrupted:
            markers = (
                hadoop_path(folder, OUTPUT_MARKER) for folder in (self._path, parent)
            )
            is_unmarked = self._files.exists(self._path) and not any(
                map(self._files.exists, markers)
            )
            if is_unmarked and len(self._files.listStatus(self._path)):
                raise FileExistsError(
                    f"{self._path.toString()} is not an output of this library"
                )
            self._files.createNewFile(in_progress_marker)
        yield
        self._files.createNewFile(self._child(OUTPUT_MARKER))
        if not was_interrupted:
            self._files.delete(in_progress_marker, False)

    def discard(self) -> None:
        """Recursively delete a directory created by this run."""
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark a temporary directory created by this run for deletion on application exit."""
        self._files.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)
