"""Access to small metadata files stored alongside the tables, via the Hadoop FileSystem API."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the fully qualified path, including the URI scheme."""
        return self._system.makeQualified(self._at()).toString()

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _at(self, name: str = ""):
        return self._hadoop_path(self.path_of(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists, or the directory itself if no name is given."""
        return self._system.exists(self._at(name))

    def names(self) -> list[str]:
        """List the entry names in ascending order."""
        if not self.exists():
            return []
        # Fetch a single "{path,path}" string, because one Py4J call per entry takes seconds for a long history.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._at())
        )
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{self.full_path()}/")[1:])

    def numbers(self, prefix: str) -> list[int]:
        """List the numeric suffixes of entries named ``<prefix><n>`` in ascending order."""
        matches = (
            re.fullmatch(rf"{re.escape(prefix)}(\d+)", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_number(self, prefix: str) -> int:
        """Return the maximum of :meth:`numbers` plus one, or 0 if no entry matches."""
        return max(self.numbers(prefix), default=-1) + 1

    def create(self, name: str, text: str = "", overwrite: bool = False) -> None:
        """Write a small file. Raises ``FileExistsError`` if it already exists and ``overwrite`` is false."""
        try:
            stream = self._system.create(self._at(name), overwrite)
        except Py4JJavaError as error:
            if not overwrite and self.exists(name):
                raise FileExistsError(self.path_of(name)) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, content: object) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.replace_json(temp_name, content)
        self.move(temp_name, self, name)

    def replace_json(self, name: str, content: object) -> None:
        """Write a JSON file, overwriting any existing one."""
        self.create(
            name, json.dumps(content, indent=1, ensure_ascii=False), overwrite=True
        )

    def read_json(self, name: str):
        return json.loads(self.read_text(name))

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry to ``target`` on the same file system. ``new_name`` must not already exist there."""
        if target.exists(new_name) or not self._system.rename(
            self._at(name), target._at(new_name)
        ):
            raise OSError(
                f"cannot rename {self.path_of(name)} to {target.path_of(new_name)}"
            )

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return self.path_of(name)

    @contextmanager
    def borrow_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it when the context exits."""
        temp_path = self.make_temporary_subfolder(prefix)
        try:
            yield temp_path
        finally:
            self._system.delete(self._hadoop_path(temp_path), True)
            self._system.cancelDeleteOnExit(self._hadoop_path(temp_path))

    def modified_at(self, name: str) -> float:
        """Return an entry's modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._at(name)).getModificationTime() / 1000
