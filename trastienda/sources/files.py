"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

BYTES_PER_MB = 1_048_576


class Folder:
    """A folder on a Hadoop-compatible file system, for marker files, state records and reports.

    Table data never goes through this class; Spark reads and writes that on the executors.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.address = path.rstrip("/")
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._storage = self._to_path(path).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.address}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not know Spark's default file system."""
        return (
            self._storage.makeQualified(self._to_path(self.address))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._storage.isFile(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._storage.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def last_number(self, template: str) -> int:
        """Return the highest number among files numbered consecutively from 1, or 0 if none exist.

        Exponential search needs only a few dozen probes, whereas listing slows with every file.
        """
        upper_bound = 1
        while self.exists(template.format(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, key=lambda n: not self.exists(template.format(n))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._storage.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"{self / name} is damaged") from error
            raise
        finally:
            stream.close()

    def write_text(self, name: str, text: str, *, exclusive: bool = False) -> None:
        self.write_bytes(name, text.encode("utf-8"), exclusive=exclusive)

    def write_bytes(
        self, name: str, content: bytes, *, exclusive: bool = False
    ) -> None:
        """Write a file atomically, so readers never see partial content.

        With `exclusive`, only the first write to `name` succeeds; others raise `FileExistsError`.
        """
        parent, separator, _ = name.rpartition("/")
        temp_path = self._path(f"{parent}{separator}.draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self._rename(temp_path, self._path(name), overwrite=not exclusive)
        except Py4JJavaError as error:
            if exclusive and self.exists(name):
                raise FileExistsError(self / name) from error
            raise

    def read_record(self, name: str) -> dict | None:
        """Read a JSON record, or return None if the file does not exist."""
        return json.loads(self.read_text(name)) if self.exists(name) else None

    def write_record(self, name: str, record: dict, *, exclusive: bool = False) -> None:
        """Write a record as one line of JSON, which Spark can read as a row."""
        self.write_text(
            name, json.dumps(record, default=str) + "\n", exclusive=exclusive
        )

    def copy_file(self, name: str, target: Self) -> None:
        """Copy a file to `target` under the same name, possibly across file systems."""
        delete_source, overwrite = False, True
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._storage,
            self._path(name),
            target._storage,
            target._path(name),
            delete_source,
            overwrite,
            self._settings,
        )

    def _rename(self, source: JavaObject, target: JavaObject, overwrite: bool) -> None:
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        context_class.getFileContext(self._storage.getUri(), self._settings).rename(
            source, target, options
        )

    def _path(self, name: str) -> JavaObject:
        return self._to_path(self / name)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit at the latest.

    This is the only folder type that supports deletion, so unrelated files are never removed.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._to_path(self.address)
        if self._storage.exists(self._made):
            raise FileExistsError(self.address)
        self._storage.mkdirs(self._made)
        self._storage.deleteOnExit(self._made)

    def remove(self) -> None:
        self._storage.delete(self._made, True)
        self._storage.cancelDeleteOnExit(self._made)
