"""Storage-independent access to named tables with declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from trastienda.session import map_in_parallel, prepare
from trastienda.sources import schemas
from trastienda.sources.files import Folder

# Spark writes this file last, so its absence indicates an incomplete write.
SUCCESS_MARKER = "_SUCCESS"


class MissingTablesError(FileNotFoundError):
    """Raised when tables required by a job are missing."""

    def __init__(self, names: list[str], location: str) -> None:
        super().__init__(f"Missing from {location}: {', '.join(names)}")
        self.names = names


class TableSet(ABC):
    """Common interface for reading tables from files, Bronze or a database."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = prepare(spark)
        self.place = location

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists and is fully written, even if it is empty."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""

    def require(self, names: Iterable[str]) -> None:
        """Raise one error that lists every missing table."""
        missing = [name for name in names if not self.exists(name)]
        if missing:
            raise MissingTablesError(missing, self.place)

    def available(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that do not exist."""
        return {name: self.read(name) for name in names if self.exists(name)}


class FolderTables(TableSet):
    """Tables stored under a common folder."""

    def __init__(
        self, spark: SparkSession, folder: str, table_schemas: Mapping[str, str]
    ) -> None:
        super().__init__(spark, folder)
        self.folder = Folder(spark, folder)
        self.declared = table_schemas

    def row_counts(self) -> dict[str, int]:
        """Count the readable rows in each declared table that exists."""
        names = filter(self.exists, self.declared)
        return map_in_parallel(self.spark, lambda name: self.read(name).count(), names)


class InputTables(FolderTables):
    """Input tables, each stored as a Parquet file or folder named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.INPUTS)

    def exists(self, name: str) -> bool:
        return self.folder.exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.declared[name]).parquet(
            self.folder / f"{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # By default Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.schema(self.declared[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{name}.parquet"
        # A literal path must be a folder, but a glob pattern can match a single file.
        return reader.parquet(
            self.folder / (f"{{{path}}}" if self.folder.is_file(path) else path)
        )


class Layer(FolderTables):
    """Parquet output tables that are fully overwritten on each write."""

    def exists(self, name: str) -> bool:
        return self.folder.exists(f"{name}/{SUCCESS_MARKER}")

    def read(self, name: str) -> DataFrame:
        self.require([name])
        return self.spark.read.schema(self.declared[name]).parquet(self.folder / name)

    def write(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> None:
        """Overwrite the table, including all partitions, with the declared columns of `df`."""
        columns = dict.fromkeys(
            [*schemas.column_names(self.declared[name]), *partition_by]
        )
        writer = df.selectExpr(*columns).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet(self.folder / name)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
