"""CSV I/O that preserves commas, quotes, backslashes, line breaks and surrounding whitespace."""

from collections.abc import Collection, Iterable
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.config import Config
from trastienda.session import map_in_parallel
from trastienda.sources import schemas
from trastienda.sources.tables import FolderTables, TableSet

# RFC 4180: quotes are escaped by doubling, and a backslash is a literal character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task per file), so keep exported files small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV, overwriting any files at `path`."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(emptyValue="", lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with empty fields as null. Fail on a header mismatch or malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(
        multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline quoted values by looking for a line with an odd number of quotes."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


class CsvExtracts(FolderTables):
    """Source tables stored as CSV, one file or folder per table, named like `MSTR_TIENDAS.csv`.

    Spark can split a large file across tasks unless a value contains a line break, so each table
    is first checked with a parallel scan. Tables listed in `single_line` are assumed to have no
    multiline values and skip the check. Multiline tables are read with one task per file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, single_line: Collection[str] = ()
    ) -> None:
        super().__init__(spark, folder, schemas.SOURCE)
        self.single_line = single_line
        self._has_line_breaks = cache(partial(has_line_breaks, spark))

    @classmethod
    def configured(cls, spark: SparkSession, config: Config) -> Self:
        return cls(spark, config.folders.extracts, config.extracts.single_line)

    def exists(self, name: str) -> bool:
        return self.folder.exists(_file_name(name))

    def read(self, name: str) -> DataFrame:
        path = self.folder / _file_name(name)
        multiline = name not in self.single_line and self._has_line_breaks(path)
        return read_csv(self.spark, path, self.declared[name], multiline)

    def export(
        self, source: TableSet, names: Iterable[str] = tuple(schemas.SOURCE)
    ) -> None:
        """Export tables from `source` to CSV unchanged, overwriting previous exports."""

        def export_table(name: str) -> None:
            write_csv(source.read(name), self.folder / _file_name(name))

        map_in_parallel(self.spark, export_table, names)
        self._has_line_breaks.cache_clear()


def _file_name(table_name: str) -> str:
    return f"{table_name.upper()}.csv"
