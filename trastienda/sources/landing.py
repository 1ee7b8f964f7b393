"""Parse store sales files line by line so that a malformed line cannot affect other records.

Spark's CSV reader silently repairs stray quotes and merges subsequent lines into a field with an
unclosed quote. This parser validates each line strictly and quarantines any that fail.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.labels import any_of, first_match
from trastienda.operators.frames import cached, materialise, union_all
from trastienda.operators.ordered import with_rank
from trastienda.sources import schemas
from trastienda.sources.tables import Layer

_SALE_SCHEMA = schemas.SOURCE["trans_ventas"]
_FIELDS = schemas.column_names(_SALE_SCHEMA)
_ID_COLUMNS = [
    name
    for name, dtype in schemas.column_types(_SALE_SCHEMA).items()
    if dtype == "bigint"
]

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(_FIELDS) - 1}}}\z"
)
# Some POS terminals write IDs as spreadsheet-style floats, e.g. '123.0'.
_ID_PATTERN = r"^-?[0-9]++(?=(?:\.0)?\z)"

LANDING_SCHEMAS = {
    "accepted": f"file_name string, line_no bigint, {_SALE_SCHEMA}",
    "quarantine": "file_name string, line_no bigint, raw_line string, status string",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as numbered lines, preserving order across file splits."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("raw_line"),
    )
    numbered = with_rank(materialise(lines), ["file_name"], ["split", "place"])
    return numbered.select("file_name", F.col("rank").alias("line_no"), "raw_line")


def land_sales(lines: DataFrame, folder: str) -> DataFrame:
    """Write the accepted and quarantine tables and return their rows with a parse status."""
    landing = Layer(lines.sparkSession, folder, LANDING_SCHEMAS)
    with cached(parse_lines(lines)) as parsed:
        landing.write("accepted", parsed.filter("status = 'ok'"))
        landing.write("quarantine", parsed.filter("status <> 'ok'"))
    accepted = landing.read("accepted").withColumn("status", F.lit("ok"))
    results = union_all([accepted, landing.read("quarantine")])
    return results.select("file_name", "line_no", "status", *_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into fields and a `status`, skipping empty lines and headers.

    The status is 'bad_shape' unless the line has exactly eleven well-formed fields, 'bad_id' if
    the sale ID is missing or any ID is not a 64-bit integer, and otherwise 'ok'.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    records = lines.filter(~line.isin("", ",".join(_FIELDS))).withColumn(
        "fields", _split_fields(line)
    )
    values = {
        name: _unquote(F.get(fields, index)) for index, name in enumerate(_FIELDS)
    }
    unquoted = records.withColumns(values)
    ids = {
        name: F.regexp_substr(name, F.lit(_ID_PATTERN)).try_cast("bigint")
        for name in _ID_COLUMNS
    }
    cast_failures = (F.isnotnull(name) & value.isNull() for name, value in ids.items())
    error_conditions = {
        "bad_shape": F.size(fields) != len(_FIELDS),
        "bad_id": F.isnull("id_trans") | any_of(cast_failures),
    }
    return unquoted.withColumns(
        ids | {"status": first_match(error_conditions, "ok")}
    ).drop("fields")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return an empty array if quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), quoted_fields)
        .otherwise(F.array())
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )
