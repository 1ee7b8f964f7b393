"""Report missing and unparseable source values, which are no longer visible in Silver."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.amounts import safe_ratio
from trastienda.functions.parsing import parse_day, read_number
from trastienda.functions.text import clean_text
from trastienda.operators.frames import union_all
from trastienda.sources import schemas

_PARSERS = {"double": read_number, "date": parse_day}


def unreadable_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing and unparseable values in each double and date column, in one scan per table.

    Silver replaces unparseable numbers with 0. If a POS terminal starts writing decimal commas,
    revenue drops without any increase in null counts. This report exposes such failures.
    """
    counts = union_all(_count_values(name, df) for name, df in raw_tables.items())
    failure_count = F.col("given") - F.col("readable")
    return counts.select("table_name", "total_rows", F.inline("columns")).select(
        "table_name",
        "column_name",
        "total_rows",
        (F.col("total_rows") - F.col("given")).alias("missing_rows"),
        failure_count.alias("unreadable_rows"),
        safe_ratio(100 * failure_count, "total_rows").alias("unreadable_pct"),
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(column: str, data_type: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(clean_text(column) != "").alias("given"),
            F.count(_PARSERS[data_type](column)).alias("readable"),
        )

    types = schemas.column_types(schemas.SILVER[table_name])
    column_stats = [
        build_column_stats(c, types[c]) for c in df.columns if types[c] in _PARSERS
    ]
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("total_rows"),
        F.array(*column_stats).alias("columns"),
    )
