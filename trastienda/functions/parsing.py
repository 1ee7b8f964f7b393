"""Strict parsers for the numbers, dates, times and booleans stored as strings in extracts.

Spark's casts are too lenient: they accept '7d' and 'NaN' as numbers and '2025-3' as a date.
Each parser validates the format first and never raises on malformed input. They run on nearly
every value in the largest tables, so a fast path recognises well-formed values by comparing a few
bytes, and only the rest fall back to a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.hints import isolate_codegen
from trastienda.functions.text import WHITESPACE_PATTERN

_DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FALSE_PATTERN = "(?i:false)|0"


def read_number(name: str) -> Column:
    """Parse a finite decimal literal as a double; return null if invalid."""
    # Among strings that start and end with a digit, the cast wrongly accepts only hexadecimal
    # literals, which start with '0x'. ':' follows '9' in ASCII.
    has_decimal_prefix = (
        f"({name} >= '1' AND {name} < ':' OR {name} >= '0' AND {name} < '0:')"
    )
    number_sql = f"IF({has_decimal_prefix} AND {_ends_in_digit(name)}, {name}, {_match(name, _DECIMAL_PATTERN)})"
    # Modulo infinity leaves finite numbers unchanged and turns an overflow like '1e999' into NaN.
    return F.expr(f"nanvl(try_cast({number_sql} AS DOUBLE) % double('inf') + 0D, NULL)")


def parse_number(name: str) -> Column:
    """Parse with `read_number`, defaulting missing or invalid values to 0."""
    return isolate_codegen(F.coalesce(read_number(name), F.lit(0.0)))


def parse_quantity(name: str) -> Column:
    """Parse with `parse_number`, clamping negative values to 0."""
    return F.greatest(parse_number(name), F.lit(0.0))


def parse_day(name: str) -> Column:
    """Parse a yyyy-MM-dd date; return null if invalid."""
    has_dashes = " AND ".join(
        f"substr(binary({name}), {pos}, 1) = binary('-')" for pos in (5, 8)
    )
    has_date_format = (
        f"octet_length({name}) = 10 AND {has_dashes} AND {_ends_in_digit(name)}"
    )
    return F.expr(
        f"try_cast(IF({has_date_format}, {name}, {_match(name, _DATE_PATTERN)}) AS DATE)"
    )


def parse_hour(name: str) -> Column:
    """Extract the hour from an HH:mm:ss time; return null if invalid."""
    return F.expr(f"int(left({_match(name, _TIME_PATTERN)}, 2))")


def parse_flag(name: str) -> Column:
    """Parse '0' and 'false' (case-insensitive) as false; anything else, including null, is true."""
    return F.expr(f"{_match(name, _FALSE_PATTERN)} IS NULL")


def _match(name: str, pattern: str) -> str:
    """Build SQL that returns the trimmed value if it fully matches `pattern`, otherwise null."""
    anchored_pattern = rf"^{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z"
    return f"get(regexp_extract_all({name}, r'{anchored_pattern}'), 0)"


def _ends_in_digit(name: str) -> str:
    last_byte = f"substr(binary({name}), -1)"
    return f"{last_byte} >= binary('0') AND {last_byte} <= binary('9')"
