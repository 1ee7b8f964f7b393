"""Expressions for cleaning free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.hints import isolate_codegen

# Matches one Unicode whitespace character or one of the four ASCII separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

_TRIM_PATTERN = (
    rf"^{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"
)


def clean_text(name: str) -> Column:
    """Trim leading and trailing whitespace; return null if the input is an empty string.

    Spark's `trim` removes only plain spaces and regexes are slow, so values that start and end
    with visible ASCII (nearly all of them) skip the regex and are returned unchanged.
    """
    cleaned = F.expr(f"""
        CASE WHEN {name} >= '!' AND {name} < '~'
              AND substr(binary({name}), -1) >= X'21' AND substr(binary({name}), -1) <= X'7E'
             THEN {name}
             WHEN {name} <> '' THEN regexp_replace({name}, r'{_TRIM_PATTERN}', '')
        END""")
    return isolate_codegen(cleaned)


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of letters, e.g. 'costa-rica' becomes 'Costa-Rica'."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def pseudonym(name: str) -> Column:
    """Hash an integer ID's decimal string with SHA-256 and return the lowercase hex digest."""
    return F.sha2(F.col(name).cast("string"), 256)
