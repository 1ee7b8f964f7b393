"""Performance hints for column expressions. They never affect results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def isolate_codegen(expr: Column) -> Column:
    """Make Spark's code generation compile `expr` into a separate method.

    Subexpression elimination does this for any repeated expression and evaluates it only once.
    Inlining a wide table's parsers yields a method so large that the JIT compiles it late or never.
    """
    return F.greatest(expr, expr)
