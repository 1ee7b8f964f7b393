"""Trastienda: a data platform for a retail chain, built on Spark.

Transforms raw extracts into audited Bronze tables, cleaned Silver tables and a Gold star schema.
Includes data quality checks, incremental loads, streaming jobs, reports and models.
"""

__version__ = "0.1.0"
