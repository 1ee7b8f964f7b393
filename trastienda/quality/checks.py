"""Data quality checks on the stored layers: existence, row counts, foreign keys and business rules.

Each group of checks runs on the tables that exist and skips the rest. The report marks skipped
checks as failed, so a missing table never hides the results for other tables.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.config import ANONYMOUS_MEMBER_ID, QualityRules
from trastienda.layers.lake import Lake
from trastienda.operators.frames import create_local_dataframe, union_all
from trastienda.operators.joins import split_by_bitmap_filter
from trastienda.quality.gate import close_gate_on
from trastienda.session import map_in_parallel
from trastienda.sources import schemas
from trastienda.sources.tables import TableSet

PASS, FAIL = "PASS", "FAIL"

Tables = Mapping[str, DataFrame]


class Check(NamedTuple):
    """The unique key of a row in the quality report."""

    layer: str
    table_name: str
    check_name: str

    def __str__(self) -> str:
        return ".".join(self)


class CheckResult(NamedTuple):
    """A PASS or FAIL status with its supporting metrics or reason."""

    status: str
    detail: str


class ForeignKey(NamedTuple):
    """A constraint that every value of `table.column` exists in `parent.parent_column`."""

    table: str
    column: str
    parent: str
    parent_column: str


class Rule(NamedTuple):
    """A SQL `condition` that every row must satisfy, or at least one row if `any_row` is set."""

    table: str
    name: str
    condition: str
    any_row: bool = False

    def violations(self) -> Column:
        """Count violations, treating a null condition as not satisfied."""
        passing_count = F.count_if(F.expr(self.condition))
        return (
            (passing_count == 0).cast("bigint")
            if self.any_row
            else F.count("*") - passing_count
        )


# Foreign keys from the fact tables to other Gold tables.
FOREIGN_KEYS = (
    ForeignKey("fact_ventas", "id_miembro", "dim_clientes", "id_miembro"),
    ForeignKey("fact_ventas", "art_id", "dim_productos", "art_id"),
    ForeignKey("fact_ventas", "id_tienda", "dim_tiendas", "id_tienda"),
    ForeignKey("fact_inventario", "art_id", "dim_productos", "art_id"),
    ForeignKey("fact_devoluciones", "id_trans_origen", "fact_ventas", "id_trans"),
)

# Invariants of the Gold layer.
BUSINESS_RULES = (
    Rule(
        "dim_clientes",
        "anonymous_exists",
        f"id_miembro = {ANONYMOUS_MEMBER_ID}",
        any_row=True,
    ),
    Rule("fact_ventas", "net_not_negative", "vr_venta_neto >= 0"),
    Rule("fact_inventario", "coverage_present", "cobertura_dias IS NOT NULL"),
    Rule(
        "fact_inventario",
        "alert_needs_consumption",
        "NOT alerta_quiebre OR promedio_consumo_14dias > 0",
    ),
    Rule(
        "fact_devoluciones", "return_rate_not_negative", "tasa_devolucion_articulo >= 0"
    ),
    Rule(
        "fact_rfm_clientes",
        "scores_in_range",
        "r_score BETWEEN 1 AND 5 AND f_score BETWEEN 1 AND 5 AND m_score BETWEEN 1 AND 5",
    ),
)

FOREIGN_KEY_TABLES = sorted(
    {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
)
BUSINESS_RULE_TABLES = sorted({rule.table for rule in BUSINESS_RULES})


def run_quality_checks(bronze: TableSet, lake: Lake, rules: QualityRules) -> DataFrame:
    """Run all checks on the stored tables and record the results as evidence.

    If quality gates are enabled, failures raise `QualityGateError` after the evidence is written.
    """
    missing_table_result = CheckResult(FAIL, "a table that it needs is missing")
    results = _check_presence(bronze, lake) | dict.fromkeys(
        _content_checks(rules), missing_table_result
    )
    results |= _check_contents(bronze, lake, rules)

    failed = [str(check) for check, result in results.items() if result.status == FAIL]
    totals = {
        "checks": len(results),
        "passed": len(results) - len(failed),
        "failed": len(failed),
    }
    details = {str(check): " - ".join(result) for check, result in results.items()}
    rows = [(*check, *result) for check, result in results.items()]
    report = lake.evidence.record("quality_report", rows, totals | details)
    if rules.gates:
        close_gate_on("Quality checks", failed)
    return report


def check_row_counts(
    bronze: Tables, gold: Tables, rules: QualityRules
) -> list[DataFrame]:
    """Check minimum row counts for source tables and exact row counts for Gold tables."""
    row_count = F.col("row_count")
    expected = F.col("expected")
    check_specs = [
        ("bronze", "minimum_rows", row_count >= expected, bronze, rules.minimum_rows),
        ("gold", "exact_rows", row_count == expected, gold, rules.exact_rows),
    ]
    return [
        tables[name]
        .agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(check_name).alias("check_name"),
            F.count("*").alias("row_count"),
            F.lit(threshold).cast("bigint").alias("expected"),
        )
        .withColumn("status", _status(pass_condition))
        for layer, check_name, pass_condition, tables, thresholds in check_specs
        for name, threshold in thresholds.items()
        if name in tables
    ]


def check_foreign_keys(gold: Tables) -> list[DataFrame]:
    """Count total and orphaned rows for each foreign key. Null keys count as violations.

    Child and parent keys are unioned into one aggregation, so partial aggregation reduces a hot
    key to one row per partition before the shuffle.
    """
    keys = [key for key in FOREIGN_KEYS if key.table in gold and key.parent in gold]
    if not keys:
        return []
    is_orphan = F.col("dangling")
    counts = (
        _union_key_values(gold, keys)
        .groupBy("key_no", "value")
        .agg(
            F.count_if(~F.col("offered")).alias("uses"),
            (F.isnull("value") | ~F.bool_or("offered")).alias("dangling"),
        )
        .groupBy("key_no")
        .agg(
            F.sum("uses").alias("rows_checked"),
            F.sum(F.when(is_orphan, F.col("uses"))).alias("violations"),
            F.count_if(is_orphan & F.isnotnull("value")).alias("missing_keys"),
        )
    )
    check_names = create_local_dataframe(
        counts.sparkSession,
        [(key_index, key.table, key.column) for key_index, key in enumerate(keys)],
        "key_no int, table_name string, check_name string",
    )
    results = check_names.join(counts, "key_no", "left").drop("key_no").fillna(0)
    return [results.withColumn("status", _status(F.col("violations") == 0))]


def _union_key_values(gold: Tables, keys: list[ForeignKey]) -> DataFrame:
    """Union child and parent key values, tagged with `key_no` and `offered` (true for parents).

    A parent that is itself a fact table has far more keys than are referenced, so it is pruned
    with a bitmap filter first.
    """

    def build_key_struct(key_index: int, column: str, is_parent: bool) -> Column:
        fields = {
            "key_no": F.lit(key_index),
            "value": F.col(column),
            "offered": F.lit(is_parent),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    structs_by_table = defaultdict(list)
    filtered = []
    fact_tables = {key.table for key in FOREIGN_KEYS}
    for key_index, key in enumerate(keys):
        structs_by_table[key.table].append(
            build_key_struct(key_index, key.column, is_parent=False)
        )
        parent_struct = build_key_struct(key_index, key.parent_column, is_parent=True)
        if key.parent in fact_tables:
            child_keys = gold[key.table].select(
                F.col(key.column).alias(key.parent_column)
            )
            filtered.append(
                (
                    split_by_bitmap_filter(
                        gold[key.parent], child_keys, key.parent_column
                    )[0],
                    [parent_struct],
                )
            )
        else:
            structs_by_table[key.parent].append(parent_struct)
    unfiltered = [(gold[name], structs) for name, structs in structs_by_table.items()]
    return union_all(
        df.select(F.inline(F.array(*structs))) for df, structs in unfiltered + filtered
    )


def check_business_rules(gold: Tables) -> list[DataFrame]:
    """Count the violations of each business rule, scanning each table once."""

    def check_table(name: str) -> DataFrame:
        violation_counts = [
            r.violations().alias(r.name) for r in BUSINESS_RULES if r.table == name
        ]
        return (
            gold[name]
            .agg(F.count("*").alias("rows_checked"), *violation_counts)
            .unpivot("rows_checked", None, "check_name", "violations")
            .select(
                F.lit(name).alias("table_name"),
                "check_name",
                "rows_checked",
                "violations",
            )
            .withColumn("status", _status(F.col("violations") == 0))
        )

    return [check_table(name) for name in BUSINESS_RULE_TABLES if name in gold]


def _status(pass_condition: Column) -> Column:
    return F.when(pass_condition, PASS).otherwise(FAIL)


def _check_presence(bronze: TableSet, lake: Lake) -> dict[Check, CheckResult]:
    layers = {
        "bronze": (bronze, schemas.SOURCE),
        "silver": (lake.silver, schemas.SILVER),
        "gold": (lake.gold, schemas.GOLD),
    }
    return {
        Check(layer, name, "exists"): CheckResult(
            PASS if tables.exists(name) else FAIL, f"looked for in {tables.place}"
        )
        for layer, (tables, names) in layers.items()
        for name in names
    }


def _content_checks(rules: QualityRules) -> list[Check]:
    """List the checks that read table data."""
    return [
        *(Check("bronze", name, "minimum_rows") for name in rules.minimum_rows),
        *(Check("gold", name, "exact_rows") for name in rules.exact_rows),
        *(Check("gold", key.table, key.column) for key in FOREIGN_KEYS),
        *(Check("gold", rule.table, rule.name) for rule in BUSINESS_RULES),
    ]


def _check_contents(
    bronze: TableSet, lake: Lake, rules: QualityRules
) -> dict[Check, CheckResult]:
    """Run every content check whose tables exist, reporting its metrics in `detail`."""
    gold = lake.gold.available(schemas.GOLD)
    check_builders = [
        lambda: check_foreign_keys(gold),
        lambda: check_row_counts(bronze.available(rules.minimum_rows), gold, rules),
        lambda: check_business_rules(gold),
    ]

    def collect_results(build_checks: Callable[[], list[DataFrame]]) -> list[dict]:
        checks = build_checks()
        return [row.asDict() for row in union_all(checks).collect()] if checks else []

    results = {}
    for rows in map_in_parallel(lake.spark, collect_results, check_builders).values():
        for row in rows:
            check = Check(
                row.pop("layer", "gold"), row.pop("table_name"), row.pop("check_name")
            )
            status = row.pop("status")
            results[check] = CheckResult(
                status, ", ".join(f"{name}={n}" for name, n in row.items())
            )
    return results
