"""Stock movement marts: shrinkage, inter-store transfers and FIFO ageing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.amounts import (
    exact_sum,
    exact_sum_over,
    combine_amount_parts,
    split_amount,
    exact_subtract,
    exact_add,
    exact_multiply,
)
from trastienda.functions.labels import any_null
from trastienda.layers.facts import ARTICLE_STORE_KEYS, deduplicate_sales
from trastienda.layers.silver import OTHER_ZONE
from trastienda.marts.stock import get_latest_snapshots
from trastienda.operators.copies import split_duplicate_candidates
from trastienda.operators.frames import (
    repartition_by_row_count,
    filter_without_pushdown,
    materialise,
    union_all,
)
from trastienda.operators.ordered import sort_into_slices, with_running_sums

ZONE_COLUMN = "zona_distribucion_asignada"
MOVEMENT_COLUMNS = ["recibidas", "devueltas", "vendidas"]


def compute_shrinkage(
    stock: DataFrame, receipts: DataFrame, sales: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute unexplained stock loss between consecutive snapshots of each article and store.

    Snapshots and movements are aggregated into a daily timeline, so windows have at most one row per day.
    The timeline has nearly one row per movement, so the partition count scales with the row count.
    """

    def to_timeline(
        df: DataFrame, date_col: str, units_col: str, alias: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            *ARTICLE_STORE_KEYS,
            F.col(date_col).alias("day"),
            F.col(units_col).alias(alias),
            *extra_cols,
        )

    unique_sales, duplicate_candidates = split_duplicate_candidates(sales, "id_trans")
    deduped_sales = union_all(
        [
            unique_sales,
            deduplicate_sales(
                duplicate_candidates, *ARTICLE_STORE_KEYS, "fec_trans", "qty_vendida"
            ),
        ]
    )
    approved_returns = returns.filter("estado_devolucion = 'approved'")
    return_events = approved_returns.select(
        "id_devolucion", *ARTICLE_STORE_KEYS, "fec_devolucion", "qty_devuelta"
    )
    timeline = union_all(
        [
            to_timeline(
                stock, "fec_snapshot", "stock_fisico", "stock_final", "id_snapshot"
            ),
            to_timeline(receipts, "fec_recepcion", "qty_recibida", "recibidas"),
            to_timeline(
                return_events.distinct(), "fec_devolucion", "qty_devuelta", "devueltas"
            ),
            to_timeline(deduped_sales, "fec_trans", "qty_vendida", "vendidas"),
        ]
    )
    movement_totals = [exact_sum(name).alias(name) for name in MOVEMENT_COLUMNS]
    n_rows = timeline.count()
    daily_keys = [*ARTICLE_STORE_KEYS, "day"]
    events = repartition_by_row_count(
        filter_without_pushdown(timeline, ~any_null(daily_keys)), daily_keys, n_rows
    )
    closing_stock = F.max_by("stock_final", "id_snapshot").alias("stock_final")
    window = Window.partitionBy(*ARTICLE_STORE_KEYS)
    next_snapshot_date = F.min(F.when(F.isnotnull("stock_final"), F.col("day")))
    lag_columns = {"desde": F.lag("hasta"), "stock_inicial": F.lag("stock_final")}
    return (
        repartition_by_row_count(
            events.groupBy(*daily_keys).agg(*movement_totals, closing_stock),
            ARTICLE_STORE_KEYS,
            n_rows,
        )
        .withColumn("hasta", next_snapshot_date.over(window.orderBy(F.desc("day"))))
        .dropna(subset="hasta")
        .groupBy(*ARTICLE_STORE_KEYS, "hasta")
        .agg(*movement_totals, F.max("stock_final").alias("stock_final"))
        .withColumns(
            {
                name: expr.over(window.orderBy("hasta"))
                for name, expr in lag_columns.items()
            }
        )
        .dropna(subset="desde")
        .withColumn("came_in", exact_add("recibidas", "devueltas"))
        .withColumn("moved", exact_subtract("came_in", "vendidas"))
        .withColumn("fall", exact_subtract("stock_inicial", "stock_final"))
        .withColumn("merma", exact_add("fall", "moved"))
        .select(
            *ARTICLE_STORE_KEYS,
            "desde",
            "hasta",
            "stock_inicial",
            *MOVEMENT_COLUMNS,
            "stock_final",
            "merma",
        )
    )


def plan_transfers(
    stock: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Plan transfers from surplus stores to deficit stores within each zone, largest first.

    Surpluses and deficits get separate running totals. Each interval between consecutive totals is
    one transfer, which avoids a pairwise join of stores. A window covers only one zone's stores.
    """
    group_keys = ["art_id", ZONE_COLUMN]
    has_surplus = F.col("spare") > 0
    store_id = F.col("id_tienda")
    running_total = F.col("reach")
    allocation_window = Window.partitionBy(*group_keys, has_surplus).orderBy(
        F.desc("units"), store_id
    )
    reverse_window = Window.partitionBy(*group_keys).orderBy(running_total.desc())
    endpoint_conditions = {"tienda_origen": has_surplus, "tienda_destino": ~has_surplus}
    stock_positions = (
        get_latest_snapshots(stock)
        .join(products, "art_id", "left_semi")
        .join(
            stores.select("id_tienda", ZONE_COLUMN).filter(
                F.col(ZONE_COLUMN) != OTHER_ZONE
            ),
            "id_tienda",
        )
        .withColumn("bound", exact_add("stock_reservado", "stock_minimo_config"))
        .withColumn("spare", exact_subtract("stock_fisico", "bound"))
        .withColumn("units", F.greatest("spare", -exact_add("spare", "stock_transito")))
    )
    return (
        filter_without_pushdown(stock_positions, F.col("units") > 0)
        .withColumn("reach", exact_sum_over("units", allocation_window))
        .groupBy(*group_keys, running_total)
        .agg(
            *(
                F.max(F.when(condition, store_id)).alias(name)
                for name, condition in endpoint_conditions.items()
            )
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(reverse_window)
                for name in endpoint_conditions
            }
        )
        .withColumn("start", F.lead(running_total, 1, 0.0).over(reverse_window))
        .dropna(subset=list(endpoint_conditions))
        .select(
            *group_keys,
            *endpoint_conditions,
            exact_subtract(running_total, "start").alias("unidades"),
        )
    )


def compute_fifo_ageing(
    stock: DataFrame, receipts: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Allocate stock on hand to received lots, assuming FIFO consumption, and compute their age.

    Stock not covered by any receipt goes to an extra lot with a null ID, treated as the oldest.
    """
    stock_positions = materialise(
        get_latest_snapshots(
            stock.select(
                *ARTICLE_STORE_KEYS, "fec_snapshot", "id_snapshot", "stock_fisico"
            )
        )
        .filter("stock_fisico > 0")
        .join(stores, "id_tienda", "left_semi")
        .join(products.select("art_id", "precio_lista"), "art_id")
    )
    lots = receipts.join(stock_positions, ARTICLE_STORE_KEYS).filter(
        "qty_recibida > 0 AND fec_recepcion <= fec_snapshot"
    )
    capped_lots = union_all([lots, stock_positions]).withColumn(
        "size", F.least("qty_recibida", "stock_fisico")
    )
    sorted_lots = sort_into_slices(
        capped_lots,
        [*ARTICLE_STORE_KEYS, F.desc("fec_recepcion"), F.desc("id_recepcion")],
    )
    millionths, remainder = split_amount("size")
    allocated_lots = (
        with_running_sums(
            sorted_lots, ARTICLE_STORE_KEYS, millionths=millionths, rest=remainder
        )
        .withColumn(
            "newer",
            combine_amount_parts(
                F.col("millionths") - millionths, F.col("rest") - remainder
            ),
        )
        .withColumn(
            "unidades", F.least("size", exact_subtract("stock_fisico", "newer"))
        )
    )
    return filter_without_pushdown(allocated_lots, F.col("unidades") > 0).select(
        *(*ARTICLE_STORE_KEYS, "fec_snapshot", "id_recepcion", "fec_recepcion"),
        F.datediff("fec_snapshot", "fec_recepcion").cast("bigint").alias("edad_dias"),
        "unidades",
        exact_multiply("unidades", "precio_lista").alias("valor_lista"),
    )
