"""Maintain the current stock position per article and store from a stream of stock snapshots."""

from pyspark.sql import DataFrame

from trastienda.config import DEFAULT_RULES, BusinessRules
from trastienda.layers.facts import (
    ARTICLE_STORE_KEYS,
    recent_units,
    with_stock_coverage,
)
from trastienda.layers.silver import clean_stock
from trastienda.operators.copies import get_latest_records
from trastienda.operators.frames import materialise
from trastienda.sources import schemas
from trastienda.sources.versioned import by_id_range
from trastienda.streaming.job import MergingJob

_SNAPSHOT_COLUMNS = [*ARTICLE_STORE_KEYS, "id_snapshot", "fec_snapshot", "stock_fisico"]
_POSITION_COLUMNS = [*_SNAPSHOT_COLUMNS, "cobertura_dias", "alerta_quiebre"]


class StockPositionStream(MergingJob):
    """Upsert the latest snapshot per article and store, with days of cover from recent `sales`.

    Each store's snapshots arrive together, so the table is partitioned by store.
    """

    def __init__(
        self, folder: str, sales: DataFrame, rules: BusinessRules = DEFAULT_RULES
    ) -> None:
        super().__init__(sales.sparkSession, folder)
        self.rules = rules
        self.recent_units = materialise(recent_units(sales, rules))
        self.positions = self.table(
            "positions",
            schemas.project_schema(schemas.GOLD["fact_inventario"], _POSITION_COLUMNS),
            by_id_range("id_tienda", width=1),
            writers=1,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_stock(stream.select(*_SNAPSHOT_COLUMNS)).dropna(
            subset=[*ARTICLE_STORE_KEYS, "fec_snapshot"]
        )

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        partitions = self.positions.touched_by(rows)
        snapshots = rows.unionByName(
            self.positions.read(partitions).select(*_SNAPSHOT_COLUMNS)
        )
        latest = get_latest_records(
            snapshots, ARTICLE_STORE_KEYS, ["fec_snapshot", "id_snapshot"]
        )
        positions = with_stock_coverage(
            latest.join(self.recent_units, ARTICLE_STORE_KEYS, "left"), self.rules
        )
        self.positions.replace(partitions, positions)

    def result(self) -> DataFrame:
        return self.positions.read()
