"""End-to-end runs: retries, restarts, quality gates, locking, reports and publication."""

from dataclasses import replace

import pytest
from tests.rows import count, refund, sale, values
from trastienda.config import Config, QualityRules
from trastienda.layers import silver
from trastienda.layers.lake import Lake
from trastienda.plans import queries
from trastienda.plans.refresh import full_refresh
from trastienda.sources.tables import InputTables


@pytest.fixture
def source(spark, data) -> InputTables:
    data_dir = data(
        trans_ventas=[sale(1)],
        inv_stock_diario=[count(1)],
        post_devoluciones=[refund(1)],
    )
    return InputTables(spark, data_dir)


@pytest.fixture
def gated(config) -> Config:
    """Return a config with quality gates enabled and no row count thresholds."""
    return replace(config, quality=QualityRules(minimum_rows={}, exact_rows={}))


def test_refresh_counts_reflect_rows_dropped_in_silver(
    spark, source, config, monkeypatch
):
    clean_members = silver.clean_members
    monkeypatch.setattr(
        silver, "clean_members", lambda raw: clean_members(raw).limit(0)
    )
    counts = full_refresh(spark, config, source).filter("table_name = 'crm_miembros'")
    assert values(counts, "layer", "row_count") == [("bronze", 1), ("silver", 0)]
    assert values(
        Lake(spark, config.folders).silver.read("trans_ventas"), "id_miembro"
    ) == [0]
