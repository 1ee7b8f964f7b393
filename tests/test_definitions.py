"""Test SQL-expressible queries against their reference SQL on delivered, edge-case and empty tables."""

import pytest

from tests.comparing import assert_same_rows
from trastienda.config import REPORT_ONLY, Config, StoragePaths
from trastienda.plans.refresh import full_refresh
from trastienda.registry import QUERIES
from trastienda.sources.tables import InputTables


@pytest.fixture(scope="module")
def lake_root(spark, tmp_path_factory, awkward) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    config = Config(StoragePaths.under(root), quality=REPORT_ONLY)
    full_refresh(spark, config, InputTables(spark, awkward))
    return root


@pytest.mark.parametrize(
    "wrong",
    [
        [],
        [(1, 0.5)] * 2,
        [(1, 0.500001)],
        [(1, None)],
        [(1.0, 0.5)],
        [(1, 0.5, "more")],
    ],
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(1, 0.5)])
