"""Storage paths, business rules and data quality thresholds for a deployment."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date, timedelta
from pathlib import Path
from typing import Self

# Placeholder member ID assigned to sales with no known customer.
ANONYMOUS_MEMBER_ID = 0

# Minimum row count for a complete extract of each source table.
MINIMUM_SOURCE_ROWS = {
    "mstr_proveedores": 800,
    "mstr_articulos": 5_000,
    "mstr_tiendas": 150,
    "crm_miembros": 50_000,
    "trans_ventas": 1_000_000,
    "inv_stock_diario": 750_000,
    "post_devoluciones": 50_000,
}

# Expected row counts for the main Gold tables.
EXPECTED_GOLD_ROWS = {
    "dim_productos": 5_000,
    "dim_tiendas": 150,
    "dim_clientes": 50_001,
    "fact_ventas": 1_000_000,
    "fact_inventario": 750_000,
    "fact_devoluciones": 50_000,
}


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def ending(cls, end_date: date, days: int) -> Self:
        """Create a period that is `days` days long and ends on `end_date`."""
        return cls(end_date - timedelta(days - 1), end_date)

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    @property
    def month_ends(self) -> list[date]:
        return [day for day in self.days if (day + timedelta(1)).day == 1]


# The retail chain's known trading dates, used as the default reporting period.
TRADING_PERIOD = Period(date(2024, 6, 1), date(2025, 6, 15))


@dataclass(frozen=True)
class BusinessRules:
    """Lookback windows and thresholds used to build the Gold layer."""

    stock_break_threshold_days: int = 7
    consumption_window_days: int = 14
    rfm_window_days: int = 90
    active_customer_window_days: int = 180
    top_articles_per_category: int = 10

    def __post_init__(self) -> None:
        for rule in fields(self):
            value = getattr(self, rule.name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{rule.name} must be a positive whole number, not {value!r}"
                )


DEFAULT_RULES = BusinessRules()


@dataclass(frozen=True)
class QualityRules:
    """Row-count thresholds, and whether failed checks stop a run or only warn."""

    minimum_rows: Mapping[str, int] = field(default_factory=MINIMUM_SOURCE_ROWS.copy)
    exact_rows: Mapping[str, int] = field(default_factory=EXPECTED_GOLD_ROWS.copy)
    gates: bool = True


# Default thresholds for jobs that report failed checks without stopping.
REPORT_ONLY = QualityRules(gates=False)


@dataclass(frozen=True)
class StoragePaths:
    """Storage locations. Each must be a path or URI accessible to all executors."""

    extracts: str
    bronze: str
    silver: str
    gold: str
    gold_partitioned: str
    errors: str
    evidence: str
    control: str
    published: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Self:
        """Default each location to a subfolder of `root`, unless it is set in `overrides`."""
        root = root.rstrip("/")
        return replace(
            cls(*(f"{root}/{folder.name}" for folder in fields(cls))), **overrides
        )


@dataclass(frozen=True)
class ExtractFormat:
    """CSV read options. `single_line` lists the extracts that need no multiline parsing."""

    single_line: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class RunPolicy:
    """Audit metadata and task retry settings for the nightly run."""

    source_system: str = "postgresql_local"
    orchestrator: str = "manual"
    retries: int = 3
    first_retry_seconds: float = 300.0


@dataclass(frozen=True)
class LoadPolicy:
    """Partition and micro-batch sizes for merges and streams.

    `ids_per_partition` should cover about one day of IDs; existing tables keep their original size.
    `files_per_batch` caps the size of a micro-batch, which limits the progress lost on failure.
    """

    ids_per_partition: int = 1_000_000
    files_per_batch: int = 1_000


DEFAULT_LOADS = LoadPolicy()


@dataclass(frozen=True)
class Config:
    """Deployment-specific settings."""

    folders: StoragePaths
    extracts: ExtractFormat = field(default_factory=ExtractFormat)
    business_rules: BusinessRules = field(default_factory=BusinessRules)
    quality: QualityRules = field(default_factory=QualityRules)
    run: RunPolicy = field(default_factory=RunPolicy)
    loads: LoadPolicy = DEFAULT_LOADS


def load_config(path: str) -> Config:
    """Read a TOML file whose sections are named after the fields of `Config`.

    Only `folders.root` is required. Unknown sections and keys are errors, so that a misspelt
    threshold cannot silently fall back to its default.
    """
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    factories = {
        "folders": StoragePaths.under,
        "extracts": ExtractFormat,
        "business_rules": BusinessRules,
        "quality": QualityRules,
        "run": RunPolicy,
        "loads": LoadPolicy,
    }
    try:
        return Config(
            **{name: factories[name](**values) for name, values in settings.items()}
        )
    except (KeyError, TypeError) as error:
        raise ValueError(f"Invalid configuration in {path}: {error}") from error
