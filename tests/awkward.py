"""Synthetic edge-case data for a small retail chain, constrained only by the table schemas.

IDs are drawn from narrow ranges, so ties, hot keys, duplicates and orphaned foreign keys are
common. About 10% of the string values are deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta

from tests import rows
from trastienda.sources import schemas

MALFORMED_NUMBERS = ["s/d", "12,50", "7d", "NaN", "-2", "0", "3e0", ".5", "+4."]
MALFORMED_NUMBERS += ["0x1p3", "1f", "Infinity"]
MALFORMED_DATES = [
    "2025-02-30",
    "14/03/2025",
    "20250107",
    "2025-3-1",
    "2000-01-01",
    "2025-03-1 x",
]
PADDING = [" ", "\t", "\u00a0", "\u2003", "\n", ""]
CHANNELS = ["ecommerce", "physical_store", "marketplace"]
AGE_RANGES = ["18-25", "26-35", "36-45", "46-60", "+60", "60+"]
ERASED_MEMBER_IDS = [1, 1, 7, 41, 0, None, 555]
FLAGS = ["True", "False", "FALSE", "0", "1", "si"]
TEXTS = ['dice "sí", y\\no', "dos\nlíneas", "fin\r\nde línea", "retorno\rsolo"]
TEXTS += ["🛒", "NaN", "#1", '"']


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick, self.between = self.random.choice, self.random.randint

    def tables(self) -> dict[str, list[dict]]:
        sales = [self.sale(n) for n in range(1, 1500)] + self.giant_tickets(
            first_id=2000
        )
        return {
            "mstr_proveedores": [self.supplier(n) for n in range(1, 9)],
            "mstr_tiendas": [self.store(n) for n in range(1, 9)],
            "mstr_articulos": [self.article(n) for n in range(1, 121)],
            "crm_miembros": [self.member(n) for n in range(40)],
            "trans_ventas": self.with_copies(sales),
            "inv_stock_diario": self.with_copies([self.count(n) for n in range(900)]),
            "post_devoluciones": self.with_copies([self.refund(n) for n in range(300)]),
            "bronze_ventas": self.with_copies(self.sales_loads(sales)),
            "bronze_miembros": self.with_copies(self.member_loads()),
            "landing_ventas": [self.line(n) for n in range(300)],
            "ctl_run_events": self.with_copies([self.report(n) for n in range(400)]),
            "ctl_ingest_log": self.with_copies(self.ingest_log()),
            "events": self.with_copies([self.click(n // 2) for n in range(400)]),
            "bronze_stock": self.with_copies(self.stock_loads()),
            "inv_recepciones": self.with_copies([self.receipt(n) for n in range(400)]),
            "crm_borrados": [
                rows.erasure(n, id_miembro=m) for n, m in enumerate(ERASED_MEMBER_IDS)
            ],
        }

    def spoil(self, value: object, bad_values: list[str] | None = None) -> str | None:
        if self.random.random() > 0.1:
            return str(value)
        padded = f"{self.pick(PADDING)}{value}{self.pick(PADDING)}"
        return self.pick(
            [
                None,
                "",
                " ",
                padded,
                padded,
                self.pick(bad_values or [str(value).upper()]),
            ]
        )

    def one_of(self, choices: list[str]) -> str | None:
        return self.spoil(self.pick(choices))

    def number(self, *choices: float) -> str | None:
        return self.spoil(self.pick(choices), MALFORMED_NUMBERS)

    def day(self) -> str | None:
        days_back = self.between(0, self.pick([15, 100, 390]))
        return self.spoil(date(2025, 6, 17) - timedelta(days_back), MALFORMED_DATES)

    def key(self, max_id: int) -> int | None:
        """Return a skewed foreign key: about a third are 1, and a few are null or orphaned."""
        if self.random.random() < 0.06:
            return self.pick([None, 0, -5, 999_999_999_999])
        return self.pick([1, self.between(1, max_id), self.between(1, max_id)])

    def with_copies(self, records: list[dict]) -> list[dict]:
        records = (
            records
            + self.random.choices(records, k=len(records) // 20)
            + records[:1] * 30
        )
        self.random.shuffle(records)
        return records

    def supplier(self, n: int) -> dict:
        return rows.supplier(
            n,
            razon_social=self.one_of(TEXTS),
            pais_origen=self.one_of(["costa-rica", "zona 4b", "PERÚ", "isla d'oro"]),
            tiempo_repo_dias=self.number(7, 14, 3.5, -1),
            activo=self.one_of(FLAGS),
        )

    def store(self, n: int) -> dict:
        return rows.store(
            n,
            tipo_tienda=self.one_of(["hypermarket", "ecommerce", "kiosco"]),
            id_ciudad=self.pick(["Lima", "lima", None]),
            id_pais=["peru", "CHILE", " Peru", None, "México", " "][(n - 1) % 6],
            metros_cuadrados=self.pick([0, 120, None]),
            fec_apertura=self.day(),
        )

    def article(self, n: int) -> dict:
        return rows.article(
            n,
            desc_art=self.one_of(TEXTS),
            id_categ_n1=self.one_of(
                ["Hogar y limpieza", "Ropa y calzado basico", "Otros"]
            ),
            id_categ_n2=self.pick(["a", "b", None]),
            id_categ_n3=self.pick(["a", None]),
            id_proveedor=self.key(7),
            precio_lista=self.number(0.1, 19.99, 250),
            activo=self.one_of(FLAGS),
            fec_alta=self.day(),
        )

    def member(self, n: int) -> dict:
        return rows.member(
            n,
            fec_registro=self.day(),
            id_ciudad=self.one_of(["Lima", "Quito"]),
            genero=self.one_of(["M", "f", "X"]),
            rango_edad=self.one_of(AGE_RANGES),
            canal_pref=self.one_of(CHANNELS),
            activo=self.one_of(FLAGS),
            fec_ultima_compra=self.day(),
        )

    def sale(self, n: int) -> dict:
        return rows.sale(
            n,
            id_miembro=self.key(42),
            id_tienda=self.key(self.pick([1, 7])),
            art_id=self.key(self.pick([4, 40])),
            fec_trans=self.day(),
            hra_trans=self.spoil("23:59:59", ["24:00:00", "9:30:00", "00:00:00"]),
            qty_vendida=self.number(1, 1, 3, 0.5, 14, -1),
            precio_unitario_venta=self.number(0.1, 0.1, 2.01, 19.99),
            descuento_aplicado=self.number(0, 0, 0, 0.3, 0.105, -1),
            tipo_pago=self.one_of(
                ["cash", "credit_card", "debit_card", "digital_wallet"]
            ),
            canal_venta=self.one_of(CHANNELS),
        )

    def giant_tickets(self, first_id: int) -> list[dict]:
        """Generate four baskets with most of the catalogue and 12 with the same four articles."""
        baskets = [
            self.random.sample(range(1, 121), self.between(70, 110)) for _ in range(4)
        ]
        lines = [
            (t, art_id)
            for t, basket in enumerate(baskets + [[5, 6, 7, 8]] * 12)
            for art_id in basket
        ]
        return [
            rows.sale(first_id + n, art_id=art_id, hra_trans=f"08:{ticket:02d}:00")
            for n, (ticket, art_id) in enumerate(lines)
        ]

    def count(self, n: int) -> dict:
        return rows.count(
            n,
            art_id=self.key(6),
            id_tienda=self.key(4),
            fec_snapshot=self.day(),
            stock_fisico=self.number(0, 0, 0.5, 1.5, 7, 40),
            stock_transito=self.number(0, 0.1, 5),
            stock_reservado=self.number(0, 0.3, 2),
            stock_maximo_config=self.number(5, 50),
        )

    def refund(self, n: int) -> dict:
        return rows.refund(
            n,
            id_trans_origen=self.key(self.pick([20, 1500])),
            art_id=self.key(self.pick([2, 130])),
            id_tienda=self.key(2),
            fec_devolucion=self.day(),
            qty_devuelta=self.number(0.1, 0.2, 1, 30),
            motivo_cod=self.one_of(["DAMAGED", "LATE_DELIVERY", "damaged"]),
            estado_devolucion=self.one_of(["approved", "rejected", "pending"]),
            vr_reembolso=self.number(0, 0.3, 25.5),
        )

    def sales_loads(self, existing: list[dict]) -> list[dict]:
        """Generate batches of new, updated and unchanged sales, ingested at midnight and noon."""
        return [
            rows.with_audit_columns(
                self.pick([self.sale(n), existing[n - 1]]) if n < 60 else self.sale(n),
                load_time,
            )
            for load_time in (
                datetime(2025, 6, 16) + timedelta(hours=36 * k) for k in range(7)
            )
            for n in self.random.sample(
                [*range(1, 60), *range(2_999_970, 3_000_030)], 50
            )
        ]

    def stock_loads(self) -> list[dict]:
        return [
            rows.with_audit_columns(self.count(n), datetime(2025, 6, day))
            for day in (18, 20, 23)
            for n in self.random.sample(range(870, 930), 40)
        ]

    def receipt(self, n: int) -> dict:
        return rows.receipt(
            n,
            art_id=self.key(6),
            id_tienda=self.key(4),
            fec_pedido=self.day(),
            fec_recepcion=self.day(),
            qty_recibida=self.number(0, 0.1, 0.2, 3, 1e7),
        )

    def member_loads(self) -> list[dict]:
        members, records = [self.member(n) for n in range(40)], []
        for month in (1, 2, 3, 5, 6):
            members = [
                self.pick([row, self.member(row["id_miembro"])]) for row in members
            ]
            load_time = datetime(2025, month, 15, 0 if month % 2 else 2)
            records += [
                rows.with_audit_columns(row, load_time)
                for row in self.random.sample(members, 30)
            ]
        return records

    def line(self, n: int) -> dict:
        edge_cases = ['"a,b"', '"a""b"', '""', '"open', 'in"side', '"a"b', "a,b", "\\"]
        edge_cases += ["7.0", "7.00", "+7"]
        edge_cases += [
            "-7",
            " 7",
            '"7"',
            "9223372036854775807",
            "9223372036854775808",
            "٧",
        ]
        fields = [str(value or "").replace("\n", "") for value in self.sale(n).values()]
        fields[self.between(0, 10)] = self.pick(edge_cases)
        header = ",".join(schemas.column_names(schemas.SOURCE["trans_ventas"]))
        raw_line = self.pick(
            [",".join(fields)] * 12 + [",".join(fields[1:]), header, "", " "]
        )
        return {
            "file_name": f"tienda_{n % 3}.csv",
            "line_no": n // 3 + 1,
            "raw_line": raw_line,
        }

    def report(self, n: int) -> dict:
        offset = timedelta(
            minutes=30 * self.between(0, 200), microseconds=self.pick([0, 0, 5_000])
        )
        return rows.report(
            n,
            source_system=self.pick(["erp", "erp", "ERP", "pos"]),
            run_id=self.pick([None, f"r{self.between(1, 25)}"]),
            event_type=self.pick(["start"] * 4 + ["end"] * 6 + ["END"]),
            event_time=rows.LOAD_TIME + offset,
            run_status=self.pick(["success", "success", "failed", "running", None]),
            records_processed=self.pick([None, n]),
        )

    def ingest_log(self) -> list[dict]:
        return [
            rows.ingest_log_entry(
                f"b{n}",
                source_system="erp" if n % 3 else "pos",
                ingestion_timestamp=rows.LOAD_TIME + timedelta(self.between(0, 20)),
                table_name=table,
                records_processed=self.pick([100] * 6 + [130, 70, 0, None]),
                duration_seconds=self.pick([0.0, 0.1, 2.5, None]),
            )
            for n in range(60)
            for table in self.random.sample(["trans_ventas", "mstr_tiendas", "otra"], 2)
        ]

    def click(self, n: int) -> dict:
        ts = rows.LOAD_TIME + timedelta(
            minutes=10 * self.between(0, 400), microseconds=n % 2
        )
        event_type = self.pick(["view", "view", "purchase", "Purchase", None])
        return rows.click(
            n,
            ts=self.pick([ts] * 9 + [None]),
            user_id=self.key(4),
            event_type=event_type,
        )
