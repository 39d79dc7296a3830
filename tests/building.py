"""Builders for small test tables. All people, addresses and products are fictional."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    SOURCE_TABLES,
    WAREHOUSE_TABLES,
    Table,
)

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "decimal(15,2)": pa.decimal128(15, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_VALUES = {
    "order_id": 1,
    "order_created_date": date(2024, 10, 1),
    "order_completion_date": None,
    "order_status": "created",
    "craftsman_id": 1,
    "craftsman_name": "Mo Potter",
    "craftsman_address": "1 Kiln Lane",
    "craftsman_birthday": date(1970, 3, 4),
    "craftsman_email": "mo@example.test",
    "product_id": 1,
    "product_name": "Jug",
    "product_description": "A blue jug",
    "product_type": "ceramics",
    "product_price": Decimal("10.00"),
    "customer_id": 1,
    "customer_name": "Ann Buyer",
    "customer_address": "2 Market Row",
    "customer_birthday": date(1990, 5, 6),
    "customer_email": "ann@example.test",
    "load_dttm": datetime(2024, 10, 2, 6, 0),
}


def make_row(**overrides: object) -> dict[str, object]:
    """Build a row for any table from the default values and the given overrides."""
    return _DEFAULT_VALUES | overrides


def make_small_warehouse(
    facts: Rows | None = None, **dimensions: Rows
) -> dict[Table, Rows]:
    """Build a warehouse with one default row per table unless overridden, e.g. ``d_product=[...]``. Fact ids start at 1."""
    tables = {
        dimension: dimensions.get(dimension.name, [make_row()])
        for dimension in DIMENSIONS
    }
    return tables | {
        F_ORDER: [
            {**fact, "order_id": order_id}
            for order_id, fact in enumerate(facts or [make_row()], 1)
        ]
    }


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all source and warehouse tables; those not given are empty."""
    for table in (*SOURCE_TABLES, *WAREHOUSE_TABLES):
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def add_file(
    data_dir: Path | str, table: Table, rows: Rows, without: str | None = None
) -> None:
    """Add a Parquet file to a table, optionally omitting the column named by ``without``."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in table.columns.items()
            if column != without
        }
    )
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
    )


_NAMES = [
    "Ann Lee",
    "ann lee",
    " Ann Lee",
    "Anne Lee",
    "Änn Lee",
    "Бо Ли",
    "Bo 🎁",
    "Bo ～",
    "",
    "  ",
]
_EMAILS = [
    "a@example.test",
    "A@example.test ",
    *(f"{letter}@example.test" for letter in "bcdefghijk"),
    "",
    " ",
]
_ADDRESSES = ["1 Row", '2 "Yard",\nflat \\3', ""]
_BIRTHDAYS = [
    date(1900, 1, 1),
    date(1992, 2, 29),
    date(1980, 12, 1),
    date(1985, 11, 30),
    date(2024, 12, 5),
]
_PRICES = [
    "0.00",
    "-25.00",
    "0.01",
    "5.00",
    "12.34",
    "25.00",
    "104.99",
    "999999999.99",
    "9999999999999.99",
]
_DAYS = [
    "2023-11-30",
    "2023-12-01",
    "2024-05-31",
    "2024-07-01",
    "2024-10-01",
    "2024-10-31",
    "2024-11-30",
    "2024-12-01",
]
_LOAD_TIMES = [
    "1899-12-31",
    *["2023-06-01 06:00"] * 6,
    "2024-11-15",
    "2024-11-15 00:00:00.000001",
    "2024-11-30 18:00",
]
_EDGE_CASE_VALUES = {
    "order_created_date": list(map(date.fromisoformat, _DAYS)),
    "order_completion_date": [
        None,
        None,
        date(9999, 12, 31),
        *map(date.fromisoformat, _DAYS),
    ],
    "order_status": [
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "done",
        "not done",
        "Done",
        "done ",
        "",
    ],
    "product_name": ["Jug", "jug", ""],
    "product_description": ["Blue", "Very " * 3000],
    "product_type": ["toys", "Toys", "ceramics", "🎁", "～", ""],
    "product_price": list(map(Decimal, _PRICES)),
    "load_dttm": list(map(datetime.fromisoformat, _LOAD_TIMES)),
    **dict(
        zip(D_CRAFTSMAN.values, (_NAMES, _ADDRESSES, _BIRTHDAYS, _EMAILS), strict=True)
    ),
    **dict(
        zip(D_CUSTOMER.values, (_NAMES, _ADDRESSES, _BIRTHDAYS, _EMAILS), strict=True)
    ),
}


def make_dirty_tables(seed: int) -> dict[Table, Rows]:
    """Generate dirty, low-cardinality tables to cover key collisions, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    sizes = {D_CRAFTSMAN: 8, D_PRODUCT: 16, D_CUSTOMER: 30}

    def sample_value(column: str) -> object:
        return (
            None
            if column != "load_dttm" and rng.random() < 0.05
            else rng.choice(_EDGE_CASE_VALUES[column])
        )

    def make_warehouse_row(table: Table, row_id: int) -> dict[str, object]:
        ids = {
            dimension.id: rng.choice([1, rng.randint(0, size + 1)])
            for dimension, size in sizes.items()
        }
        return {
            c: row_id if c == table.id else ids[c] if c in ids else sample_value(c)
            for c in table.columns
        }

    def make_source_row() -> dict[str, object]:
        """Denormalise a random warehouse order into a source row, with some values changed or set to null."""
        wide_row = dict(rng.choice(tables[F_ORDER]))
        for dimension in DIMENSIONS:
            wide_row |= tables[dimension][
                min(wide_row[dimension.id], sizes[dimension]) - 1
            ]
        overrides = {
            c: sample_value(c) if c in _EDGE_CASE_VALUES else None
            for c in wide_row
            if rng.random() < 0.03
        }
        return (
            wide_row
            | overrides
            | {c: sample_value(c) for c in F_ORDER.overwritten if rng.random() < 0.3}
        )

    tables = {
        table: [make_warehouse_row(table, n + 1) for n in range(size)]
        for table, size in (sizes | {F_ORDER: 400}).items()
    }
    for table in SOURCE_TABLES:
        rows = [
            make_source_row() for _ in range(40 if "order_id" in table.columns else 12)
        ]
        tables[table] = rows + rows[:4]
    return tables
