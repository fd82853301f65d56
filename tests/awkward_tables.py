"""Small synthetic tables, far dirtier than real data: nulls, ties, extreme values and hot keys."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType, TimestampNTZType

from tests.support import make_arrow_table
from tillroll.schemas import FEED, INTEGER, PRODUCT, TRANSACTION

_NAMES = [
    "TV",
    "tv ",
    "-tv_",
    "Sofa bed",
    "SOFA_BED",
    "Sofa  bde",
    "Café",
    "cafe",
    "",
    " ",
    "_",
]
_CATEGORIES = [
    "Electronics",
    "electronics",
    "ELEC",
    "\tfurn",
    "Clothing",
    "Toys",
    "",
    " ",
    None,
]
_PRICES = [
    0,
    -3,
    1,
    1,
    2,
    10,
    10,
    31,
    "0.0001",
    "0.0002",
    "19.995",
    "0.125",
    "999999.9999",
    None,
]
_DATES = [date(2020, 12, 10) + timedelta(n) for n in range(40)]

_COLUMN_VALUES = {
    "customer_id": [*[7] * 20, -1, 0, 2**63 - 1, *range(10, 50)],
    "customer_name": ["Ann", 'O"Neil, B', "", " "],
    "product_id": [*[1] * 5, -5, 0, *range(2, 14)],
    "product_name": _NAMES,
    "price": [*_PRICES, None, None],
    "quantity": [1, 1, 1, 1, 2, 3, 0, -1, 10**6],
    "transaction_date": [
        *[day.isoformat() for day in _DATES],
        *(
            "01/01/2021",
            "01-02-2021",
            "2021-01-01 23:59:59",
            "2021-03-14 02:30:00",
            "2022-01-01",
        ),
        *(
            "0001-01-01",
            "9999-12-31",
            "1969-12-31 23:00:00",
            "31/02/2021",
            " 2021-01-01",
            "",
        ),
    ],
    "city": [
        *["Hot"] * 8,
        " hot",
        "HOT\xa0",
        "o'town-9b",
        "झोर",
        "Ébène",
        "",
        "  ",
        'a,"b"',
    ],
    "category": [*_CATEGORIES, "never priced"],
    "payment_method": ["UPI", "upi", "net-banking", ""],
    "discount": [0, 0, 0, "0.005", -1, 50],
    "email": ["", *[f"{n}@example.com" for n in range(30)], *[None] * 500],
    "phone": ["", "1@example.com", *[f"0{n}" for n in range(30)], *[None] * 500],
    "payment_status": ["failed", "OK", "\t"],
    "order_note": [None, None, "", 'line\r\nbreak "\\'],
}
_NUMERIC_STRINGS = [
    " 12 ",
    "+007",
    "7.0",
    "-0",
    ".5",
    "4.5e2",
    "1,2",
    "NaN",
    "२",
    "",
    " ",
    "9" * 20,
]
_RECEIVED_TIMESTAMPS = [
    datetime(2020, 12, 31, 23, 59, 59),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 7, 1),
]


def _generate_sales(rng: random.Random, num_rows: int) -> list[dict]:
    rows: list[dict] = []
    for row_no in rng.sample(range(-(10**6), 10**6), num_rows):
        record = {
            name: rng.choice(values) if rng.random() > 0.08 else None
            for name, values in _COLUMN_VALUES.items()
        }
        record["transaction_id"] = (
            1 if rng.random() < 0.33 else rng.randrange(-300, 600)
        )
        if record["category"] in (None, "never priced"):
            record |= {"price": None, "product_id": rng.choice([12, None])}
        if rows and rng.random() < 0.3:
            changed_col = rng.choice(
                ["transaction_id", "email", rng.choice(list(record))]
            )
            record = rng.choice(rows) | {changed_col: record[changed_col]}
        received_at = rng.choice(_RECEIVED_TIMESTAMPS) + timedelta(
            seconds=rng.choice([0, 0, 0.6, 1.3, 90_000])
        )
        rows.append(record | {"row_no": row_no, "received_at": received_at})
    return rows


def _generate_product(rng: random.Random, product_id: int | None) -> dict:
    values = [product_id, *map(rng.choice, ([*_NAMES, None], _CATEGORIES, _PRICES))]
    return dict(zip(PRODUCT.names, values))


def _stringify_row(rng: random.Random, row: dict) -> dict:
    string_row = {
        name: None if row[name] is None else str(row[name])
        for name in TRANSACTION.names
    }
    return string_row | {
        name: rng.choice(_NUMERIC_STRINGS) for name in rng.sample(TRANSACTION.names, 3)
    }


def _generate_csv_line(rng: random.Random, string_row: dict) -> str | None:
    def format_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(format_field(text or "") for text in string_row.values())
    header = ",".join(map(format_field, string_row))
    malformed_lines = [
        None,
        "",
        header,
        line[:40],
        line + ",",
        line + '"',
        ' "a"' + line,
        line + "\\",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.3 else line


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all input tables to ``folder`` as Parquet. Every workbook has invalid content."""
    rng = random.Random(seed)
    sales = _generate_sales(rng, 1200)
    string_rows = [_stringify_row(rng, row) for row in sales[:300]]
    updates = [
        _generate_product(rng, rng.choice([None, 1, 1, 2, 3, 13]))
        | {
            "update_no": update_no,
            "updated_at": rng.choice([None, *_RECEIVED_TIMESTAMPS[:2]]),
        }
        for update_no in rng.sample(range(100), 20)
    ]
    update_schema = StructType(list(PRODUCT)).add("update_no", INTEGER)
    update_schema.add("updated_at", TimestampNTZType())
    tables = {
        "retail_data1": make_arrow_table(sales[::2], FEED).drop_columns("order_note"),
        "retail_data2": make_arrow_table(sales[1::2], FEED).select(sorted(FEED.names)),
        "product_details": make_arrow_table(
            [_generate_product(rng, n) for n in (-5, *range(10), 99)], PRODUCT
        ),
        "product_updates": make_arrow_table(updates, update_schema),
        "retail_staging": pa.Table.from_pylist(
            [{"row_no": n, **row} for n, row in enumerate(string_rows)]
        ),
        "retail_csv_lines": pa.Table.from_pylist(
            [
                {
                    "line_no": n,
                    "file_name": "export.csv",
                    "line_text": _generate_csv_line(rng, row),
                }
                for n, row in enumerate(string_rows)
            ]
        ),
        "retail_workbooks": pa.table(
            {
                "workbook_id": range(30),
                "file_name": ["upload.xlsx"] * 30,
                "received_at": rng.choices(_RECEIVED_TIMESTAMPS, k=30),
                "content": [bytes(rng.randrange(15)) for _ in range(30)],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
