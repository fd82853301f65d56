"""Test reports and streams on a small synthetic dataset against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    PRODUCTS,
    make_arrow_table,
    assert_same_rows,
    add_row_numbers,
    make_sale,
    collect_sorted_rows,
)
from tillroll import queries
from tillroll.queries import reports, streams
from tillroll.schemas import FEED, PII_COLUMNS, PRODUCT

# Both are Mondays.
JANUARY, MARCH = "2021-01-04", "2021-03-01"
LATE_RECEIVED_AT = datetime(2021, 3, 5, 12, 0, 30)
ANONYMOUS_FIELDS = dict.fromkeys(
    ["customer_id", "customer_name", "email", "phone", "payment_method"]
)

# (revenue, cost, profit) per sale: (190, 160, 30), (200, 120, 80), (0, 5, -5), (100, 80, 20).
TV_SALE = make_sale(1, quantity=2, discount=10, transaction_date=JANUARY)
SOFA_SALE = make_sale(
    2, product_id=2, price=None, transaction_date=MARCH, payment_status="failed"
)
SHIRT_SALE = make_sale(
    3, product_id=3, price=10, discount=25, transaction_date=JANUARY, customer_id=8
)
ANONYMOUS_SALE = make_sale(4, transaction_date=MARCH, city="Ogden", **ANONYMOUS_FIELDS)

FIRST_FEED = [
    TV_SALE,
    SOFA_SALE,
    SHIRT_SALE,
    make_sale(5, quantity=0, transaction_date="soon"),
]
SECOND_FEED = [
    TV_SALE | {"received_at": LATE_RECEIVED_AT},
    SOFA_SALE | {"received_at": LATE_RECEIVED_AT, "price": 150},
    ANONYMOUS_SALE | {"received_at": datetime(2021, 3, 6)},
]

EXPECTED = {
    "profit_flat_cost": [
        (1, 190.0, 80.0, 110.0, 100 * 110 / 190, 80.0),
        (2, 200.0, 80.0, 120.0, 60.0, 40.0),
        (3, 0.0, 4.0, -4.0, 0.0, 1.0),
        (4, 100.0, 40.0, 60.0, 60.0, 40.0),
    ],
    "profit_floored": [
        (1, 190.0, 160.0, 30.0, 0.0, 100 * 30 / 190),
        (2, 200.0, 120.0, 80.0, 0.0, 40.0),
        (3, 0.0, 5.0, 0.0, 5.0, 0.0),
        (4, 100.0, 80.0, 20.0, 0.0, 20.0),
    ],
    "revenue_share": [
        ("category", "Electronics", 290.0, 290 / 4.9),
        ("category", "Furniture", 200.0, 200 / 4.9),
        ("category", "Clothing", 0.0, 0.0),
        ("city", "Springfield", 390.0, 390 / 4.9),
        ("city", "Ogden", 100.0, 100 / 4.9),
        ("payment_method", "Card", 390.0, 100.0),
        ("payment_status", "Successful", 290.0, 290 / 4.9),
        ("payment_status", "Failed", 200.0, 200 / 4.9),
    ],
    "payment_performance": [
        ("Card", "Successful", 2, 190.0, 25.0),
        ("Card", "Failed", 1, 200.0, 80.0),
        (None, "Successful", 1, 100.0, 20.0),
    ],
    "discount_performance": [
        ("Electronics", 0, 1, 0, 0.0, 100.0, 20.0),
        ("Electronics", 5, 1, 0, 10.0, 190.0, 30.0),
        ("Furniture", 0, 1, 0, 0.0, 200.0, 80.0),
        ("Clothing", None, 1, 1, 25.0, 0.0, -5.0),
    ],
    "seasonality_index": [
        ("Electronics", "month", 1, 1, 2, 4 / 3),
        ("Electronics", "month", 3, 1, 1, 2 / 3),
        ("Electronics", "weekday", 1, 2, 3, 1.0),
        ("Furniture", "month", 1, 1, 0, 0.0),
        ("Furniture", "month", 3, 1, 1, 2.0),
        ("Furniture", "weekday", 1, 2, 1, 1.0),
        ("Clothing", "month", 1, 1, 1, 2.0),
        ("Clothing", "month", 3, 1, 0, 0.0),
        ("Clothing", "weekday", 1, 2, 1, 1.0),
    ],
    "customer_cohort_retention": [
        (date(2021, 1, 1), 0, 2, 2, 1.0),
        (date(2021, 1, 1), 2, 1, 2, 0.5),
    ],
    "feed_reconciliation": [
        (1, "agree", 190.0, 190.0, 0.0),
        (2, "differ", 200.0, 150.0, -50.0),
        (3, "only_feed1", 0.0, None, None),
        (4, "only_feed2", None, 100.0, None),
    ],
    "restate_after_catalog_update": [
        (
            2,
            200,
            300,
            "Sofa",
            "Couch",
            "Furniture",
            "Clothing",
            200.0,
            300.0,
            80.0,
            150.0,
        )
    ],
    "cleaning_impact": [
        (1, "loaded", 7, 5, 630.0, 126.0),
        (2, "prices_filled", 7, 5, 830.0, 166.0),
        (3, "invalid_removed", 6, 4, 830.0, 207.5),
        (4, "duplicates_removed", 4, 4, 490.0, 122.5),
    ],
    "resent_workbooks": [(1, "late.xlsx", 3, 2)],
    "stream_feed_matches": [(1, 1, 1, 86_430, True), (2, 2, 2, 86_430, False)],
    "stream_quality_alerts": [
        (1, date(2021, 3, 4), 4, 1, 1, 1, 100 / 60, False),
        (2, date(2021, 3, 5), 2, 0, 0, 0, 0.0, False),
        (2, date(2021, 3, 6), 1, 0, 0, 0, 100 * 5 / 15, True),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_products_table(*rows: tuple) -> pa.Table:
        return make_arrow_table(
            [dict(zip(PRODUCT.names, row)) for row in rows], PRODUCT
        )

    updates = make_products_table((2, "Couch", "Clothing", 300)).append_column(
        "update_no", [[1]]
    )
    tables = {
        "retail_data1": make_arrow_table(add_row_numbers(FIRST_FEED), FEED),
        "retail_data2": make_arrow_table(add_row_numbers(SECOND_FEED), FEED),
        "product_details": make_products_table(*PRODUCTS),
        "product_updates": updates.append_column("updated_at", [[LATE_RECEIVED_AT]]),
        "retail_workbooks": pa.table(
            {
                "workbook_id": [1, 2, 3],
                "file_name": ["late.xlsx", "other.xlsx", "early.xlsx"],
                "received_at": [
                    LATE_RECEIVED_AT,
                    LATE_RECEIVED_AT,
                    datetime(2021, 1, 1),
                ],
                "content": [b"same", b"other", b"same"],
            }
        ),
    }
    path = tmp_path_factory.mktemp("worked")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(name: str) -> list:
        return queries.get_available_queries()[name](spark, folder).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_cube_counts_distinct_customers_and_drops_nulls_only_in_grouped_dimensions(
    spark, folder
):
    cells = {
        row[:5]: row[5:] for row in reports.dashboard_cube(spark, folder).collect()
    }
    assert {key[0] for key in cells} == set(range(16))
    assert cells[15, None, None, None, None] == (4, 2, 5, 490, 125)
    assert cells[14, None, None, None, "Card"] == (3, 2, 4, 390, 105)
    assert cells[11, None, "Electronics", None, None] == (2, 1, 3, 290, 50)
    assert cells[5, date(2021, 3, 1), None, "Ogden", None] == (1, 0, 1, 100, 20)
    assert sum(key[0] == 0 for key in cells) == 3


def test_revenue_by_payment_status_matches_kpi(spark, sample_dir):
    payments_df = reports.payment_performance(spark, sample_dir).dropna(
        subset="payment_status"
    )
    kpi_df = reports.kpi_report(spark, sample_dir).filter(
        "kpi = 'Revenue by Payment Status'"
    )
    totals_df = payments_df.groupBy("payment_status").sum("revenue")
    assert_same_rows(totals_df.collect(), collect_sorted_rows(kpi_df, "label", "value"))


def test_quality_alert_input_contains_no_pii(spark, folder, monkeypatch):
    pii_values = set()
    original_replay = streams.replay

    def replay_spy(tables, start):
        for table in tables:
            pii_values.update(*table.select(*PII_COLUMNS).collect())
        original_replay(tables, start)

    monkeypatch.setattr(streams, "replay", replay_spy)
    alerts_df = streams.stream_quality_alerts(spark, folder)
    assert pii_values == {"", None}
    assert_same_rows(collect_sorted_rows(alerts_df), EXPECTED["stream_quality_alerts"])
