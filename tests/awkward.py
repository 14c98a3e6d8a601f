"""Generator for a small synthetic extract made up mostly of edge cases.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values often coincide.
The data is skewed: one customer, one product and one order each account for a large share of rows.
"""

import random
from datetime import datetime, timedelta

from tillhouse.sources import schemas

# Covers both sides of the calendar boundaries, the run time and the delivery cutoffs, timestamps
# exactly one and three days apart, a DST gap in the test session's time zone, and min/max dates.
EDGE_CASE_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "2023-07-01 23:59:59.999999",
    "2023-07-02 00:00:00",
    "2024-02-29 08:00:00",
    "2024-03-10 02:30:00.250000",
    "2024-03-11 02:30:00.250000",
    "2024-03-13 02:30:00.250000",
    "2024-12-31 23:59:59",
    "2025-01-01 00:00:00",
    "2025-03-31 23:00:00",
    "2025-05-31 00:00:00",
    "2025-05-31 23:59:59.999999",
    "2025-06-01 00:00:00",
    "2025-06-01 00:00:00.000001",
    "2025-06-27 12:00:00",
    "2025-06-30 12:00:00",
    "2025-06-30 12:00:00.000001",
    "2025-07-01 00:00:00",
    "9999-12-31 23:59:59",
]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = ["Mouse", "mouse", "Mouse ", "", "Café", "Café", "～", "\U0001f50c"]
EDGE_CASE_AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "2.35",
    "19.99",
    "250",
    "499.99",
    "500",
    "1500",
    "5000",
    "-0.01",
]


def generate_edge_case_tables(seed: int = 7) -> dict:
    rng = random.Random(seed)

    def pick(values, hot_key=None):
        if rng.random() < 0.05:
            return None
        return hot_key if hot_key and rng.random() < 0.33 else rng.choice(values)

    def random_timestamp():
        if rng.random() < 0.5:
            return pick(EDGE_CASE_TIMESTAMPS)
        return str(datetime(2025, 6, 30) - timedelta(hours=rng.randrange(18_000)))

    def with_duplicates(rows, reingest=False):
        duplicates = rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 12
        reingested = [
            {**row, "ingested_at": random_timestamp()} if reingest else row
            for row in duplicates
        ]
        all_rows = rows + reingested + duplicates
        rng.shuffle(all_rows)
        return all_rows

    order_ids = [f"O{n}" for n in range(150)] + ["o1", "O1 ", ""]
    customer_ids = [f"C{n}" for n in range(40)] + ["c1", "C1 ", ""]
    product_ids = [f"P{n}" for n in range(25)] + ["", "～", "\U0001f50c"]
    store_ids = ["Hull", "York", "Bath", "hull", ""]

    def make_order():
        return {
            "customer_id": pick(customer_ids, hot_key="C0"),
            "order_date": random_timestamp(),
            "order_status": pick(
                [*schemas.ORDER_STATUSES * 5, "pending", "SHIPPED ", ""]
            ),
            "payment_method": pick(["CARD", "CASH"]),
            "total_amount": pick(EDGE_CASE_AMOUNTS),
            "currency": pick(["GBP"]),
            "store_id": pick(store_ids),
            "channel": pick(["ONLINE", "IN_STORE", ""]),
            "source_system": pick(["TILL", "APP"]),
            "ingested_at": pick(EDGE_CASE_TIMESTAMPS),
        }

    def make_sale():
        return {
            "sale_id": f"L{rng.randrange(500)}",
            "order_id": pick(
                [*order_ids, "X1", "X2"], hot_key=rng.choice(["O0", "PLACEHOLDER"])
            ),
            "product_id": pick(product_ids, hot_key="P0"),
            "product_name": pick(EDGE_CASE_NAMES),
            "category": pick([*schemas.CATEGORIES[:3], "", "Accessories "]),
            "quantity": pick([1, 1, 1, 2, 3, 7, 40, 0, -1]),
            "unit_price": pick(EDGE_CASE_AMOUNTS),
            "discount_pct": pick(
                ["0", "10", "12.5", "50", "99.99", "100", "120", "-5"]
            ),
            "net_amount": pick(EDGE_CASE_AMOUNTS),
            "sale_date": random_timestamp(),
            "store_id": pick([*store_ids, "Kiosk"]),
            "region": pick(["North"]),
            "ingested_at": pick(EDGE_CASE_TIMESTAMPS),
        }

    def make_purchase():
        return {
            "purchase_id": f"U{rng.randrange(200)}",
            "supplier_id": pick(["V1", "V2", "V3", "v1", ""], hot_key="V0"),
            "supplier_name": pick(EDGE_CASE_NAMES),
            "product_id": pick([*product_ids[5:], "UNSOLD"], hot_key="P0"),
            "product_name": pick(EDGE_CASE_NAMES),
            "quantity": pick([1, 5, 12, 0, -5]),
            "unit_cost": pick(EDGE_CASE_AMOUNTS),
            "total_cost": pick(EDGE_CASE_AMOUNTS),
            "purchase_date": random_timestamp(),
            "expected_delivery": random_timestamp(),
            "actual_delivery": pick([random_timestamp(), random_timestamp(), None]),
            "purchase_status": pick(
                [*schemas.PURCHASE_STATUSES, "RECEIVED"], hot_key="DELIVERED"
            ),
            "store_id": pick([*store_ids, "Kiosk", "DEPOT"]),
            "ingested_at": pick(EDGE_CASE_TIMESTAMPS),
        }

    def make_order_update(change_id):
        return make_order() | {
            "change_id": change_id,
            "order_id": pick([*order_ids[:40], "NEW1", "NEW2"], hot_key="O0") or "NEW3",
            "change_type": rng.choice(
                ["UPDATE", "UPDATE", "INSERT", "DELETE", "delete"]
            ),
            "changed_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }

    def make_profile(profile_id):
        return {
            "profile_id": profile_id,
            "customer_id": pick(customer_ids[:30], hot_key="C0"),
            "customer_name": pick(["Ann"] * 5 + ["Ann "]),
            "city": pick(["Leeds"]),
            "country": pick(["GB"]),
            "customer_segment": pick(["Basic", "Basic", "Premium"]),
            "effective_at": random_timestamp(),
            "ingested_at": pick(EDGE_CASE_TIMESTAMPS),
        }

    # Products that are rare or first appear in the last delivery.
    rare_sales = [make_sale() | {"product_id": f"R{n % 20}"} for n in range(30)]
    orders = [make_order() | {"order_id": rng.choice(order_ids)} for _ in range(220)]
    bulk_order = {
        "order_id": "O0",
        "customer_id": "C1",
        "order_date": "2024-05-01",
        "order_status": "SHIPPED",
        "total_amount": "10",
        "store_id": "Hull",
    }
    return {
        schemas.RAW_ORDERS: with_duplicates([*orders, bulk_order], reingest=True),
        schemas.RAW_SALES: with_duplicates(
            [make_sale() for _ in range(900)] + rare_sales, reingest=True
        ),
        schemas.RAW_PURCHASES: with_duplicates(
            [make_purchase() for _ in range(300)], reingest=True
        ),
        schemas.ORDER_UPDATES: with_duplicates(
            [make_order_update(n) for n in rng.sample(range(999), 200)]
        ),
        schemas.CUSTOMER_PROFILES: [
            make_profile(n) for n in rng.sample(range(999), 250)
        ],
    }
