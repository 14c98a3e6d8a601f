"""Synthetic raw tables of any size with known defects, for demos and load testing.

Every value is derived from the seed and the row number, so generation needs no shuffle and is
deterministic across clusters.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.functions.draws import (
    format_business_id,
    random_choice,
    random_int,
    random_amount,
    random_timestamp,
    inject_defect,
)
from tillhouse.functions.money import PERCENT
from tillhouse.ingest.raw import with_net_amount, with_total_cost
from tillhouse.operators.parallel import estimate_num_partitions
from tillhouse.settings import SEED
from tillhouse.sources.schemas import (
    CATEGORIES,
    ORDER_STATUSES,
    PURCHASE_STATUSES,
    RAW_ORDERS,
    RAW_PURCHASES,
    RAW_SALES,
)
from tillhouse.sources.tables import Table, conform_to_schema

# Categorical values and fictional names used in synthetic rows.
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "BANK_TRANSFER")
CHANNELS = ("ONLINE", "IN_STORE", "MOBILE")
SOURCE_SYSTEMS = ("SYS_A", "SYS_B")
REGIONS = ("North", "South", "East", "West", "Central")
PRODUCT_NAMES = tuple(
    f"{edition} {device}"
    for device in ("Laptop", "Monitor", "Router", "Drive", "Headset")
    for edition in ("Compact", "Home", "Office", "Studio")
)
SUPPLIER_NAMES = tuple(
    f"{brand} {suffix}"
    for brand in ("Alder", "Birch", "Cedar", "Hazel", "Rowan")
    for suffix in ("Components", "Wholesale")
)

# Default row counts for a small demo warehouse, and the cardinality of each foreign key.
ORDERS, SALES, PURCHASES = 30_000, 60_000, 10_000
CUSTOMERS = 5_000
PRODUCTS = 500
SUPPLIERS = 100
STORES = 50

# Orphaned lines reference this order number, or `n_orders + 1` if that is larger.
ORPHAN_ORDER_NUMBER = 999_999


def generate_numbered_rows(
    spark: SparkSession, n: int, prefix: str, width: int = 6
) -> DataFrame:
    """Generate `n` rows with a 1-based `row_no` and the corresponding business ID in `id`."""
    df = spark.range(1, n + 1, numPartitions=estimate_num_partitions(spark, n)).toDF(
        "row_no"
    )
    return df.withColumn("id", format_business_id(prefix, col("row_no"), width))


def generate_orders(
    spark: SparkSession, n: int = ORDERS, *, as_of: datetime, seed: int = SEED
) -> DataFrame:
    """Generate orders for the year before `as_of`.

    Defects are injected independently: 3% have a null customer, 2% a future date, 1% an unknown
    status and 2% a negative total.
    """
    row_no = col("row_no")
    valid_cols = {
        "customer_id": _random_id(row_no, seed, "CUST", CUSTOMERS, width=5),
        "order_date": random_timestamp(row_no, seed, "order date", as_of),
        "order_status": random_choice(row_no, seed, "order status", ORDER_STATUSES),
        "payment_method": random_choice(row_no, seed, "payment", PAYMENT_METHODS),
        "total_amount": random_amount(row_no, seed, "total", "10.00", "959.99"),
        "currency": lit("GBP"),
        "store_id": _random_id(row_no, seed, "STORE", STORES, salt="order"),
        "channel": random_choice(row_no, seed, "channel", CHANNELS),
        "source_system": random_choice(row_no, seed, "system", SOURCE_SYSTEMS),
    }
    defects = {
        "customer_id": (0.03, lit(None)),
        "order_date": (
            0.02,
            _add_days(
                timestamp_ntz_lit(as_of), random_int(row_no, seed, "ahead", 1, 30)
            ),
        ),
        "order_status": (0.01, lit("UNKNOWN")),
        "total_amount": (
            0.02,
            random_amount(row_no, seed, "refund", "-509.99", "-10.00"),
        ),
    }
    cols_with_defects = {
        name: inject_defect(
            valid_cols[name], invalid_value, rate, row_no, seed, f"bad {name}"
        )
        for name, (rate, invalid_value) in defects.items()
    }
    orders = generate_numbered_rows(spark, n, "ORD").withColumnRenamed("id", "order_id")
    return conform_to_schema(
        orders.withColumns(valid_cols | cols_with_defects), RAW_ORDERS, as_of
    )


def generate_sales(
    spark: SparkSession,
    n: int = SALES,
    *,
    n_orders: int = ORDERS,
    as_of: datetime,
    seed: int = SEED,
) -> DataFrame:
    """Generate sales lines for `n_orders` synthetic orders; 2% reference a nonexistent order."""
    row_no = col("row_no")
    orphan_order_no = lit(max(ORPHAN_ORDER_NUMBER, n_orders + 1))
    valid_order_no = (
        random_int(row_no, seed, "order", 1, n_orders) if n_orders else orphan_order_no
    )
    order_no = inject_defect(
        valid_order_no, orphan_order_no, 0.02, row_no, seed, "bad order_id"
    )
    lines = generate_numbered_rows(spark, n, "SALE").withColumns(
        {
            "sale_id": col("id"),
            "order_id": format_business_id("ORD", order_no, 6),
            "product_id": _random_id(row_no, seed, "PROD", PRODUCTS, salt="sale"),
            "product_name": random_choice(row_no, seed, "sold name", PRODUCT_NAMES),
            "category": random_choice(row_no, seed, "category", CATEGORIES),
            "quantity": random_int(row_no, seed, "sold", 1, 10).cast("int"),
            "unit_price": random_amount(row_no, seed, "price", "5.00", "904.99"),
            "discount_pct": random_amount(
                row_no, seed, "discount", "0.00", "24.99"
            ).cast(PERCENT),
            "sale_date": random_timestamp(row_no, seed, "sale date", as_of),
            "store_id": _random_id(row_no, seed, "STORE", STORES, salt="sale"),
            "region": random_choice(row_no, seed, "region", REGIONS),
        }
    )
    return conform_to_schema(with_net_amount(lines), RAW_SALES, as_of)


def generate_purchases(
    spark: SparkSession, n: int = PURCHASES, *, as_of: datetime, seed: int = SEED
) -> DataFrame:
    """Generate purchases with no injected defects. The three timestamps are independent."""
    row_no = col("row_no")

    def random_delivery_time(salt: str, min_days: int, max_days: int) -> Column:
        days = random_int(row_no, seed, f"{salt} days", min_days, max_days)
        return _add_days(random_timestamp(row_no, seed, salt, as_of), days)

    purchases = generate_numbered_rows(spark, n, "PUR").withColumns(
        {
            "purchase_id": col("id"),
            "supplier_id": _random_id(row_no, seed, "SUPP", SUPPLIERS),
            "supplier_name": random_choice(
                row_no, seed, "supplier name", SUPPLIER_NAMES
            ),
            "product_id": _random_id(row_no, seed, "PROD", PRODUCTS, salt="purchase"),
            "product_name": random_choice(row_no, seed, "bought name", PRODUCT_NAMES),
            "quantity": random_int(row_no, seed, "bought", 10, 109).cast("int"),
            "unit_cost": random_amount(row_no, seed, "cost", "5.00", "504.99"),
            "purchase_date": random_timestamp(row_no, seed, "purchase date", as_of),
            "expected_delivery": random_delivery_time("expected", 3, 16),
            "actual_delivery": random_delivery_time("actual", 2, 21),
            "purchase_status": random_choice(
                row_no, seed, "purchase status", PURCHASE_STATUSES
            ),
            "store_id": _random_id(row_no, seed, "STORE", STORES, salt="purchase"),
        }
    )
    return conform_to_schema(with_total_cost(purchases), RAW_PURCHASES, as_of)


@dataclass(frozen=True)
class SyntheticExtract:
    """Synthetic raw tables that can be read like an extract. `scale` multiplies the row counts."""

    spark: SparkSession
    as_of: datetime
    scale: float = 1
    seed: int = SEED

    def read(self, table: Table) -> DataFrame:
        n_orders, n_sales, n_purchases = (
            int(n * self.scale) for n in (ORDERS, SALES, PURCHASES)
        )
        kwargs = {"as_of": self.as_of, "seed": self.seed}
        if table is RAW_ORDERS:
            return generate_orders(self.spark, n_orders, **kwargs)
        if table is RAW_SALES:
            return generate_sales(self.spark, n_sales, n_orders=n_orders, **kwargs)
        if table is RAW_PURCHASES:
            return generate_purchases(self.spark, n_purchases, **kwargs)
        raise LookupError(f"{table.name} cannot be generated")


def _random_id(
    row_no: Column,
    seed: int,
    prefix: str,
    cardinality: int,
    width: int = 3,
    salt: str = "",
) -> Column:
    return format_business_id(
        prefix, random_int(row_no, seed, f"{salt} {prefix}", 1, cardinality), width
    )


def _add_days(start: Column, days: Column) -> Column:
    return timestamp_add("DAY", days, start)
