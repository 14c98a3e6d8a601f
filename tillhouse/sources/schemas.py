"""Schemas of the tables delivered by the source systems."""

from pyspark.sql.types import ArrayType

from tillhouse.functions.money import MONEY, PERCENT
from tillhouse.sources.tables import INT, LONG, TEXT, TIMESTAMP, Table

# Accepted values for categorical columns. Strings are always compared exactly.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED")
PURCHASE_STATUSES = ("ORDERED", "IN_TRANSIT", "DELIVERED", "CANCELLED")
CATEGORIES = ("Electronics", "Accessories", "Storage", "Networking", "Computing")
CUSTOMER_SEGMENTS = ("Premium", "Standard", "Basic")

RAW_ORDERS = Table(
    "raw.orders",
    dict(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TIMESTAMP,
        order_status=TEXT,
        payment_method=TEXT,
        total_amount=MONEY,
        currency=TEXT,
        store_id=TEXT,
        channel=TEXT,
        source_system=TEXT,
        ingested_at=TIMESTAMP,
    ),
    required=("order_id",),
    control="total_amount",
    compact=True,
)

RAW_SALES = Table(
    "raw.sales",
    dict(
        sale_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        quantity=INT,
        unit_price=MONEY,
        discount_pct=PERCENT,
        net_amount=MONEY,
        sale_date=TIMESTAMP,
        store_id=TEXT,
        region=TEXT,
        ingested_at=TIMESTAMP,
    ),
    required=("sale_id",),
    control="net_amount",
    compact=True,
)

RAW_PURCHASES = Table(
    "raw.purchases",
    dict(
        purchase_id=TEXT,
        supplier_id=TEXT,
        supplier_name=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        quantity=INT,
        unit_cost=MONEY,
        total_cost=MONEY,
        purchase_date=TIMESTAMP,
        expected_delivery=TIMESTAMP,
        actual_delivery=TIMESTAMP,
        purchase_status=TEXT,
        store_id=TEXT,
        ingested_at=TIMESTAMP,
    ),
    required=("purchase_id",),
    control="total_cost",
    compact=True,
)

RAW_TABLES = (RAW_ORDERS, RAW_SALES, RAW_PURCHASES)

# CDC log from the order system. Each change holds the full after-image of the order.
ORDER_UPDATES = Table(
    "order_updates",
    dict(
        change_id=LONG,
        order_id=TEXT,
        change_type=TEXT,
        changed_at=TIMESTAMP,
        **RAW_ORDERS.columns_except("order_id"),
    ),
)

# Full customer profile snapshots, sent on every save.
CUSTOMER_PROFILES = Table(
    "customer_profiles",
    dict(
        profile_id=LONG,
        customer_id=TEXT,
        customer_name=TEXT,
        city=TEXT,
        country=TEXT,
        customer_segment=TEXT,
        effective_at=TIMESTAMP,
        ingested_at=TIMESTAMP,
    ),
)

# Point-of-sale messages, each with one order line as a JSON payload.
SALES_FEED = Table(
    "sales_feed", dict(message_id=LONG, received_at=TIMESTAMP, payload=TEXT)
)

# Raw lines from the procurement CSV files, one purchase per line.
PURCHASE_FILES = Table(
    "purchase_files",
    dict(
        line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT, received_at=TIMESTAMP
    ),
)

# User-defined data quality rules for the raw tables.
QUALITY_RULES = Table(
    "quality_rules",
    dict(
        rule_id=LONG,
        table_name=TEXT,
        column_name=TEXT,
        rule_kind=TEXT,
        lower_bound=MONEY,
        accepted=ArrayType(TEXT),
        parent_table=TEXT,
        parent_column=TEXT,
    ),
)

# Stock on hand before any sale, purchase or transfer. Rows are additive per store and product.
OPENING_STOCK = Table(
    "opening_stock",
    dict(
        stock_id=LONG,
        store_id=TEXT,
        product_id=TEXT,
        area=TEXT,
        quantity=INT,
        ingested_at=TIMESTAMP,
    ),
)

# Stock movements between stores and depots. Rows with the same `transfer_id` are duplicates.
STOCK_TRANSFERS = Table(
    "stock_transfers",
    dict(
        transfer_id=LONG,
        product_id=TEXT,
        from_store_id=TEXT,
        to_store_id=TEXT,
        quantity=INT,
        sent_at=TIMESTAMP,
        received_at=TIMESTAMP,
        ingested_at=TIMESTAMP,
    ),
)

# Tables in a complete extract. The two stock tables are optional.
SOURCE_TABLES = (
    *RAW_TABLES,
    ORDER_UPDATES,
    CUSTOMER_PROFILES,
    SALES_FEED,
    PURCHASE_FILES,
    QUALITY_RULES,
)
