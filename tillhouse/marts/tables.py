"""Table definitions for the semantic layer."""

from dataclasses import replace

from pyspark.sql.types import DecimalType

from tillhouse.functions.money import MONEY, PERCENT
from tillhouse.sources.tables import DAY, INT, LONG, TEXT, TIMESTAMP, Table

MEAN_DAYS_TYPE = DecimalType(10, 2)

DAILY_SALES_SUMMARY = Table(
    "semantic.mv_daily_sales_summary",
    dict(
        full_date=DAY,
        total_orders=LONG,
        total_quantity=LONG,
        gross_revenue=MONEY,
        net_revenue=MONEY,
        avg_order_value=MONEY,
        refreshed_at=TIMESTAMP,
    ),
    control="net_revenue",
)

MONTHLY_REVENUE = Table(
    "semantic.mv_monthly_revenue",
    dict(
        year=INT,
        month=INT,
        month_name=TEXT,
        category=TEXT,
        total_orders=LONG,
        total_quantity=LONG,
        net_revenue=MONEY,
        refreshed_at=TIMESTAMP,
    ),
    control="net_revenue",
)

CUSTOMER_LIFETIME_VALUE = Table(
    "semantic.mv_customer_lifetime_value",
    dict(
        customer_key=LONG,
        customer_id=TEXT,
        customer_name=TEXT,
        customer_segment=TEXT,
        total_orders=LONG,
        total_spend=MONEY,
        avg_order_value=MONEY,
        first_purchase_date=DAY,
        last_purchase_date=DAY,
        ltv_tier=TEXT,
        refreshed_at=TIMESTAMP,
    ),
    control="total_spend",
    compact=True,
)

TOP_PRODUCTS = Table(
    "semantic.mv_top_products",
    dict(
        product_key=LONG,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        total_quantity_sold=LONG,
        total_revenue=MONEY,
        avg_unit_price=MONEY,
        order_count=LONG,
        refreshed_at=TIMESTAMP,
    ),
    control="total_revenue",
)

STORE_PERFORMANCE = Table(
    "semantic.mv_store_performance",
    dict(
        store_key=LONG,
        store_id=TEXT,
        store_name=TEXT,
        region=TEXT,
        total_orders=LONG,
        total_revenue=MONEY,
        avg_order_value=MONEY,
        total_quantity=LONG,
        refreshed_at=TIMESTAMP,
    ),
    control="total_revenue",
)

SUPPLIER_PERFORMANCE = Table(
    "semantic.mv_supplier_performance",
    dict(
        supplier_key=LONG,
        supplier_id=TEXT,
        supplier_name=TEXT,
        total_purchases=LONG,
        total_spend=MONEY,
        avg_delivery_days=MEAN_DAYS_TYPE,
        on_time_pct=PERCENT,
        refreshed_at=TIMESTAMP,
    ),
    control="total_spend",
)

SALES_VS_PURCHASES = Table(
    "semantic.mv_sales_vs_purchases",
    dict(
        year=INT,
        month=INT,
        product_key=LONG,
        product_name=TEXT,
        category=TEXT,
        total_sold=LONG,
        total_purchased=LONG,
        revenue=MONEY,
        cost=MONEY,
        gross_margin=MONEY,
        # Needs MONEY precision: the loss in a restocking month can be many times its revenue.
        margin_pct=MONEY,
        refreshed_at=TIMESTAMP,
    ),
    control="gross_margin",
    compact=True,
)

MARTS = (
    DAILY_SALES_SUMMARY,
    MONTHLY_REVENUE,
    CUSTOMER_LIFETIME_VALUE,
    TOP_PRODUCTS,
    STORE_PERFORMANCE,
    SUPPLIER_PERFORMANCE,
    SALES_VS_PURCHASES,
)

# On-demand variants that count each order total once instead of once per line.
DAILY_SALES_ORDER_GRAIN = replace(
    DAILY_SALES_SUMMARY, name="semantic.mv_daily_sales_order_grain"
)
STORE_PERFORMANCE_ORDER_GRAIN = replace(
    STORE_PERFORMANCE, name="semantic.mv_store_performance_order_grain"
)

# Also built on demand.
WEEKLY_SALES = Table(
    "semantic.mv_weekly_sales",
    dict(
        year=INT,
        week_of_year=INT,
        first_sale_day=DAY,
        total_orders=LONG,
        total_quantity=LONG,
        net_revenue=MONEY,
        weekend_revenue=MONEY,
        refreshed_at=TIMESTAMP,
    ),
    control="net_revenue",
)
