"""Table definitions for the star schema."""

from tillhouse.functions.money import MONEY, PERCENT
from tillhouse.sources.tables import DAY, BOOLEAN, INT, LONG, TEXT, TIMESTAMP, Table

DIM_DATE = Table(
    "silver.dim_date",
    dict(
        date_key=INT,
        full_date=DAY,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=TEXT,
        week_of_year=INT,
        day_of_month=INT,
        day_of_week=INT,
        day_name=TEXT,
        is_weekend=BOOLEAN,
    ),
    required=("date_key",),
)

DIM_CUSTOMER = Table(
    "silver.dim_customer",
    dict(
        customer_key=LONG,
        customer_id=TEXT,
        customer_name=TEXT,
        city=TEXT,
        country=TEXT,
        customer_segment=TEXT,
        first_order_date=DAY,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
)

DIM_PRODUCT = Table(
    "silver.dim_product",
    dict(
        product_key=LONG,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        brand=TEXT,
        list_price=MONEY,
        is_active=BOOLEAN,
    ),
)

DIM_SUPPLIER = Table(
    "silver.dim_supplier",
    dict(
        supplier_key=LONG,
        supplier_id=TEXT,
        supplier_name=TEXT,
        country=TEXT,
        payment_terms=TEXT,
        is_active=BOOLEAN,
    ),
)

DIM_STORE = Table(
    "silver.dim_store",
    dict(
        store_key=LONG,
        store_id=TEXT,
        store_name=TEXT,
        city=TEXT,
        region=TEXT,
        country=TEXT,
        store_type=TEXT,
    ),
)

FACT_ORDERS = Table(
    "silver.fact_orders",
    dict(
        order_key=LONG,
        order_id=TEXT,
        customer_key=LONG,
        store_key=LONG,
        order_date_key=INT,
        order_status=TEXT,
        payment_method=TEXT,
        channel=TEXT,
        total_amount=MONEY,
        item_count=LONG,
        loaded_at=TIMESTAMP,
    ),
    control="total_amount",
    compact=True,
)

FACT_SALES = Table(
    "silver.fact_sales",
    dict(
        sale_key=LONG,
        sale_id=TEXT,
        order_key=LONG,
        product_key=LONG,
        store_key=LONG,
        sale_date_key=INT,
        quantity=INT,
        unit_price=MONEY,
        discount_pct=PERCENT,
        net_amount=MONEY,
        loaded_at=TIMESTAMP,
    ),
    control="net_amount",
    compact=True,
)

FACT_PURCHASES = Table(
    "silver.fact_purchases",
    dict(
        purchase_key=LONG,
        purchase_id=TEXT,
        supplier_key=LONG,
        product_key=LONG,
        store_key=LONG,
        purchase_date_key=INT,
        quantity=INT,
        unit_cost=MONEY,
        total_cost=MONEY,
        purchase_status=TEXT,
        delivery_days=INT,
        loaded_at=TIMESTAMP,
    ),
    control="total_cost",
    compact=True,
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_SUPPLIER, DIM_STORE)
FACTS = (FACT_ORDERS, FACT_SALES, FACT_PURCHASES)
STAR_TABLES = (*DIMENSIONS, *FACTS)

# The tables each fact references. In each parent, the first column is the surrogate key and the
# second is the business key. Date keys are computed, and may fall outside the date dimension.
PARENT_TABLES = {
    FACT_ORDERS: (DIM_CUSTOMER, DIM_STORE),
    FACT_SALES: (FACT_ORDERS, DIM_PRODUCT, DIM_STORE),
    FACT_PURCHASES: (DIM_SUPPLIER, DIM_PRODUCT, DIM_STORE),
}
