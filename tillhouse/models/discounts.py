"""Linear regression of sales line quantity on discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

MIN_SALES_LINES = 10

# Results this close to zero are reported as zero.
_EPSILON = 1e-9


def fit_discount_response(
    sales: DataFrame, min_lines: int = MIN_SALES_LINES
) -> DataFrame:
    """Fit quantity = intercept + slope * discount_pct per product by ordinary least squares.

    Discounts are converted to basis points so that all sums are integers. This makes the sums
    independent of summation order, and a constant discount or quantity is detected exactly.
    """
    discount = col("discount_pct")
    x = (discount * 100).cast("long")
    y = col("quantity").cast("long")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = (
        sales.filter(col("product_id").isNotNull() & (col("quantity") > 0))
        .filter((discount >= 0) & (discount < 100))
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            *(
                F.sum(term.cast("decimal(20, 0)")).alias(name)
                for name, term in terms.items()
            ),
        )
    )

    n = col("line_count")
    xx, xy, yy = (
        (n * col(a + b) - col(a) * col(b)).cast("double") for a, b in ("xx", "xy", "yy")
    )
    return sums.filter((n >= min_lines) & (xx > 0)).select(
        "product_id",
        n,
        _snap_to_zero(100 * xy / xx).alias("slope"),
        _snap_to_zero((col("y") - col("x") * xy / xx) / n).alias("intercept"),
        _snap_to_zero(try_divide(xy * xy, xx * yy)).alias("r_squared"),
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
