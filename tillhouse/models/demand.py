"""Daily demand forecasting per store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import days_between
from tillhouse.operators.lineage import materialize

FORECAST_DAYS = 28

# Half-life of the exponential weights used to estimate a store's demand level.
HALF_LIFE_DAYS = 56


def store_demand_forecast(
    sales: DataFrame, cutoff: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily units starting at `cutoff`, alongside actuals and a seasonal naive baseline.

    The forecast is the store's smoothed level times a day-of-week seasonal index shared by all
    stores. Both are fitted on data before the cutoff. The baseline repeats the last training week.
    """
    day_offset, units = col("day"), col("units")
    daily_sales = materialize(
        sales.filter(col("quantity") > 0)
        .dropna(subset=["store_id", "sale_date"])
        .groupBy("store_id", days_between(lit(cutoff), "sale_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = daily_sales.filter(day_offset < 0)

    weekday = pmod(day_offset, lit(7))
    weekday_units = dict(history.groupBy(weekday).agg(F.sum(units)).collect())
    seasonality = [
        7 * (weekday_units.get(n, 0) + 1) / (sum(weekday_units.values()) + 7)
        for n in range(7)
    ]

    # Days without sales have no row, so sum the weights since the first sale as a geometric series.
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    total_weight = (1 - F.pow(decay, -F.min(day_offset))) / (1 - decay)
    level = F.sum(units * F.pow(decay, -day_offset - 1)) / total_weight
    last_week = array(
        *(F.sum(when(day_offset == n, units).otherwise(0)) for n in range(-7, 0))
    )
    stores = history.groupBy("store_id").agg(
        level.alias("level"), last_week.alias("last_week")
    )

    future_days = stores.withColumn(
        "day", explode(sequence(lit(0), lit(horizon_days - 1)))
    )
    return future_days.join(daily_sales, ["store_id", "day"], "left").select(
        "store_id",
        date_add(lit(cutoff), day_offset).alias("full_date"),
        zeroifnull(units).alias("actual_units"),
        get("last_week", weekday).alias("baseline_units"),
        F.round(col("level") * get(lit(seasonality), weekday), 6).alias(
            "forecast_units"
        ),
    )
