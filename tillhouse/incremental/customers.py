"""SCD Type 2 customer dimension, with one row per version of a customer's attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from tillhouse.functions.dates import END_OF_TIME, timestamp_ntz_lit
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.ordering import (
    FirstAfter,
    LastBefore,
    SumBefore,
    with_window_columns,
)
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.sources.schemas import CUSTOMER_PROFILES
from tillhouse.sources.tables import (
    BOOLEAN,
    INT,
    TEXT,
    TIMESTAMP,
    Table,
    conform_to_schema,
)
from tillhouse.sources.warehouse import Warehouse

_ATTRIBUTE_COLUMNS = dict(
    customer_name=TEXT, city=TEXT, country=TEXT, customer_segment=TEXT
)
_VALIDITY_COLUMNS = dict(valid_from=TIMESTAMP, valid_to=TIMESTAMP, is_current=BOOLEAN)

CUSTOMER_HISTORY = Table(
    "silver.customer_history",
    dict(customer_id=TEXT, version_no=INT, **_ATTRIBUTE_COLUMNS, **_VALIDITY_COLUMNS),
    merge_key=("customer_id",),
)

# Unchanged profiles are also logged, since a late-arriving profile can turn one into a change.
PROFILE_LOG = Table(
    "silver.customer_profiles", CUSTOMER_PROFILES.columns_except("ingested_at")
)


def build_profile_versions(profiles: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from effective-dated profiles. Each is valid until the next begins.

    Profiles with the same customer and effective time are deduplicated, keeping the highest id.
    """
    partition_by = ["customer_id"]
    order_by = ["effective_at"]
    deduplicated = get_latest_per_key(
        profiles, [*partition_by, *order_by], ["profile_id"]
    )

    attributes = struct(*_ATTRIBUTE_COLUMNS)
    with_previous = with_window_columns(
        deduplicated, partition_by, order_by, before=LastBefore(attributes)
    )
    changes = with_previous.filter(~attributes.eqNullSafe(col("before"))).drop("before")

    versions = with_window_columns(
        changes,
        partition_by,
        order_by,
        earlier=SumBefore(lit(1)),
        next_from=FirstAfter(col("effective_at")),
    )
    scd_columns = {
        "version_no": col("earlier") + 1,
        "valid_from": col("effective_at"),
        "valid_to": coalesce("next_from", timestamp_ntz_lit(END_OF_TIME)),
        "is_current": isnull("next_from"),
    }
    return conform_to_schema(versions.withColumns(scd_columns), CUSTOMER_HISTORY)


def merge_profiles(warehouse: Warehouse, profiles: DataFrame, load_id: str) -> None:
    """Log a batch of profiles and recompute the history of only the affected customers."""
    warehouse.append(
        PROFILE_LOG, profiles.dropna(subset=["customer_id", "effective_at"]), load_id
    )
    incoming = warehouse.read_load(PROFILE_LOG, load_id)
    existing = filter_by_keys(
        warehouse.read_before(PROFILE_LOG, load_id), incoming, "customer_id"
    )
    warehouse.upsert(
        CUSTOMER_HISTORY,
        build_profile_versions(existing.unionByName(incoming)),
        load_id,
    )
