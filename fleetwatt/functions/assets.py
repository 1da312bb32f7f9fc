"""Column expressions that derive the asset type from an asset id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index

from fleetwatt.functions import ColumnOrName

SOLAR = "SOLAR"
WIND = "WIND"
BATTERY = "BATTERY"

# Installed capacity of a full-size plant, used as the default when the asset register has none.
STANDARD_CAPACITY_MW = {SOLAR: 900.0, WIND: 1100.0, BATTERY: 50.0}


def asset_type(asset_id: ColumnOrName = "asset_id") -> Column:
    """Return the id prefix before the first underscore, or the whole id if there is none."""
    return substring_index(asset_id, "_", 1)


def is_type(type_name: str, *other_types: str) -> Column:
    """Check whether ``asset_id`` starts with any of the given types followed by an underscore.

    Uses prefix predicates so the filter can be pushed down to Parquet scans.
    """
    matches = col("asset_id").startswith(f"{type_name}_")
    return matches | is_type(*other_types) if other_types else matches
