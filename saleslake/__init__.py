"""Load, audit and analyse food-truck sales in an hour-partitioned Parquet lake."""
