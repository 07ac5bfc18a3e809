"""Parse the partition hour from a storage object's key."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from saleslake.functions.times import hour_from_parts
from saleslake.schema import HOUR_COLUMNS

# The lake's partition layout. The first match anywhere in a key is used; zero-padding is optional.
HOUR_FOLDER_PATTERN = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})"


def has_hour_folder(key: Column) -> Column:
    """Check whether a key contains a `year=/month=/day=/hour=` path, without validating values."""
    return key.rlike(HOUR_FOLDER_PATTERN)


def key_hour(key: Column) -> Column:
    """Return the start of a key's partition hour, or null if it is missing or invalid."""
    partition_values = {
        name: regexp_extract(key, HOUR_FOLDER_PATTERN, group).try_cast("int")
        for group, name in enumerate(HOUR_COLUMNS, start=1)
    }
    return when(has_hour_folder(key), hour_from_parts(**partition_values))
