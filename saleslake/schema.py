"""Schemas and column constants. Loads pass undeclared columns through unchanged."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Source star schema: the sales fact table and the truck and payment method dimensions.
STAR_TABLES = ("fact_transaction", "dim_truck", "dim_payment_method")

# Money is a decimal so that sums do not depend on how rows are partitioned.
MONEY = DecimalType(18, 4)

# A raw sale uploaded by a truck; `total` is in cents.
UPLOAD_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("truck_id", LongType()),
        StructField("payment_method_id", LongType()),
        StructField("total", LongType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("uploaded_at", TimestampNTZType()),
    ]
)

# A joined and cleaned sale; `total` is in currency units.
SALES_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("total", MONEY),
        StructField("truck_id", LongType()),
        StructField("truck_name", StringType()),
        StructField("has_card_reader", BooleanType()),
        StructField("fsa_rating", IntegerType()),
        StructField("payment_method_id", LongType()),
        StructField("payment_method", StringType()),
    ]
)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)

# All lake columns with a fixed data type.
KNOWN_TYPES = StructType([*SALES_SCHEMA, UPLOAD_SCHEMA["uploaded_at"]])

# A staged sale before cleaning: all strings, plus the timestamp of the extraction run.
EXTRACT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in SALES_COLUMNS]
    + [StructField("extracted_at", TimestampNTZType())]
)

# One record of a staged CSV file. A file's lowest `record_no` is its header.
RECORD_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("record_no", LongType()),
        StructField("record_text", StringType()),
    ]
)

# One object in a listing of the lake's storage.
LISTING_SCHEMA = StructType(
    [
        StructField("object_key", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
    ]
)

# Columns required to identify a sale and assign it to a partition.
REQUIRED_COLUMNS = ("transaction_id", "sold_at")

# The lake's partition columns, outermost first.
HOUR_COLUMNS = ("year", "month", "day", "hour")

CARD = "card"
CASH = "cash"
UNKNOWN_METHOD = "unknown"
