"""Schemas and column groups for the sales tables, and constants used in the analysis."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field order matches the register's CSV files.
SALE_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("price", DoubleType()),
        StructField("sale_date", TimestampNTZType()),
        StructField("postcode", StringType()),
        StructField("property_type", StringType()),
        StructField("new_property", StringType()),
        StructField("duration", StringType()),
        StructField("paon", StringType()),
        StructField("saon", StringType()),
        StructField("street", StringType()),
        StructField("locality", StringType()),
        StructField("town", StringType()),
        StructField("district", StringType()),
        StructField("county", StringType()),
        StructField("ppd", StringType()),
        StructField("record_status", StringType()),
    ]
)
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *SALE_SCHEMA,
    ]
)
CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("published_at", TimestampNTZType()),
        *SALE_SCHEMA,
    ]
)
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)

SALE_COLUMNS = tuple(SALE_SCHEMA.names)
OPTIONAL_COLUMNS = ("paon", "saon", "ppd", "record_status")
REQUIRED_COLUMNS = tuple(name for name in SALE_COLUMNS if name not in OPTIONAL_COLUMNS)
TEXT_COLUMNS = tuple(
    field.name for field in SALE_SCHEMA if field.dataType == StringType()
)
LOCATION_COLUMNS = ("postcode", "street", "locality", "town", "district", "county")

LABEL = "property_type"
CATEGORICAL_PREDICTORS = ("new_property", "duration", "district", "county")
CATEGORY_COLUMNS = (*CATEGORICAL_PREDICTORS, LABEL)

# Detached, semi-detached, terraced, flat, other. A code's position is its numeric encoding.
PROPERTY_TYPES = ("D", "S", "T", "F", "O")
VALID_CODES = {
    "property_type": PROPERTY_TYPES,
    "new_property": ("Y", "N"),
    "duration": ("F", "L", "U"),
}

# The few sales above this price are excluded from clustering only.
PRICE_CAP = 1_000_000
POINT_AXES = ("property_type_numeric", "price")

SEED = 2023
