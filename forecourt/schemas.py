"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
AMOUNT = DoubleType()
COUNT = LongType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(
    base: StructType | None = None, /, **column_types: DataType
) -> StructType:
    """Build a schema from the fields of ``base``, if any, plus the given nullable columns."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([*(base or ()), *extra_fields])


SALE = build_schema(
    sale_id=TEXT,
    vin_number=TEXT,
    model_name=TEXT,
    price=AMOUNT,
    currency=TEXT,
    country=TEXT,
    sale_timestamp=TEXT,
    is_electric=FLAG,
)
SALE_FIELDS = tuple(SALE.fieldNames())

# Records missing any of these fields are excluded from Silver.
KEY_FIELDS = ("sale_id", "vin_number", "model_name")

# Optional Silver column that stores a record's extra fields as a JSON object.
NEW_FIELDS = "new_fields"

# Read raw fields as strings so that a type mismatch invalidates one field, not the whole file.
RAW_SALE = build_schema(**dict.fromkeys(SALE_FIELDS, TEXT))

STAGED_FILES = build_schema(file_name=TEXT, upload_run=COUNT, payload=TEXT)
BRONZE_FILES = build_schema(file_name=TEXT, payload=TEXT, landed_at=TIMESTAMP)
UPLOADED_FILES = build_schema(BRONZE_FILES, upload_run=COUNT)
FEED = build_schema(
    RAW_SALE, corrupt_record=TEXT, source_file=TEXT, landed_at=TIMESTAMP
)

SILVER = build_schema(SALE, processed_timestamp=TIMESTAMP)
LEGACY_SILVER = build_schema(
    sale_id=TEXT,
    country=TEXT,
    dealer_code=TEXT,
    model_name=TEXT,
    price=LongType(),
    sale_timestamp=TEXT,
    vin_number=TEXT,
    processed_timestamp=TIMESTAMP,
)

GOLD = build_schema(model_name=TEXT, total_revenue=AMOUNT, cars_sold=COUNT)
DAILY_SERIES = build_schema(sale_date=DATE, daily_revenue=AMOUNT, row_count=COUNT)
MODEL_CATALOG = build_schema(model_name=TEXT, is_electric=FLAG)
