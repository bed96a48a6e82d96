"""Schemas of the marketplace's exports. Timestamps arrive as strings and are parsed in staging."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine tables of a full export.
RAW_SCHEMAS = {
    "raw_orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    "raw_order_items": _build_schema(
        order_id=TEXT,
        order_item_id=WHOLE,
        product_id=TEXT,
        seller_id=TEXT,
        price=REAL,
        freight_value=REAL,
    ),
    "raw_order_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=WHOLE,
        payment_type=TEXT,
        payment_installments=WHOLE,
        payment_value=REAL,
    ),
    "raw_order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=WHOLE,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "raw_customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=WHOLE,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "raw_sellers": _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=WHOLE,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "raw_products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_photos_qty=WHOLE,
        product_weight_g=REAL,
        product_length_cm=REAL,
        product_height_cm=REAL,
        product_width_cm=REAL,
    ),
    "raw_geolocation": _build_schema(
        geolocation_zip_code_prefix=WHOLE,
        geolocation_lat=REAL,
        geolocation_lng=REAL,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "raw_category_translation": _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

ORDER_COLUMNS = tuple(RAW_SCHEMAS["raw_orders"].names)

# All readable tables: the full export, plus incremental order updates containing full rows.
SCHEMAS = RAW_SCHEMAS | {
    "raw_order_updates": StructType(
        [
            *RAW_SCHEMAS["raw_orders"],
            *_build_schema(revision=WHOLE, exported_at=TimestampNTZType()),
        ]
    )
}
