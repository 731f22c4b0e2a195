"""Declared schemas of the source, staging and mart tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_SCHEMA = build_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    order_date=STRING,
    quantity=BIGINT,
    unit_price=DOUBLE,
    discount=DOUBLE,
    amount=DOUBLE,
    status=STRING,
    payment_method=STRING,
    created_at=STRING,
)
_CUSTOMER_SCHEMA = build_schema(
    customer_id=STRING,
    customer_name=STRING,
    email=STRING,
    city=STRING,
    region=STRING,
    segment=STRING,
    signup_date=STRING,
    is_active=BOOLEAN,
    created_at=STRING,
)
_PRODUCT_SCHEMA = build_schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    price=DOUBLE,
    cost=DOUBLE,
    brand=STRING,
    is_available=BOOLEAN,
    created_at=STRING,
)
_INGEST_METADATA_SCHEMA = build_schema(ingest_seq=BIGINT)
_DELIVERY_METADATA_SCHEMA = build_schema(ingest_seq=BIGINT, batch_date=DATE)

SOURCE_SCHEMAS = {
    "raw_orders": build_schema(_INGEST_METADATA_SCHEMA, _ORDER_SCHEMA),
    "raw_customers": build_schema(_INGEST_METADATA_SCHEMA, _CUSTOMER_SCHEMA),
    "raw_products": build_schema(_INGEST_METADATA_SCHEMA, _PRODUCT_SCHEMA),
    "order_feed": build_schema(_DELIVERY_METADATA_SCHEMA, _ORDER_SCHEMA),
    "customer_updates": build_schema(_DELIVERY_METADATA_SCHEMA, _CUSTOMER_SCHEMA),
    "product_updates": build_schema(_DELIVERY_METADATA_SCHEMA, _PRODUCT_SCHEMA),
    "city_regions": build_schema(city=STRING, region=STRING),
}

STAGED_ORDERS_SCHEMA = build_schema(
    **{field.name: field.dataType for field in SOURCE_SCHEMAS["raw_orders"]}
    | {"order_date": TIMESTAMP},
    order_year=INT,
    order_month=INT,
    order_quarter=INT,
    order_dow=STRING,
    is_weekend=BOOLEAN,
    revenue=DOUBLE,
    profit=DOUBLE,
)

CUSTOMER_RECORD_SCHEMA = build_schema(
    customer_id=STRING,
    customer_name=STRING,
    email=STRING,
    city=STRING,
    region=STRING,
    segment=STRING,
    signup_date=TIMESTAMP,
    is_active=BOOLEAN,
)

MART_SCHEMAS = {
    "fact_orders": build_schema(
        order_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        date_id=INT,
        order_date=TIMESTAMP,
        order_year=INT,
        order_month=INT,
        order_quarter=INT,
        quantity=BIGINT,
        unit_price=DOUBLE,
        discount=DOUBLE,
        discount_amount=DOUBLE,
        gross_revenue=DOUBLE,
        net_revenue=DOUBLE,
        cogs=DOUBLE,
        gross_profit=DOUBLE,
        status=STRING,
        payment_method=STRING,
        city=STRING,
        region=STRING,
        segment=STRING,
        category=STRING,
        brand=STRING,
        is_weekend=BOOLEAN,
    ),
    "dim_customers": build_schema(
        CUSTOMER_RECORD_SCHEMA,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        record_hash=STRING,
    ),
    "dim_products": build_schema(
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        brand=STRING,
        price=DOUBLE,
        cost=DOUBLE,
        margin=DOUBLE,
        is_available=BOOLEAN,
    ),
    "dim_date": build_schema(
        date_id=INT,
        full_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=STRING,
        week=INT,
        day=INT,
        day_name=STRING,
        is_weekend=BOOLEAN,
        is_month_end=BOOLEAN,
        is_quarter_end=BOOLEAN,
    ),
    "mart_monthly_revenue": build_schema(
        order_year=INT,
        order_month=INT,
        region=STRING,
        total_orders=BIGINT,
        total_revenue=DOUBLE,
        total_profit=DOUBLE,
        avg_order_value=DOUBLE,
        total_customers=BIGINT,
    ),
    "mart_customer_segments": build_schema(
        customer_id=STRING,
        segment=STRING,
        region=STRING,
        total_orders=BIGINT,
        total_spent=DOUBLE,
        avg_order_value=DOUBLE,
        first_order=TIMESTAMP,
        last_order=TIMESTAMP,
        clv_bucket=STRING,
    ),
    "mart_product_performance": build_schema(
        product_id=STRING,
        category=STRING,
        brand=STRING,
        total_orders=BIGINT,
        total_qty=BIGINT,
        total_revenue=DOUBLE,
        total_profit=DOUBLE,
        avg_price=DOUBLE,
        avg_discount=DOUBLE,
        profit_margin_pct=DOUBLE,
        revenue_rank=BIGINT,
    ),
}

# Partition columns of the tables that are partitioned on disk.
PARTITION_COLUMNS = {"fact_orders": ("order_year",)}

# Tables that incremental batches query with point lookups, mapped to the key each data file is sorted by.
LOOKUP_KEYS = {"stg_orders": "order_id"}
