"""Raw layer schemas: nine typed landing tables with keys but no foreign keys or range checks."""

from orderloom.model.spec import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    STRING,
    TIME,
    Field,
    TableSpec,
)


def _id_field(name: str, required: bool = True) -> Field:
    return Field(name, STRING, required, width=50)


def _label_field(name: str, width: int, required: bool = False) -> Field:
    return Field(name, STRING, required, width, label=True)


ORDERS = TableSpec(
    "orders",
    (
        _id_field("order_id"),
        _id_field("customer_id"),
        _label_field("order_status", 20, required=True),
        Field("order_purchase_timestamp", TIME, required=True),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", DATE, required=True),
    ),
    key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _id_field("order_id"),
        Field("order_item_id", BIGINT, required=True),
        _id_field("product_id"),
        _id_field("seller_id"),
        Field("shipping_limit_date", TIME),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
    ),
    key=("order_id", "order_item_id"),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _id_field("order_id"),
        Field("payment_sequential", BIGINT, required=True),
        _label_field("payment_type", 30, required=True),
        Field("payment_installments", INT, required=True),
        Field("payment_value", MONEY, required=True),
    ),
    key=("order_id", "payment_sequential"),
)

REVIEWS = TableSpec(
    "reviews",
    (
        _id_field("review_id"),
        _id_field("order_id"),
        Field("review_score", INT, required=True),
        Field("review_comment_title", STRING, width=200),
        Field("review_comment_message", STRING),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
    key=("review_id",),
    recency=("review_answer_timestamp", "review_creation_date"),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _id_field("customer_id"),
        _id_field("customer_unique_id", required=False),
        Field("customer_zip_code_prefix", BIGINT),
        _label_field("customer_city", 100),
        _label_field("customer_state", 10),
    ),
    key=("customer_id",),
)

SELLERS = TableSpec(
    "sellers",
    (
        _id_field("seller_id"),
        Field("seller_zip_code_prefix", BIGINT),
        _label_field("seller_city", 100),
        _label_field("seller_state", 10),
    ),
    key=("seller_id",),
)

# The "lenght" misspelling in two column names matches the source files.
PRODUCTS = TableSpec(
    "products",
    (
        _id_field("product_id"),
        _label_field("product_category_name", 100),
        Field("product_name_lenght", INT),
        Field("product_description_lenght", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
    key=("product_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (
        _label_field("product_category_name", 100, required=True),
        _label_field("product_category_name_english", 100, required=True),
    ),
    key=("product_category_name",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", BIGINT, required=True),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        _label_field("geolocation_city", 100),
        _label_field("geolocation_state", 10),
    ),
)

RAW = {
    spec.name: spec
    for spec in (
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        GEOLOCATION,
    )
}

KEYED_TABLES = tuple(spec for spec in RAW.values() if spec.key)
