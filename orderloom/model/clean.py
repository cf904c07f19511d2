"""Clean layer schemas: eight tables that add columns or stricter constraints to the raw tables."""

from dataclasses import replace

from orderloom.model import raw
from orderloom.model.spec import (
    INT,
    SMALLINT,
    STRING,
    Field,
    ForeignKey,
    RangeCheck,
    TableSpec,
)

STATE_WIDTH = 2

ORDERS = replace(
    raw.ORDERS.altered("order_status", width=50).extended(
        Field("delivered_delay_days", INT),
        Field("estimated_delay_days", INT),
        Field("delivered_on_time", INT),
    ),
    foreign_keys=(ForeignKey("FK_orders_customer", "customer_id", "customers"),),
)

ORDER_ITEMS = replace(
    raw.ORDER_ITEMS,
    checks=(RangeCheck("CK_items_nonneg", ("price", "freight_value"), low=0),),
    foreign_keys=(
        ForeignKey("FK_items_order", "order_id", "orders"),
        ForeignKey("FK_items_product", "product_id", "products"),
        ForeignKey("FK_items_seller", "seller_id", "sellers"),
    ),
)

PAYMENTS = replace(
    raw.PAYMENTS.altered("payment_type", width=50),
    checks=(
        RangeCheck("CK_pay_nonneg", ("payment_value", "payment_installments"), low=0),
    ),
    foreign_keys=(ForeignKey("FK_payments_order", "order_id", "orders"),),
)

REVIEW_SCORE = RangeCheck("CK_review_score", ("review_score",), low=1, high=5)

REVIEWS = replace(
    raw.REVIEWS,
    checks=(REVIEW_SCORE,),
    foreign_keys=(ForeignKey("FK_reviews_order", "order_id", "orders"),),
)

CUSTOMERS = raw.CUSTOMERS.altered("customer_state", width=STATE_WIDTH)

SELLERS = raw.SELLERS.altered("seller_state", width=STATE_WIDTH)

PRODUCTS = TableSpec(
    "products",
    (
        raw.PRODUCTS.field("product_id"),
        raw.PRODUCTS.field("product_category_name"),
        Field("product_category_name_english", STRING, width=100, label=True),
        Field("product_name_lenght", SMALLINT),
        Field("product_description_lenght", SMALLINT),
        Field("product_photos_qty", SMALLINT),
        Field("product_weight_g", INT),
        Field("product_length_cm", SMALLINT),
        Field("product_height_cm", SMALLINT),
        Field("product_width_cm", SMALLINT),
    ),
    key=("product_id",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        raw.GEOLOCATION.field("geolocation_zip_code_prefix"),
        Field("geolocation_city", STRING, required=True, width=100, label=True),
        Field(
            "geolocation_state", STRING, required=True, width=STATE_WIDTH, label=True
        ),
        raw.GEOLOCATION.field("geolocation_lat"),
        raw.GEOLOCATION.field("geolocation_lng"),
    ),
    key=("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"),
)

CLEAN = {
    spec.name: spec
    for spec in (
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        GEOLOCATION,
    )
}

# Tables with one clean row per raw row. Geolocation has fewer rows after cleaning by design.
ENTITIES = tuple(name for name in CLEAN if name != GEOLOCATION.name)
