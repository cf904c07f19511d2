"""The eleven dashboard views, and the data quality checks and rankings built on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.decimals import TOTAL_TYPE
from orderloom.functions.labels import UNKNOWN
from orderloom.model.spec import Layer
from orderloom.operators.joins import mark_unique_key
from orderloom.operators.tally import count_rows, combine_single_rows, union_by_name
from orderloom.plans.bi import orders, payments, sales
from orderloom.sources.views import publish


def dashboard_views(
    raw_orders: DataFrame,
    clean: Layer,
    quality: Layer,
    blank_as_unknown: bool = False,
    validated: bool = False,
) -> dict[str, DataFrame]:
    """Build all eleven views, keyed by name. Each view joins only the tables it needs.

    With `blank_as_unknown`, blank categories and payment types map to 'unknown', as nulls do.
    `validated` indicates that the layer's keys are known to be unique, which saves shuffles.
    """
    valid = quality["valid_orders"]
    customers = clean["customers"]
    items = clean["order_items"]
    delivered = orders.filter_delivered(valid)
    products = clean["products"]
    sellers = clean["sellers"]
    if validated:
        products = mark_unique_key(products, "product_id")
        sellers = mark_unique_key(sellers, "seller_id")
    return {
        "orders_core": orders.orders_core(valid, customers),
        "order_items_enriched": sales.order_items_enriched(
            quality["order_items_valid"], products, sellers, blank_as_unknown
        ),
        "payments_per_order": payments.payments_per_order(clean["payments"], valid),
        "daily_sales": sales.daily_sales(delivered, items),
        "delivery_lead_time": orders.delivery_lead_time(delivered),
        "late_orders": orders.late_orders(delivered),
        "payment_mix": payments.payment_mix(
            quality["payments_valid"], blank_as_unknown
        ),
        "kpi_summary": orders.kpi_summary(
            raw_orders, clean["orders"], quality["invalid_orders_ids"], valid
        ),
        "category_sales_monthly": sales.category_sales_monthly(
            delivered,
            items,
            clean["products"],
            blank_as_unknown,
            unique_orders=validated,
        ),
        "state_lead_time": orders.state_lead_time(delivered, customers),
        "repeat_customers": sales.repeat_customers(delivered, customers, items),
    }


def publish_dashboards(
    raw_orders: DataFrame,
    clean: Layer,
    quality: Layer,
    prefix: str = "",
    blank_as_unknown: bool = False,
    validated: bool = False,
) -> dict[str, DataFrame]:
    """Publish the views by name, or raise ValueError if any enriched item has a null category."""
    views = dashboard_views(raw_orders, clean, quality, blank_as_unknown, validated)
    if not items_without_category(views["order_items_enriched"]).isEmpty():
        raise ValueError(
            "an enriched item has no category; the dashboards were not published"
        )
    return publish(views, prefix)


def items_without_category(enriched_items: DataFrame) -> DataFrame:
    """Return items with a null category, which category reports would omit. Should be empty."""
    return enriched_items.filter(F.isnull("product_category"))


def category_coverage(enriched_items: DataFrame) -> DataFrame:
    """Count all enriched items and those with a null, 'unknown' or blank category, in one row."""
    category = F.col("product_category")
    return enriched_items.agg(
        F.count("*").alias("items"),
        F.count_if(category.isNull()).alias("null_category"),
        F.count_if(category == UNKNOWN).alias("unknown_category"),
        F.count_if(F.trim(category) == "").alias("blank_category"),
    )


def key_counts(views: Layer) -> DataFrame:
    """Return the row counts of four core views in one row, as a smoke test after publishing."""
    return combine_single_rows(
        count_rows(views["orders_core"], "orders_core"),
        count_rows(views["daily_sales"], "daily_sales_days"),
        count_rows(views["late_orders"], "late_orders"),
        count_rows(views["payment_mix"], "payment_types"),
    )


def first_sales_days(daily_sales: DataFrame, days: int = 10) -> DataFrame:
    return daily_sales.orderBy("purchase_date").limit(days)


def slowest_deliveries(delivery_lead_time: DataFrame, top_n: int = 10) -> DataFrame:
    return delivery_lead_time.orderBy(F.desc("lead_time_days"), "order_id").limit(top_n)


def slowest_states(state_lead_time: DataFrame, top_n: int = 3) -> DataFrame:
    non_null_states = state_lead_time.filter(F.isnotnull("customer_state"))
    return non_null_states.orderBy(
        F.desc("avg_lead_time_days"), "customer_state"
    ).limit(top_n)


def payment_mix_ranked(payment_mix: DataFrame) -> DataFrame:
    return payment_mix.orderBy(F.desc("pct_amount"), "payment_type")


def showcase(views: Layer) -> DataFrame:
    """Union the four rankings into one report of `section`, `place`, `label` and `measure`."""

    def select_report_columns(
        df: DataFrame, label_col: str, measure_col: str
    ) -> DataFrame:
        return df.select(
            F.col(label_col).cast("string").alias("label"),
            F.col(measure_col).cast(TOTAL_TYPE).alias("measure"),
        )

    sections = {
        "first_sales_days": select_report_columns(
            first_sales_days(views["daily_sales"]), "purchase_date", "gross_sales"
        ),
        "slowest_deliveries": select_report_columns(
            slowest_deliveries(views["delivery_lead_time"]),
            "order_id",
            "lead_time_days",
        ),
        "slowest_states": select_report_columns(
            slowest_states(views["state_lead_time"]),
            "customer_state",
            "avg_lead_time_days",
        ),
        "payment_mix": select_report_columns(
            views["payment_mix"], "payment_type", "pct_amount"
        ),
    }
    unioned = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    # Rank `first_sales_days` by label only; rank other sections by descending measure, then label.
    sort_measure = F.when(F.col("section") != "first_sales_days", F.col("measure"))
    rank = F.row_number().over(
        Window.partitionBy("section").orderBy(sort_measure.desc(), "label")
    )
    return unioned.select("section", rank.alias("place"), "label", "measure")
