"""Order-line joins and price statistics: categories, late lines, free freight, price outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.marketplace.staging import SHIPPING_CUTOFF, shipping_limit_past_cutoff
from ledgerkite.operators.describe import iqr_fences, iqr_outliers
from ledgerkite.operators.ranks import join_on_keys

CATEGORY = "product_category_name"
CATEGORY_EN = "product_category_name_english"


def lines_with_category(lines: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every line with its product's category and the category's English name (exact text match).

    Both lookups are left joins, so lines without a product or category survive with nulls.
    The product table grows with the catalogue and is joined by key (Spark/AQE pick broadcast
    when its measured size allows); the translation table is a fixed dimension.
    """
    with_cat = lines.join(products.select("product_id", CATEGORY), "product_id", "left")
    return with_cat.join(translation.select(CATEGORY, CATEGORY_EN), CATEGORY, "left")


def priced_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Number of ``lines`` per product and price, with the product's category.

    Counting before the join means that a product on a large share of all lines is a few rows.
    """
    counts = lines.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(products.select("product_id", CATEGORY), "product_id", "left")


def category_price_quartiles(lines: DataFrame, products: DataFrame, approximate: bool = False) -> DataFrame:
    """Exact (or sketch) price quartiles and 1.5 IQR fences per category over all lines;
    lines without a product or category form one null group."""
    if approximate:
        with_cat = lines.join(products.select("product_id", CATEGORY), "product_id", "left").select(CATEGORY, "price")
        fences = iqr_fences(with_cat, "price", [CATEGORY], approximate=True)
    else:
        fences = iqr_fences(priced_products(lines, products), "price", [CATEGORY], weight="lines")
    return fences.select(CATEGORY, F.col("n").alias("lines"), "q1", "q3", "iqr", "low_fence", "high_fence")


def price_outliers(lines: DataFrame, priced: DataFrame, translation: DataFrame) -> DataFrame:
    """Lines priced strictly outside their category's fences, null category included, repeats kept.

    ``priced`` is the result of :func:`priced_products`. Fences and outlying prices come from it alone;
    the lines are then filtered by them, so a product on most lines costs no more memory than any other.
    """
    outliers = iqr_outliers(priced, "price", [CATEGORY], weight="lines").select("product_id", "price", CATEGORY)
    named = outliers.join(translation.select(CATEGORY, CATEGORY_EN), CATEGORY, "left")
    found = join_on_keys(lines.select("product_id", "price"), named, ["product_id", "price"])
    return found.select("product_id", "price", F.lit("outlier").alias("price_flag"), CATEGORY, CATEGORY_EN)


def late_lines_with_orders(lines: DataFrame, staged_orders: DataFrame, cutoff: dt.date = SHIPPING_CUTOFF) -> DataFrame:
    """Raw lines with a shipping limit on or after ``cutoff``, each with every staged row of its order.

    Late lines are few. The text range predicate (equivalent for ``yyyy-MM-dd HH:mm:ss`` text)
    reaches the Parquet scan, so row groups entirely before the cutoff are skipped; orders are
    first reduced to the late lines' order ids by a semi join, which Spark broadcasts when it
    measures few ids, so the orders table is then filtered where it is read.
    """
    prefilter = F.col("shipping_limit_date") >= F.lit(cutoff.isoformat())
    late = lines.where(prefilter & shipping_limit_past_cutoff(cutoff))
    needed = staged_orders.join(late.select("order_id"), "order_id", "left_semi")
    orders = needed.select("order_id", "order_status", "order_purchase_date", "order_delivered_customer_date")
    return late.join(orders, "order_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "order_status",
        "order_purchase_date",
        "order_delivered_customer_date",
    )


def free_freight_prices(lines: DataFrame) -> DataFrame:
    """Count, min, mean and max price of zero-freight lines; no row when there are none."""
    free = lines.where(F.col("freight_value") == 0)
    agg = free.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    return agg.where(F.col("lines") > 0)


def freight_mix(lines: DataFrame) -> DataFrame:
    """Free and paid freight line counts per product having at least one free line."""
    free = F.col("freight_value") == 0
    agg = lines.groupBy("product_id").agg(
        F.count_if(free).alias("free_freight_lines"),
        F.count_if(~free).alias("paid_freight_lines"),
    )
    return agg.where(F.col("free_freight_lines") > 0)


def products_missing_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sold products with a null category or no product row, their lines, and uncategorised catalogue size."""
    catalog = products.select("product_id", CATEGORY).withColumn("_known", F.lit(True))
    joined = lines.select("product_id").join(catalog, "product_id", "left")
    null_cat = F.col("_known").isNotNull() & F.col(CATEGORY).isNull()
    absent = F.col("_known").isNull()
    sold = joined.agg(
        F.count_distinct(F.when(null_cat, F.col("product_id"))).alias("products_null_category"),
        F.count_distinct(F.when(absent, F.col("product_id"))).alias("products_absent"),
        F.count_if(null_cat).alias("lines_null_category"),
    )
    cat = products.agg(F.count_if(F.col(CATEGORY).isNull()).alias("catalog_null_category"))
    return join_on_keys(sold, cat, [])


def category_revenue_mix(staged_lines: DataFrame, staged_orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Delivered merchandise value per product category: value, share of all delivered value,
    delivered orders, distinct lines and mean line price.

    Distinct staged lines of orders having a delivered row count; the category is the English
    name where one matches exactly, else the raw category, and lines without a category form one
    null group. Order statuses are reduced to one row per delivered order before the join, and
    the category lookups are left joins on dimension tables.
    """
    delivered = staged_orders.where(F.col("order_status") == "delivered").select("order_id").distinct()
    lines_d = staged_lines.dropDuplicates().join(delivered, "order_id", "inner")
    with_cat = lines_d.join(products.select("product_id", CATEGORY), "product_id", "left").join(
        translation.select(CATEGORY, CATEGORY_EN), CATEGORY, "left"
    )
    category = F.coalesce(F.col(CATEGORY_EN), F.col(CATEGORY)).alias("category")
    agg = with_cat.groupBy(category).agg(
        F.sum("price").cast("decimal(28,2)").alias("delivered_value"),
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("price").cast("double")).alias("mean_line_price"),
    )
    total = agg.agg(F.sum("delivered_value").alias("_total"))
    out = join_on_keys(agg, total, [])
    return out.select(
        "category",
        "delivered_value",
        F.try_divide(F.col("delivered_value").cast("double"), F.col("_total").cast("double")).alias("value_share"),
        "delivered_orders",
        "lines",
        "mean_line_price",
    )
