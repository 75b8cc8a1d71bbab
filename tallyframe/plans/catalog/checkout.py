"""Turning carts into orders, each as a whole and only once.

An order store is a folder with ``orders``, ``rejected`` and ``runs``. Every run
writes its order lines and rejected carts into folders of its own and is entered in
``runs`` last, by a single small file. Readers only see runs that are entered there,
so a run that fails half-way leaves no part of an order behind, and the next run
simply decides its carts again.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.catalog.validity import valid_at, validity_periods
from tallyframe.session import fresh_folder
from tallyframe.sources.change_log import read_log
from tallyframe.sources.tables import read_table

ORDER_COLUMNS = ("cart_id", "product_id", "customer_id", "ordered_at", "quantity", "unit_price", "amount")


@dataclass
class CheckoutRun:
    """What one run did: carts ordered and carts set aside."""

    ordered: int
    rejected: int


def priced_lines(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per cart and product at the prices valid at checkout, with the reason if it can't be ordered.

    A cart is checked out when its last line was added. Reasons: ``no_quantity``,
    ``not_in_catalog`` (no version yet, or removed) and ``no_list_price``.
    """
    lines = cart_lines.groupBy("cart_id", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.min("quantity").alias("least"),
        F.max("added_at").alias("added_at"),
        F.min("customer_id").alias("first_customer"),
        F.max("customer_id").alias("last_customer"),
    )
    carts = lines.groupBy("cart_id").agg(
        F.max("added_at").alias("ordered_at"),
        F.min("first_customer").alias("customer_id"),
        (F.min("first_customer") != F.max("last_customer")).alias("shared"),
    )
    versions = products.select("product_id", "updated_at", "deleted", "list_price")
    periods = validity_periods(versions, "product_id", "deleted")
    priced = lines.join(carts, "cart_id").alias("l").join(
        periods.alias("v"), (F.col("l.product_id") == F.col("v.product_id")) & valid_at(F.col("ordered_at")), "left"
    )
    reason = (
        F.when(F.coalesce(F.col("least"), F.lit(0)) <= 0, "no_quantity")
        .when(F.coalesce("deleted", F.lit(True)), "not_in_catalog")
        .when(F.col("list_price").isNull(), "no_list_price")
        .when(F.coalesce("shared", F.lit(False)), "several_customers")
    )
    return priced.select(
        "cart_id", "l.product_id", "customer_id", "ordered_at", "quantity", F.col("list_price").alias("unit_price"),
        (F.col("quantity") * F.col("list_price")).alias("amount"), reason.alias("reason"),
    )


def _finished(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Rows of the runs that were completed; one run id each reaches the caller."""
    runs = read_log(spark, os.path.join(store, "runs"))
    if runs is None:
        return None
    return spark.read.parquet(os.path.join(store, name)).where(F.col("run").isin([r.run for r in runs.select("run").collect()]))


def ordered_lines(spark: SparkSession, store: str) -> DataFrame:
    """All order lines of completed runs."""
    return _finished(spark, store, "orders").select(*ORDER_COLUMNS)


def rejected_carts(spark: SparkSession, store: str) -> DataFrame:
    """``(cart_id, ordered_at, reasons)`` of the carts that completed runs set aside."""
    return _finished(spark, store, "rejected").select("cart_id", "ordered_at", "reasons")


def checkout(spark: SparkSession, cart_lines: DataFrame, products: DataFrame, store: str) -> CheckoutRun:
    """Order every cart that the store hasn't decided yet, or set it aside whole.

    Runs on one store follow one another; the carts of a run are complete.
    """
    for name in ("orders", "rejected"):
        decided = _finished(spark, store, name)
        if decided is not None:
            cart_lines = cart_lines.join(decided.select("cart_id").distinct(), "cart_id", "left_anti")
    run, folder = uuid.uuid4().hex, fresh_folder(spark, "checkout")
    priced_lines(cart_lines, products).write.parquet(folder)
    priced = spark.read.parquet(folder)
    refused = priced.where("reason is not null").groupBy("cart_id", "ordered_at").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    refused.write.parquet(os.path.join(store, "rejected", f"run={run}"))
    refused = spark.read.parquet(os.path.join(store, "rejected", f"run={run}"))
    accepted = priced.join(refused, "cart_id", "left_anti").select(*ORDER_COLUMNS)
    accepted.write.parquet(os.path.join(store, "orders", f"run={run}"))
    ordered = spark.read.parquet(os.path.join(store, "orders", f"run={run}")).agg(F.countDistinct("cart_id")).first()[0]
    made = CheckoutRun(ordered, refused.count())
    entry = spark.createDataFrame([(run, made.ordered, made.rejected)], "run string, ordered bigint, rejected bigint")
    entry.coalesce(1).write.mode("append").parquet(os.path.join(store, "runs"))
    return made


def cart_checkout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check out all carts into a new store and return its order lines."""
    store = fresh_folder(spark, "orders")
    checkout(spark, read_table(spark, tables_dir, "cart_lines"), read_table(spark, tables_dir, "products"), store)
    return ordered_lines(spark, store)
