"""Registered catalog numbers for orders that were rejected over a mistyped one.

Two texts differ by one edit exactly if they agree after leaving out a character of the
longer one, or the same place of both. So every registered number is listed under itself
and under what is left of it without one digit, and a mistyped text is looked up under its
own shortened forms: plain equality, which Spark joins without comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.contracts import CATALOG_NUMBER_PATTERN
from tidewater.operators.validation import whole_match
from tidewater.plans.inputs import checked_orders, decoded_products, raw_orders, raw_products
from tidewater.sources.records import distinct_records

LENGTH = 5


def _shortened(text: Column, length: int, marked: bool) -> list[Column]:
    """``text``, of ``length`` characters, without each one in turn; ``marked`` by its place."""
    return [F.concat(F.lit(f"{i} " if marked else "- "), F.substring(text, 1, i),
                     F.substring(text, i + 2, length)) for i in range(length)]


def registered_forms(number: Column) -> Column:
    """The forms under which a registered number of five digits is found."""
    return F.array_distinct(F.array(F.concat(F.lit("= "), number), *_shortened(number, LENGTH, True),
                                    *_shortened(number, LENGTH, False)))


def mistyped_forms(text: Column) -> Column:
    """The forms under which to look for numbers one edit away from ``text``; null if its
    length rules them out."""
    longer = [F.concat(F.lit("= "), F.substring(form, 3, LENGTH))
              for form in _shortened(text, LENGTH + 1, False)]
    length = F.char_length(text)
    return (F.when(length == LENGTH, F.array(*_shortened(text, LENGTH, True)))
            .when(length == LENGTH - 1, F.array(F.concat(F.lit("- "), text)))
            .when(length == LENGTH + 1, F.array_distinct(F.array(*longer))))


def catalog_suggestions(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order record with a mistyped catalog number and registered number of its
    country that is one inserted, deleted or replaced character away.

    ``suggestions`` counts the numbers found for the order; ``repairs`` tells if it breaks no
    other check. Registrations of any time count.
    """
    text = F.col("doc.value.catalog_number")
    broken = distinct_records(checked_orders(orders).where(
        F.col("decoded") & ~whole_match(text, CATALOG_NUMBER_PATTERN)).select(
        "partition", "offset", F.col("doc.key.country").alias("country"),
        text.alias("catalog_number"), (F.col("n_violations") == 1).alias("repairs")))
    number = F.col("doc.value.catalog_number")
    registered = decoded_products(products).where(whole_match(number, CATALOG_NUMBER_PATTERN)).select(
        F.col("doc.key.country").alias("country"), number.alias("suggestion")).distinct()
    # Many orders can share a mistyped text; each is looked up once.
    found = (broken.select("country", "catalog_number").distinct()
             .withColumn("form", F.explode(mistyped_forms(F.col("catalog_number"))))
             .join(registered.withColumn("form", F.explode(registered_forms(F.col("suggestion")))),
                   ["country", "form"])
             .groupBy("country", "catalog_number").agg(F.collect_set("suggestion").alias("found")))
    return broken.join(found, ["country", "catalog_number"]).select(
        "partition", "offset", "catalog_number", F.explode("found").alias("suggestion"),
        F.size("found").cast("long").alias("suggestions"), "repairs")


def suggest_catalog_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestions for all rejected orders, to save them instead of dropping them."""
    return catalog_suggestions(raw_orders(spark, base_dir), raw_products(spark, base_dir))
