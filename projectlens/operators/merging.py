"""Customers registered more than once, found by shared phone numbers and emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from projectlens.model import Tables
from projectlens.operators.components import connected_components


def customer_survivors(t: Tables) -> DataFrame:
    """Per customer id the smallest id of the same person (customerid, survivor).

    Rows sharing a phone number or an email are one person, also through
    others. Each value links its customers to the smallest of them, so a value
    that many rows share adds one link per customer. Blank values link nobody.
    """
    contacts = t.customer.select("customerid", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")))).alias("c")).select("customerid", "c.*")
    contacts = contacts.where(F.col("value").rlike(r"\S")).distinct()
    first = contacts.groupBy("kind", "value").agg(F.min("customerid").alias("first"), F.count(F.lit(1)).alias("n"))
    links = contacts.join(first.where("n > 1"), ["kind", "value"]).select("customerid", "first")
    people = connected_components(links, "customerid", "first").withColumnRenamed("node", "customerid")
    return (t.customer.select("customerid").distinct().join(people, "customerid", "left")
            .select("customerid", F.coalesce("component", "customerid").alias("survivor")))


def merged_requirements(t: Tables, survivors: DataFrame) -> DataFrame:
    """The requirement table with every customer replaced by its survivor."""
    return (t.requirement.join(survivors, "customerid", "left")
            .withColumn("customerid", F.coalesce("survivor", "customerid")).select(*t.requirement.columns))


def merge_summary(survivors: DataFrame, requirements: DataFrame) -> DataFrame:
    """Per customer id its survivor and the requirements that one now holds."""
    held = requirements.groupBy(F.col("customerid").alias("survivor")).agg(F.count(F.lit(1)).alias("requirements"))
    return (survivors.join(held, "survivor", "left")
            .select("customerid", "survivor", F.coalesce("requirements", F.lit(0)).cast("long").alias("requirements")))
