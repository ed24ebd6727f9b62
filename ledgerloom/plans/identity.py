"""Which records of both systems are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normal_email
from ..operators.components import connected_components
from .marts import LEGACY, STOREFRONT


def _record(source: str, key: str) -> F.Column:
    # Legacy records sort first, so the smallest record of a person names it.
    return F.struct(F.lit(source == STOREFRONT).alias("storefront"), F.col(key).cast("long").alias("id"))


def identity_groups(
    spark: SparkSession, customers: DataFrame, distributors: DataFrame, links: DataFrame
) -> DataFrame:
    """``record_source, record_id, person_id, records`` for every customer and every account.

    Records belong together if they share a normalised email or if ``links`` (``customer_id``,
    ``distributor_id``) names them, over any number of steps. Each record is linked to the first one
    with its email only, so an address that very many records share costs one link per record.
    """
    mails = customers.select(_record(STOREFRONT, "customer_id").alias("record"), normal_email("email").alias("email"))
    mails = mails.union(
        distributors.select(_record(LEGACY, "distributor_id"), normal_email("email_address"))
    )
    known = mails.where(F.col("email").isNotNull())
    shared = known.join(known.groupBy("email").agg(F.min("record").alias("first")), "email").select("record", "first")
    named = links.join(distributors, "distributor_id", "left_semi").select(
        _record(STOREFRONT, "customer_id"), _record(LEGACY, "distributor_id")
    )
    people = connected_components(spark, shared.union(named))
    found = (
        mails.select("record")
        .distinct()
        .join(people, F.col("record") == F.col("node"), "left")
        .select("record", F.coalesce("component", "record").alias("person"))
    )
    sizes = found.groupBy("person").agg(F.count(F.lit(1)).alias("records"))

    def source(record: str) -> F.Column:
        return F.when(F.col(record)["storefront"], F.lit(STOREFRONT)).otherwise(F.lit(LEGACY))

    return found.join(sizes, "person").select(
        source("record").alias("record_source"),
        F.col("record.id").alias("record_id"),
        F.concat_ws(":", source("person"), F.col("person.id").cast("string")).alias("person_id"),
        "records",
    )
