"""Transactions made usable: repeated deliveries dropped, missing merchant numbers restored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import party_key
from ledgerloom.functions.validity import ZERO_SIC, is_valid_merchant
from ledgerloom.schema import ACCOUNT, AMOUNT, KEY, KEY_PARTS, POSTED

PURCHASE = [*KEY_PARTS, ACCOUNT, AMOUNT, POSTED]
OTHER_PARTS = [c for c in KEY_PARTS if c != "merchant_nbr"]


def _same(columns: list[str]) -> Column:
    """Join condition between ``columns`` and their copies named with a leading underscore."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def clean_feed(feed: DataFrame) -> DataFrame:
    """The last delivery of every transaction.

    Adds ``deliveries`` (how often it was sent) and ``twin_purchases`` (other
    transactions with the same merchant, account, amount and posting date),
    which are purchases of their own and stay.
    """
    last = F.max_by(F.struct(*feed.columns), "delivery_id").alias("last")
    clean = feed.groupBy("txn_id").agg(last, F.count("*").alias("deliveries")).select("last.*", "deliveries")
    # Only purchases with a twin are looked up; they are few.
    twins = (
        clean.groupBy(*[F.col(c).alias(f"_{c}") for c in PURCHASE])
        .agg((F.count("*") - 1).alias("twins"))
        .where("twins > 0")
    )
    columns = ["txn_id", "delivery_id", *[c for c in feed.columns if c not in ("txn_id", "delivery_id")]]
    return clean.join(twins, _same(PURCHASE), "left").select(
        *columns, "deliveries", F.coalesce("twins", F.lit(0)).cast("long").alias("twin_purchases")
    )


def superseded_deliveries(feed: DataFrame, clean: DataFrame) -> DataFrame:
    """Deliveries that a later one of the same transaction replaced."""
    return feed.join(clean.select("delivery_id"), "delivery_id", "left_anti").select(feed.columns)


def missing_numbers(facts: DataFrame) -> DataFrame:
    """Merchants whose transactions lack a merchant number, with the number if it is beyond doubt.

    Valid transactions that agree in the nine other key parts (NULL equals
    NULL) name the candidates. ``merchant_nbr`` is filled if there is exactly
    one. ``row_cnt`` and ``total_usd_amount`` cover the rejected transactions.
    """
    number = F.when(is_valid_merchant(), F.col("merchant_nbr"))
    return (
        facts.where(F.col("merchant_sic_cde") != ZERO_SIC)
        .groupBy(*OTHER_PARTS)
        .agg(
            F.count_distinct(number).alias("candidates"),
            F.min(number).alias("lowest"),
            F.count_if(~is_valid_merchant()).alias("row_cnt"),
            F.sum(F.when(~is_valid_merchant(), F.col(AMOUNT))).cast("decimal(28,2)").alias("total_usd_amount"),
        )
        .where("row_cnt > 0")
        .select(
            *OTHER_PARTS,
            "candidates",
            F.when(F.col("candidates") == 1, F.col("lowest")).alias("merchant_nbr"),
            "row_cnt",
            "total_usd_amount",
        )
    )


def with_restored_numbers(facts: DataFrame, missing: DataFrame) -> DataFrame:
    """All rejected transactions; those with a number in ``missing`` get it, and a rebuilt key.

    ``repaired`` tells which. The others keep their values.
    """
    known = missing.where("merchant_nbr is not null").select(
        *[F.col(c).alias(f"_{c}") for c in OTHER_PARTS], F.col("merchant_nbr").alias("_found")
    )
    repaired = F.col("_found").isNotNull()
    return (
        facts.where(~F.coalesce(is_valid_merchant(), F.lit(False)))
        .join(known, _same(OTHER_PARTS), "left")
        .withColumn("merchant_nbr", F.coalesce("_found", "merchant_nbr"))
        .withColumn(KEY, F.when(repaired, party_key()).otherwise(F.col(KEY)))
        .select(*facts.columns, repaired.alias("repaired"))
    )
