"""Merchant figures beyond the rollup: trailing periods, one row per merchant number, and merchants that new rows touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.keys import party_key
from ledgerloom.functions.validity import is_valid_merchant
from ledgerloom.schema import ACCOUNT, AMOUNT, KEY, KEY_PARTS, LOAD_DATE, METRICS, MONEY_SUM, POSTED

#: Parts that the accounts of one merchant are dealt to when its transactions are shuffled.
ACCOUNT_PARTS = 32


def monthly_parts(facts: DataFrame) -> DataFrame:
    """Transactions per merchant, account and posting month: ``month, party_id, account, amount, amounts, tnx, again``.

    Stored once, they give exact figures for any range of months. ``again`` is
    the next month in which the merchant has the account. Parts of a merchant
    lie together, so later sums per merchant shuffle little; a busy merchant is
    still spread over several tasks by account.
    """
    valid = facts.where(is_valid_merchant() & F.col(POSTED).isNotNull())
    parts = valid.groupBy(month_start(POSTED).alias("month"), party_key().alias(KEY), F.col(ACCOUNT).alias("account"))
    parts = parts.agg(F.sum(AMOUNT).alias("amount"), F.count(AMOUNT).alias("amounts"), F.count("*").alias("tnx"))
    again = F.lead("month").over(Window.partitionBy(KEY, "account").orderBy("month"))
    return parts.repartitionByRange(KEY, "account").withColumn("again", again)


def trailing_activity(parts: DataFrame, months: int = 12) -> DataFrame:
    """Figures of each merchant over the ``months`` months that end with each month.

    What a month adds leaves the figures again ``months`` later. An account
    that is active again before that stays counted, once: its earlier activity
    leaves when the later one comes. So each merchant has two changes per
    month of activity at most, whatever the length of the period, and running
    sums over them give the figures.
    """
    months = max(int(months), 1)
    leaves = F.add_months("month", months)
    accounts = parts.where("account is not null").select(KEY, "month", F.least(leaves, "again").alias("until"), F.lit(1).alias("accounts"))
    volume = parts.groupBy(KEY, "month").agg(*[F.sum(c).alias(c) for c in ("amount", "amounts", "tnx")])
    volume = volume.select("*", leaves.alias("until"), F.lit(1).alias("active"))
    figures = ["accounts", "amount", "amounts", "tnx", "active"]

    def steps(df: DataFrame) -> DataFrame:
        held = [c for c in figures if c in df.columns]
        up = df.select(KEY, "month", *held)
        down = df.select(KEY, F.col("until").alias("month"), *[(-F.col(c)).alias(c) for c in held])
        return up.unionByName(down)

    by_month = Window.partitionBy(KEY).orderBy("month")
    changes = steps(accounts).unionByName(steps(volume), allowMissingColumns=True).groupBy(KEY, "month")
    running = changes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures]).select(
        KEY,
        "month",
        F.coalesce(F.lead("month").over(by_month), F.add_months("month", 1)).alias("next"),
        *[F.sum(c).over(by_month).alias(c) for c in figures],
    )
    # Figures stay the same until the next change; no month after the last with transactions counts.
    last = parts.agg(F.max("month")).scalar()
    return (
        running.where("tnx > 0")
        .withColumn("last", last)
        .withColumn("month", F.explode(F.expr("sequence(month, greatest(month, least(add_months(next, -1), last)), interval 1 month)")))
        .where("month <= last")
        .select(
            "month",
            KEY,
            F.col("accounts").cast("long").alias("counter_party_cnt"),
            F.when(F.col("amounts") > 0, F.col("amount")).cast(MONEY_SUM).alias("total_usd_amount"),
            F.col("tnx").cast("long").alias("total_tnx_count"),
            F.col("active").cast("int").alias("active_months"),
        )
    )


def spelling_grain(facts: DataFrame) -> DataFrame:
    """Valid transactions per merchant number, key text and account, the input of the two functions below."""
    grouped = facts.where(is_valid_merchant()).groupBy(*KEY_PARTS, ACCOUNT)
    figures = [F.sum(AMOUNT).alias("amount"), F.count("*").alias("tnx"), F.min(POSTED).alias("first"), F.max(POSTED).alias("last")]
    return grouped.agg(*figures).withColumn(KEY, party_key()).select("merchant_nbr", KEY, F.col(ACCOUNT).alias("account"), "amount", "tnx", "first", "last")


def main_spellings(grain: DataFrame) -> DataFrame:
    """The key text with most transactions for every spelling of a merchant number: ``merchant_nbr, party_id, main_party_id``.

    Of equally frequent ones the first in code point order counts.
    """
    spellings = grain.groupBy("merchant_nbr", KEY).agg(F.sum("tnx").alias("tnx"))
    main = spellings.groupBy("merchant_nbr").agg(F.min_by(KEY, F.struct(-F.col("tnx"), F.col(KEY))).alias("main_party_id"))
    return spellings.join(main, "merchant_nbr").select("merchant_nbr", KEY, "main_party_id")


def merged_spellings(grain: DataFrame, spellings: DataFrame, target: DataFrame) -> DataFrame:
    """One row per merchant number, accounts counted once over all spellings, with company ids the target agrees on."""
    only = lambda name: F.when(F.count_distinct(name) == 1, F.max(name)).alias(name)
    ids = spellings.join(target.select(KEY, "spgid", "duns_number"), KEY).groupBy("merchant_nbr").agg(only("spgid"), only("duns_number"))
    names = spellings.groupBy("merchant_nbr").agg(F.max("main_party_id").alias(KEY), F.count("*").alias("spellings"))
    figures = grain.groupBy("merchant_nbr").agg(
        F.count_distinct("account").alias("counter_party_cnt"),
        F.sum("amount").cast(MONEY_SUM).alias("total_usd_amount"),
        F.sum("tnx").alias("total_tnx_count"),
        F.min("first").alias("first_occur_date"),
        F.max("last").alias("last_tnx_date"),
    )
    order = ["merchant_nbr", KEY, "spellings", *figures.columns[1:], "spgid", "duns_number"]
    return figures.join(names, "merchant_nbr").join(ids, "merchant_nbr", "left").select(order)


def touched_merchants(facts: DataFrame, since: dt.date) -> DataFrame:
    """Metrics over the whole history of merchants with valid rows loaded on or after ``since``, and ``new_rows``.

    Only transactions of such merchants are grouped: the key texts of the new
    rows, few after a daily load, go into the scan as a join that Spark
    broadcasts or turns into a Bloom filter by their measured size. Where it
    shuffles instead, accounts are dealt to ``ACCOUNT_PARTS`` parts, so that a
    merchant with a large share of all transactions is not one task's work.
    """
    valid = facts.where(is_valid_merchant()).withColumn(KEY, party_key())
    is_new = F.coalesce(F.col(LOAD_DATE) >= F.lit(since), F.lit(False))
    parts = F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1))).alias("_part")
    touched = valid.where(is_new).select(KEY).distinct().select(KEY, parts)
    dealt = valid.withColumn("_part", F.pmod(F.hash(ACCOUNT), F.lit(ACCOUNT_PARTS)))
    per_account = dealt.join(touched, [KEY, "_part"], "left_semi").groupBy(KEY, "_part", ACCOUNT).agg(
        F.count_if(is_new).alias("new_rows"), F.sum(AMOUNT).alias("_usd"), F.count("*").alias("_rows"), F.max(POSTED).alias("_last")
    )
    return per_account.groupBy(KEY).agg(
        F.sum("new_rows").alias("new_rows"),
        F.count(ACCOUNT).alias("counter_party_cnt"),
        F.sum("_usd").cast(MONEY_SUM).alias("total_usd_amount"),
        F.sum("_rows").alias("total_tnx_count"),
        F.max("_last").alias("last_tnx_date"),
    )


def with_metrics(target: DataFrame, metrics: DataFrame) -> DataFrame:
    """The target with the four metrics taken from ``metrics`` where it has the merchant, null included."""
    fresh = metrics.select(KEY, F.struct(*METRICS).alias("_fresh"))
    held: list[Column] = [
        F.when(F.col("_fresh").isNotNull(), F.col(f"_fresh.{c}")).otherwise(F.col(c)).alias(c) if c in METRICS else F.col(c) for c in target.columns
    ]
    return target.join(fresh, KEY, "left").select(held)


def load_differences(merged: DataFrame, refreshed: DataFrame, shared_keys: DataFrame, enrichment: list[str]) -> DataFrame:
    """What a full refresh would change against an incremental merge, per merchant of either result.

    ``shared_keys`` names the key texts that several merchants have; which of
    them a refresh keeps is open, so their figures are not compared.
    """
    side = lambda df, name: df.select(KEY, F.struct(*df.columns).alias(name))
    both = side(merged, "m").join(side(refreshed, "r"), KEY, "full").join(shared_keys.select(KEY, F.lit(True).alias("shared")), KEY, "left")
    equal = lambda names: F.forall(F.array(*[F.equal_null(f"m.{c}", f"r.{c}") for c in names]), lambda x: x)
    in_both = F.col("m").isNotNull() & F.col("r").isNotNull()
    lost = sum((F.col(f"m.{c}").isNotNull() & F.col(f"r.{c}").isNull()).cast("int") for c in enrichment)
    return both.select(
        KEY,
        F.when(in_both, "both").when(F.col("r").isNull(), "merge_only").otherwise("refresh_only").alias("presence"),
        F.when(in_both & F.col("shared").isNull(), equal(METRICS)).alias("figures_match"),
        F.when(in_both & F.col("shared").isNull(), equal(["first_occur_date"])).alias("first_seen_match"),
        F.when(in_both, lost).alias("enrichment_lost"),
    )
