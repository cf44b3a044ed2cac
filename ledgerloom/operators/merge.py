"""Keyed loads into the merchant target.

Every operator returns the target as it should be after the load; writing it
out is left to the caller (see ``ledgerloom.plans``). The target is keyed on
``party_id`` and holds one row per merchant, so it is the small side next to
the transactions: joins here run at merchant grain, after the transactions
have been aggregated with map-side combining.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.keys import party_key
from ledgerloom.functions.validity import is_valid_merchant
from ledgerloom.operators.rollup import conform_to_target, facts_by_key, valid_facts
from ledgerloom.schema import ACCOUNT, AMOUNT, KEY, KEY_PARTS, LOAD_DATE, METRICS, POSTED


class KeyConflictError(ValueError):
    """An incoming load breaks the target's primary key."""


def merchant_preference(df: DataFrame) -> Column:
    """Ordering that picks one of several merchant rows sharing a key text.

    The smallest value wins: the row with the most transactions, then the
    smallest key parts in key order, a NULL part sorting before any text.
    Distinct tuples always differ in some part, so the choice is
    deterministic.
    """
    fields = []
    if "total_tnx_count" in df.columns:
        fields.append(F.negative(F.coalesce(F.col("total_tnx_count"), F.lit(0))).alias("activity"))
    fields += [F.col(c) for c in KEY_PARTS if c in df.columns]
    return F.struct(*fields)


def pick_one_per_key(
    df: DataFrame, key: str | Sequence[str] = KEY, prefer: Column | None = None
) -> DataFrame:
    """One row per key: the row with the smallest ``prefer`` value.

    Runs as one aggregate with partial aggregation in every task, so a key
    with very many rows is reduced map-side and never gathered whole in one
    task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    prefer = merchant_preference(df) if prefer is None else prefer
    cols = df.columns
    winner = F.min_by(F.struct(*[F.col(c) for c in cols]), prefer).alias("_w")
    return df.groupBy(*keys).agg(winner).select([F.col(f"_w.{c}").alias(c) for c in cols])


def key_conflicts(incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Incoming keys that are NULL or occur more than once, with their counts."""
    return (
        incoming.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )


def check_unique_keys(incoming: DataFrame, key: str = KEY) -> None:
    """Raise :class:`KeyConflictError` on a NULL or repeated incoming key."""
    bad = key_conflicts(incoming, key).limit(1).collect()
    if bad:
        raise KeyConflictError(
            f"incoming rows break the key {key!r}: {bad[0][key]!r} occurs {bad[0]['rows']} times"
        )


def replace_by_key(
    target: DataFrame,
    incoming: DataFrame,
    key: str = KEY,
    on_duplicate: str = "fail",
) -> DataFrame:
    """Upsert: incoming rows replace target rows with the same key, new keys are added.

    Whole rows are replaced, columns matched by name; target rows with other
    keys are kept and nothing is deleted. With ``on_duplicate="fail"`` a NULL
    or repeated incoming key raises :class:`KeyConflictError`; with
    ``"pick"`` one row per key is kept by :func:`merchant_preference`;
    ``"unique"`` trusts the caller that keys are already unique. Applying
    the same input twice gives the same result as once.
    """
    if on_duplicate == "fail":
        check_unique_keys(incoming, key)
    elif on_duplicate == "pick":
        incoming = pick_one_per_key(incoming.where(F.col(key).isNotNull()), key)
    elif on_duplicate != "unique":
        raise ValueError(f"on_duplicate must be 'fail', 'pick' or 'unique', not {on_duplicate!r}")
    incoming = incoming.select(target.columns)
    kept = target.join(incoming.select(key), on=key, how="left_anti")
    return kept.unionByName(incoming)


def bulk_append(target: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Plain insert by column name; any key conflict refuses the whole load.

    A key that is NULL, repeats among the incoming rows or already exists in
    the target raises :class:`KeyConflictError` before anything is written.
    """
    check_unique_keys(incoming, key)
    clash = incoming.select(key).join(target.select(key), on=key, how="left_semi").limit(1).collect()
    if clash:
        raise KeyConflictError(f"key {clash[0][key]!r} is already in the target")
    return target.unionByName(incoming.select(target.columns))


def insert_new_keys(target: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Add incoming rows whose key is missing from the target; touch nothing else.

    Several incoming rows with one new key add exactly one row, chosen by
    :func:`merchant_preference`.
    """
    fresh = incoming.select(target.columns).join(target.select(key), on=key, how="left_anti")
    return target.unionByName(pick_one_per_key(fresh, key))


def not_yet_loaded(facts: DataFrame, target: DataFrame, col: str = LOAD_DATE) -> Column:
    """SQL ``facts.col NOT IN (SELECT col FROM target)`` as a row flag.

    Needs the column ``_loaded`` that :func:`mark_loaded_dates` adds. A NULL in
    the target makes no row pass, a NULL in the facts never passes, and an
    empty target lets every non-NULL row pass.
    """
    target_has_null = target.where(F.col(col).isNull()).exists()
    return F.col(col).isNotNull() & F.col("_loaded").isNull() & ~target_has_null


def mark_loaded_dates(facts: DataFrame, target: DataFrame, col: str = LOAD_DATE) -> DataFrame:
    """Tag facts with ``_loaded`` when their load date is among the target's.

    The target's distinct load dates are broadcast: one value per calendar
    day, so their number is bounded by the calendar, not by the data.
    """
    loaded = (
        target.select(F.col(col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
        .withColumn("_loaded", F.lit(True))
    )
    joined = facts.join(F.broadcast(loaded), facts[col] == loaded["_d"], "left")
    return joined.drop("_d")


def skip_loaded_dates(facts: DataFrame, target: DataFrame, col: str = LOAD_DATE) -> DataFrame:
    """Transactions whose load date has not been loaded into the target yet.

    Into an empty target every row goes, even without a load date.
    """
    marked = mark_loaded_dates(facts, target, col)
    return marked.where(not_yet_loaded(marked, target, col) | ~target.exists()).select(facts.columns)


def refresh_metrics(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Overwrite the four metrics of target rows that have facts.

    Metrics are recomputed over all valid facts of the key text; a NULL sum
    overwrites the stored one. Rows without facts and all other columns stay.
    """
    return _with_metrics(target, facts_by_key(facts))


def refresh_metrics_by_key(target: DataFrame, facts: DataFrame) -> DataFrame:
    """:func:`refresh_metrics` over transactions whose stored ``party_id`` is right.

    Figures are taken per merchant and account first. Over tables from
    :func:`ledgerloom.sinks.tables.write_key_layout` that step and the join
    shuffle neither table; only one row per merchant and task moves.
    """
    per_account = valid_facts(facts).groupBy(KEY, ACCOUNT).agg(
        F.sum(AMOUNT).alias("_usd"), F.count(F.lit(1)).alias("_rows"), F.max(POSTED).alias("_last")
    )
    per_key = per_account.groupBy(KEY).agg(
        F.count(ACCOUNT).alias("counter_party_cnt"),
        F.sum("_usd").cast("decimal(28,2)").alias("total_usd_amount"),
        F.sum("_rows").alias("total_tnx_count"),
        F.max("_last").alias("last_tnx_date"),
    )
    return _with_metrics(target, per_key)


def _with_metrics(target: DataFrame, per_key: DataFrame) -> DataFrame:
    """Target rows with the metrics of ``per_key`` where it has their key."""
    fresh = per_key.select(KEY, *[F.col(m).alias(f"_new_{m}") for m in METRICS], F.lit(True).alias("_hit"))
    joined = target.join(fresh, on=KEY, how="left")
    return joined.select(
        [
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in METRICS
            else F.col(c)
            for c in target.columns
        ]
    )


def fill_first_seen(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Fill a NULL ``first_occur_date`` with the key's earliest posting date."""
    firsts = (
        facts.where(is_valid_merchant())
        .withColumn(KEY, party_key())
        .groupBy(KEY)
        .agg(F.min(POSTED).alias("_first"))
    )
    joined = target.join(firsts, on=KEY, how="left")
    return joined.select(
        [
            F.coalesce(F.col(c), F.col("_first")).alias(c) if c == "first_occur_date" else F.col(c)
            for c in target.columns
        ]
    )


def merge_grain(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Valid facts reduced to (key parts, account) with a flag for new load dates.

    This is the staging step of a merge whose facts arrive in parts: sums,
    counts and date extremes per merchant and account, plus ``_new`` (1 when any
    of the rows has a load date that is not yet in the target, SQL ``NOT IN``).
    Grains of several fact sets can be unioned and applied together.
    """
    valid = facts.where(is_valid_merchant())
    marked = mark_loaded_dates(valid, target)
    flagged = marked.withColumn("_new", not_yet_loaded(marked, target).cast("int"))
    return flagged.groupBy(*KEY_PARTS, ACCOUNT).agg(
        F.sum(AMOUNT).alias("_usd"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(POSTED).alias("_last"),
        F.min(POSTED).alias("_first"),
        F.max("_new").alias("_new"),
    )


def figures_by_key(merchants: DataFrame, grain: DataFrame, shared: DataFrame) -> DataFrame:
    """Figures per key text from figures per merchant, whose accounts are counted in ``items``.

    Merchants may have accounts in common, so for the keys in ``shared``, which
    several merchants have, distinct accounts are counted in the rows of
    :func:`merge_grain`; those of one (merchant, account) may repeat.
    """
    accounts = grain.select(party_key().alias(KEY), ACCOUNT).join(shared, KEY, "left_semi")
    distinct = accounts.groupBy(KEY).agg(F.count_distinct(ACCOUNT).alias("_distinct"))
    per_key = merchants.groupBy(party_key().alias(KEY)).agg(
        F.sum("items").alias("_items"),
        F.sum("_usd").cast("decimal(28,2)").alias("total_usd_amount"),
        F.sum("_rows").cast("bigint").alias("total_tnx_count"),
        F.max("_last").alias("last_tnx_date"),
        F.min("_first").alias("_first"),
        F.max("_new").alias("_new"),
    )
    counted = F.coalesce("_distinct", "_items").alias("counter_party_cnt")
    return per_key.join(distinct, KEY, "left").select(KEY, counted, *per_key.columns[2:])


def merge_figures(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Figures per key text over all valid facts: the metrics, ``_first`` and ``_new``.

    ``_new`` is 1 when any of the rows has a load date that is not yet in the
    target, SQL ``NOT IN``. Facts are shuffled once, by key text and account.
    """
    marked = mark_loaded_dates(facts.where(is_valid_merchant()), target)
    flagged = marked.withColumn("_new", not_yet_loaded(marked, target).cast("int"))
    usd = F.sum(AMOUNT).cast("decimal(28,2)")
    return flagged.groupBy(party_key().alias(KEY)).agg(
        F.count_distinct(ACCOUNT).alias("counter_party_cnt"),
        usd.alias("total_usd_amount"),
        F.count(F.lit(1)).alias("total_tnx_count"),
        F.max(POSTED).alias("last_tnx_date"),
        F.min(POSTED).alias("_first"),
        F.max("_new").alias("_new"),
    )


def apply_merge_figures(
    target: DataFrame, per_key: DataFrame, rows: DataFrame, load_date=None, row_count: str | None = None
) -> DataFrame:
    """Insert new keys, refresh metrics and fill first-seen dates from figures per key text.

    ``rows`` has the key parts of every merchant, in as many rows as it likes;
    each counts once, or ``row_count`` times. Only those of new merchants are
    grouped. ``per_key`` is read twice, so it is best a stored table.
    """
    stamp = parse_date(load_date, dt.date.today())
    new = per_key.where(F.col("_new") == 1).join(target.select(KEY), on=KEY, how="left_anti")
    of_new = rows.withColumn(KEY, party_key()).join(new.select(KEY), on=KEY, how="left_semi")
    count = F.sum(row_count) if row_count else F.count(F.lit(1))
    tuples = pick_one_per_key(of_new.groupBy(KEY, *KEY_PARTS).agg(count.alias("total_tnx_count"))).select(KEY, *KEY_PARTS)
    inserted = new.join(tuples, on=KEY, how="inner").withColumn("first_occur_date", F.col("_first"))
    return refresh_from(target, per_key).unionByName(conform_to_target(inserted, stamp).select(target.columns))


def incremental_merge(target: DataFrame, facts: DataFrame, load_date=None) -> DataFrame:
    """Apply new transactions without erasing enrichment columns.

    1. facts whose load date is not yet in the target (SQL ``NOT IN``) are new;
    2. key texts of new facts that the target lacks are inserted with their
       key parts and ``record_load_date = load_date``;
    3. every target key found in the facts gets its four metrics recomputed
       over all of its facts (a NULL sum overwrites);
    4. a NULL ``first_occur_date`` is filled with the earliest posting date.

    Everything else in the target is kept.
    """
    return apply_merge_figures(target, merge_figures(target, facts), valid_facts(facts), load_date)


def refresh_from(target: DataFrame, per_key: DataFrame) -> DataFrame:
    """Target rows with metrics from ``per_key`` and first-seen dates filled."""
    fresh = per_key.select(
        KEY, *[F.col(m).alias(f"_new_{m}") for m in METRICS], F.col("_first"), F.lit(True).alias("_hit")
    )
    joined = target.join(fresh, on=KEY, how="left")
    out = []
    for c in target.columns:
        if c in METRICS:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "first_occur_date":
            out.append(F.coalesce(F.col(c), F.col("_first")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(out)
