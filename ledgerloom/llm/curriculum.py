"""Mix sources to target sizes along a curriculum that changes over the run.

Every source has a weight and a ramp: at time t in [0, 1] it is drawn at
``weight * (1 + ramp * (2 t - 1))``, so a positive ramp brings a source late
and a negative one early, and the weight is its average. Integrated over time
this gives each source's cumulative demand for words. The documents of a
source, in an order fixed by a hash of their id, are laid end to end along its
demand, again from the start once all are used. Inverting the demand at the
place where a document begins gives the time at which it is due, and the words
that all sources have demanded by then are its position in the training run.

Places within a source are prefix sums. They are taken within slices of a
source and across its slices, so a source with a third of all rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.words import WORD

#: Weight and ramp of the sources in order of their names, repeated for further sources.
SCHEDULE = ((3.0, -0.5), (1.0, 0.5), (2.0, 0.0))
#: Size of the mix as a multiple of all documents, and how often a document may be used.
EPOCHS, MOST_REPEATS = 1.5, 2
SLICES = 4096


def source_targets(sizes: DataFrame, schedule=SCHEDULE, epochs: float = EPOCHS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``, with ramp and overall demand.

    ``sizes`` has ``source, source_size``, one row per source (null is a
    source, the last). A source asked for more than MOST_REPEATS times its size
    stops there, and the others share the excess by weight. If the sources
    that are full at some level of demand per weight come first, that level is
    the greatest of what the open sources would have to give after each of
    them. The windows over all sources hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    kind = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedule)))
    pick = lambda at: F.element_at(F.array(*[F.lit(float(s[at])) for s in schedule]), (kind + 1).cast("int"))
    cap = F.col("source_size") * float(MOST_REPEATS)
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    demand = F.sum("source_size").over(all_rows) * float(epochs)
    return (
        sizes.withColumn("weight", pick(0))
        .withColumn("ramp", pick(1))
        .withColumn("cap", cap)
        .withColumn("level", (demand - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(all_rows)))
        .withColumn("demand_steady", F.sum(F.col("target") * (1 - F.col("ramp"))).over(all_rows))
        .withColumn("demand_rising", F.sum(F.col("target") * F.col("ramp")).over(all_rows))
        .select("source", "source_size", "target", "ramp", "demand_steady", "demand_rising")
    )


def _position(place: Column) -> Column:
    """Words all sources have demanded when this source's demand reaches ``place``."""
    share, ramp = place / F.col("target"), F.col("ramp")
    time = 2 * share / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share))
    return F.col("demand_steady") * time + F.col("demand_rising") * time * time


def curriculum(docs: DataFrame, schedule=SCHEDULE, epochs: float = EPOCHS) -> DataFrame:
    """Use of every document in the mix, in training order.

    Returns ``doc_id, size`` (words), ``source_size, target, taken`` (words
    used, repeats counted) and ``positions`` (where each use begins, in words
    from the start of the run). The last document of a source's demand is used
    up to the target, so the words taken equal the target rounded down. Null
    and empty texts have no words and no position; unused documents come last.
    Rows that repeat a doc_id are documents of their own.
    """
    order = F.xxhash64("doc_id")
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            order.alias("order"),
            F.pmod(order, F.lit(SLICES)).alias("slice"),
        ),
        "document-sizes",
    )
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    totals = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), schedule, epochs
    ).withColumnRenamed("source", "_source")
    slices = slices.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "slice_size")
    slices = slices.withColumnsRenamed({"source": "_source", "slice": "_slice"})

    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    )
    budget = F.floor("target")
    uses = []
    for epoch in range(MOST_REPEATS):
        begin = F.col("slice_start") + F.col("start") + F.col("source_size") * epoch
        words = F.greatest(F.least(begin + F.col("size"), budget) - begin, F.lit(0))
        uses.append(F.when(words > 0, F.struct(_position(begin).alias("position"), words.alias("words"))))
    return (
        placed.withColumn("uses", F.filter(F.array(*uses), lambda use: use.isNotNull()))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"]).alias("taken"),
            F.col("uses.position").alias("positions"),
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def training_order(docs: DataFrame, schedule=SCHEDULE, epochs: float = EPOCHS) -> DataFrame:
    """The documents as the run reads them: a row per use, sorted by ``position``, with all their columns."""
    places = curriculum(docs, schedule, epochs).where("taken > 0").dropDuplicates(["doc_id"])
    uses = places.select(F.col("doc_id").alias("_doc"), F.explode("positions").alias("position"))
    return docs.join(uses, F.col("doc_id") == F.col("_doc")).drop("_doc").orderBy("position")
