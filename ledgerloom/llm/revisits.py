"""Give "not modified" captures of a web archive the response they stand for.

A crawler that asks for a page it already has may get a 304 answer without a
body. Such a revisit record stands for the latest full response to the same
address before it, if that response carries the validator the server
confirmed. The stored headers are then brought up to date with those of the
304 answer, as HTTP caches do.

The latest earlier response is found by an as-of join on the canonical
address. Each address is cut into slices of time; the last response of every
slice is carried into the later ones, so an address with a third of all
captures is spread over many tasks. Only headers and record ids take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86_400
#: Headers that describe the stored body or the connection; a 304 answer never replaces them.
KEPT_HEADERS = (
    "content-length content-encoding content-range content-type transfer-encoding connection keep-alive "
    "proxy-authenticate proxy-authorization proxy-connection te trailer upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port and fragment; host in lower case, arguments sorted."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"^[^?]*\?(.*)$", 1)
    arguments = F.array_join(F.sort_array(F.split(query, "&")), "&")
    path = F.when(path == "", "/").otherwise(path)
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), arguments)))


def _lowered(headers: Column) -> Column:
    """Headers under names in lower case; of names that differ only in case the last one counts."""
    names = F.transform_values(F.coalesce(headers, F.create_map().cast("map<string,string>")), lambda k, v: v)
    entries = F.map_entries(names)
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The response behind every "not modified" record.

    ``records`` has ``record_id`` (long), ``url``, ``fetched`` (timestamp),
    ``status`` (HTTP code) and ``headers`` (map). Returns a row per record
    with status 304: ``record_id, url, fetched``, ``refers_to`` (record_id of
    the response), ``headers`` (merged) and ``outcome``: ``resolved``,
    ``changed`` (the latest earlier response has another validator, or either
    has none) or ``missing`` (no earlier response, url or time). An ETag
    decides if the 304 answer has one, else Last-Modified. Of responses at the
    same time the one with the greater id counts; a response at the time of
    the revisit itself is not earlier.
    """
    place = F.struct("fetched", "record_id")
    known = records.select(
        "record_id",
        "url",
        "fetched",
        "status",
        _lowered(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("address"),
        F.floor(F.unix_timestamp("fetched") / SLICE_SECONDS).alias("slice"),
    )
    full = F.when((F.col("status") == 200) & F.col("fetched").isNotNull(), F.struct("fetched", "record_id", "headers"))
    placed = known.where("address is not null and fetched is not null and status in (200, 304)")
    last = placed.groupBy("address", "slice").agg(F.max_by(full, F.when(full.isNotNull(), place)).alias("last"))
    before = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("address", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    by_time = Window.partitionBy("address", "slice").orderBy(F.unix_micros("fetched"))
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    found = (
        placed.withColumn("own", F.max(F.when(full.isNotNull(), F.struct("fetched", "record_id"))).over(earlier))
        .where("status = 304")
        .join(carried, ["address", "slice"], "left")
        .select("record_id", F.coalesce("own.record_id", "carried.record_id").alias("refers_to"))
        .dropDuplicates(["record_id"])
    )
    responses = known.where("status = 200").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"))
    # A weak tag, W/"x", and the strong one, "x", are the same version to a revisit.
    strong = lambda side, name: F.regexp_replace(F.element_at(side, F.lit(name)), r"^\s*W/", "")
    validator = lambda name: strong("headers", name) == strong("stored", name)
    same = F.coalesce(
        F.when(F.element_at("headers", F.lit("etag")).isNotNull(), validator("etag")).otherwise(validator("last-modified")),
        F.lit(False),
    )
    updates = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved").otherwise("changed")
    return (
        known.where("status = 304")
        .join(found, "record_id", "left")
        .join(responses.dropDuplicates(["refers_to"]), "refers_to", "left")
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "fetched",
            F.when(F.col("outcome") == "resolved", F.col("refers_to")).alias("refers_to"),
            F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
            "outcome",
        )
    )
