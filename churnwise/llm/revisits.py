"""Resolution of "not modified" captures to the full response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer may update in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """A key that is equal for spellings of one address.

    Leaves out the scheme, a leading "www.", default ports, the fragment, tracking
    parameters and a final slash; lower-cases the host; sorts the other parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                          lambda p: (p != "") & ~p.rlike(r"^(?:utm_[a-z]+|gclid|fbclid)="))
    return F.concat(host, path, F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(parameters), "&")))
                    .otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each revisit with the latest earlier full response of its address.

    ``captures`` has record_id (unique), url, captured_at, kind ("response" or
    "revisit"), headers (a map with lower-case names) and body.  Earlier means an earlier
    capture time, or at the same time a smaller record_id.  The response counts only if
    the validators agree: the ETags if both have one (weak or strong), else the
    Last-Modified dates if both have one.

    Returns record_id, url, captured_at, refers_to, outcome ("resolved", "no response",
    "changed" where a validator differs, "no validator" where there is none to compare),
    headers and body.  A resolved revisit has the response's body and headers, updated
    with its own permitted ones; the others have their own headers and no body.
    Captures without an address or a time can't be placed: their revisits get
    "no response".  Other columns are ignored; an empty table gives none.
    """
    captures = captures.select("record_id", "url", "captured_at", "kind", "headers", "body")
    tag = lambda headers: F.regexp_replace(F.try_element_at(headers, F.lit("etag")), r"^W/", "")
    light = captures.select("record_id", canonical_url(F.col("url")).alias("address"), "captured_at", "kind")
    placed = (light.where("address is not null and captured_at is not null")
              .withColumn("hour", F.date_trunc("hour", "captured_at"))
              .withColumn("full", F.when(F.col("kind") == "response", F.col("record_id"))))
    # An address with very many captures is split by the hour; each hour starts from the last response before it.
    last = F.max(F.when(F.col("full").isNotNull(), F.struct("captured_at", "record_id")))
    hours = placed.groupBy("address", "hour").agg(last.alias("last"))
    before = Window.partitionBy("address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("address", "hour", F.last("last.record_id", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("address", "hour").orderBy("captured_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    targets = (placed.withColumn("near", F.last("full", ignorenulls=True).over(within)).where("kind = 'revisit'")
               .join(hours, ["address", "hour"])
               .select("record_id", F.coalesce("near", "carried").alias("refers_to")))
    responses = captures.where("kind = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), F.col("body").alias("stored_body"))
    joined = (captures.where("kind = 'revisit'").drop("body").join(targets, "record_id", "left")
              .join(responses, "refers_to", "left"))
    own, stored = tag(F.col("headers")), tag(F.col("stored"))
    own_date, stored_date = (F.try_element_at(F.col(c), F.lit("last-modified")) for c in ("headers", "stored"))
    agrees = F.when(own.isNotNull() & stored.isNotNull(), own == stored).otherwise(own_date == stored_date)
    outcome = (F.when(F.col("refers_to").isNull(), "no response").when(agrees, "resolved")
               .when(agrees.isNull(), "no validator").otherwise("changed"))
    permitted = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.coalesce(F.map_contains_key(permitted, name), F.lit(False))),
                          permitted)
    found = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome",
        F.when(found, F.coalesce(merged, "stored")).otherwise(F.col("headers")).alias("headers"),
        F.when(found, F.col("stored_body")).alias("body"))
