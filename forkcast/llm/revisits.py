"""Give the not-modified records of a web crawl the page that they stand for.

When a page hasn't changed, a server answers with status 304 and no body, and the
crawler stores a revisit record.  Its page is the latest earlier full response for the
same canonical URL, if the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body, which a not-modified answer must not change.
BODY_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "digest", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, ``/`` for an empty path, sorted query parameters."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, "^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    rest = F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_replace(rest, r"\?.*$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when((path == "") & (host != ""), "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _tag(headers: Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(_header(headers, "etag"), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per not-modified record: the response it stands for, merged headers and body.

    ``records`` has record_id, url, crawled (timestamp), status, headers (a map with names in
    lower case) and body.  ``state`` is ``resolved``; ``changed`` if the validators of the two
    disagree; ``unchecked`` if they share none, which the crawler's word then decides; or
    ``missing`` without an earlier full response.  Headers and body come with the first and
    third.  Of responses at the same time the larger record_id counts as later; one at the
    time of the revisit is not earlier.  Records without URL or time resolve to nothing.
    Rows that share a record_id are copies: each revisit row gives one row, each response counts once.

    Records are searched by URL and day first, then days by URL, so that even one address
    with a large part of all records is shared out.
    """
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    keyed = records.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "crawled", F.to_date("crawled").alias("day"),
        F.when(full, F.struct("crawled", "record_id")).alias("response"), (F.col("status") == 304).alias("revisit"),
    )
    asked = keyed.filter("revisit or response is not null")
    known = asked.filter("page is not null and crawled is not null")
    before = Window.partitionBy("page", "day").orderBy(F.unix_micros("crawled")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = known.withColumn("found", F.max("response").over(before)).filter("revisit")
    days = known.groupBy("page", "day").agg(F.max("response").alias("last"))
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("last_before", F.max("last").over(earlier_days)).select("page", "day", "last_before")
    found = same_day.join(days, ["page", "day"], "left").select("record_id", F.coalesce("found", "last_before")["record_id"].alias("response_id"))
    found = found.groupBy("record_id").agg(F.max("response_id").alias("response_id"))
    revisits = records.filter("status = 304").select("record_id", "url", "crawled", F.col("headers").alias("own")).join(found, "record_id", "left")
    responses = records.filter(full).select(F.col("record_id").alias("response_id"), F.col("headers").alias("first"), "body").dropDuplicates(["response_id"])
    joined = revisits.join(responses, "response_id", "left").withColumns({"own": F.coalesce("own", F.create_map().cast("map<string,string>")), "first": F.coalesce("first", F.create_map().cast("map<string,string>"))})
    tags, dates = (_tag(F.col("own")), _tag(F.col("first"))), (_header(F.col("own"), "last-modified"), _header(F.col("first"), "last-modified"))
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    state = F.when(F.col("response_id").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    updates = F.map_filter("own", lambda name, _: ~name.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter("first", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    usable = F.col("state").isin("resolved", "unchecked")
    return joined.withColumns({"state": state, "merged": merged}).select(
        "record_id", "url", "crawled", "state", F.when(usable, F.col("response_id")).alias("response_id"),
        F.when(usable, F.col("merged")).alias("headers"), F.when(usable, F.col("body")).alias("body"),
    )
