"""URL filter lists as they stood when each page was fetched, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.llm.tables import SALTS


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; NULL if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(found != "", found)


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the intervals in which a list names a domain.

    ``entries`` has list, domain, action (``add`` or ``remove``) and dated.  An interval runs from
    an entry's time up to, but not including, the next change; the last one is open (NULL
    ``until``).  Repeated actions change nothing, and of several at one time ``remove`` counts.
    Entries with a NULL in any of these columns, or another action, are passed over.
    """
    known = entries.select("list", F.lower("domain").alias("domain"), "action", "dated").where(
        F.col("action").isin("add", "remove")).dropna()
    changes = known.groupBy("list", "domain", "dated").agg(F.min(F.col("action") == "add").alias("listed"))
    history = Window.partitionBy("list", "domain").orderBy("dated")
    turns = changes.withColumn("was", F.lag("listed", 1, False).over(history)).where("listed <> was")
    return turns.withColumn("until", F.lead("dated").over(history)).where("listed").select(
        "list", "domain", F.col("dated").alias("since"), "until")


def filtered_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                      fetched_at: str = "fetched_at") -> DataFrame:
    """Judge every capture by the entries that were active when it was fetched.

    An entry covers its domain and all hosts below it.  Adds to each row ``host``, ``lists`` (the
    names of the lists that cover it, in order) and ``blocked``.  A capture without a host or a
    fetch time is on no list.  Columns of those three names are replaced.

    Hosts are looked up once each.  Their intervals, bounded by the dated entries of one host's
    domains, go back to the captures over the salts in which the host occurs, so a host that
    holds a third of all captures is spread over many tasks.
    """
    salted = captures.drop("host", "lists", "blocked", "__salt", "__entries").withColumns(
        {"host": host(F.col(url)), "__salt": F.pmod(F.xxhash64(url, fetched_at), F.lit(SALTS))})
    hosts = salted.where("host is not null").select("host", "__salt").distinct().groupBy("host").agg(
        F.collect_list("__salt").alias("salts"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = hosts.select("host", F.explode(domains).alias("domain")).join(validity(entries), "domain").groupBy(
        "host").agg(F.collect_list(F.struct("list", "since", "until")).alias("__entries"))
    known = hosts.join(listed, "host").select("host", F.explode("salts").alias("__salt"), "__entries")
    at = F.col(fetched_at)
    active = F.filter("__entries", lambda e: (e["since"] <= at) & (e["until"].isNull() | (at < e["until"])))
    lists = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda e: e["list"]))),
                       F.array().cast("array<string>"))
    return salted.join(known, ["host", "__salt"], "left").withColumn("lists", lists).withColumn(
        "blocked", F.size("lists") > 0).select(
        *[c for c in captures.columns if c not in ("host", "lists", "blocked")], "host", "lists", "blocked")
