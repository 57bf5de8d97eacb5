"""Markdown digests of search hits, one text per request.

A digest starts with the request's query. Each hit adds a section: the
policy's title, a one-row table of its id, score, sector, region, year, target
group, status and funding, then its summary and its goals. Missing values are
left blank. A request without hits gets a single line that says so.

Each text is put together from one request's hits, at most k, so no task
gathers more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .kernel import first_record_per_key

HEADER = "## Policies found for: %s\n"
BULLET = (
    "### %s\n\n"
    "| id | score | sector | region | year | for | status | million USD |\n|---|---|---|---|---|---|---|---|\n"
    "| %s | %.4f | %s | %s | %s | %s | %s | %s |\n\n"
    "%s\n\n*Aims:* %s\n"
)
NO_HITS = "## Nothing found for: %s"


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


FIELDS = ["title", "sector", "region", "year", "target_group", "status", "funding_million_usd", "summary", "goals"]


def result_digest(requests: DataFrame, hits: DataFrame, policies: DataFrame) -> DataFrame:
    """``(request_id, query_text, n_hits, digest)`` for every request.

    ``hits`` is ``(request_id, rank, policy_id, score)``; each hit's fields
    come from the earliest policy record with its policy id (empty text when
    there is none, title ``Unknown``).
    """
    first = first_record_per_key(policies, "policy_id", "record_id", FIELDS).drop("record_id")
    h = hits.join(first, "policy_id", "left")
    bullet = F.format_string(
        BULLET,
        F.when(F.col("n_records").isNull(), "Unknown").otherwise(_text("title")), F.coalesce(F.col("policy_id"), F.lit("None")), F.col("score"),
        *[_text(c) for c in ("sector", "region", "year", "target_group", "status", "funding_million_usd", "summary", "goals")],
    )
    per_req = h.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", bullet.alias("b")))).alias("items"), F.count(F.lit(1)).alias("n_hits")
    )
    reqs = requests.select("request_id", "query_text").join(per_req, "request_id", "left")
    query = F.coalesce(F.col("query_text"), F.lit(""))
    digest = F.when(
        F.coalesce(F.col("n_hits"), F.lit(0)) == 0, F.format_string(NO_HITS, query)
    ).otherwise(F.concat(F.format_string(HEADER, query), F.lit("\n"), F.array_join(F.transform("items", lambda it: it["b"]), "\n")))
    return reqs.select("request_id", "query_text", F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits"), digest.alias("digest"))
