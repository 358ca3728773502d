"""Account for every stored crawl page and item: landed, or lost and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.sources import payloads
from hirescope.sources.tables import FEED_SOURCE, SEARCH_SOURCE


def feed_item_outcomes(items: DataFrame, pages: DataFrame, site: str = FEED_SOURCE) -> DataFrame:
    """crawl_id and outcome of every feed item: 'landed', or the first thing that it lacks for a feed record."""
    bodies = payloads.stored_pages(pages)
    summary = payloads.detail_links(bodies, site).withColumnRenamed("url", "_summary")
    detail = bodies.select(F.col("url").alias("_detail"))
    joined = (items.join(summary, items["link"] == summary["_summary"], "left")
              .join(detail, F.col("on_site") & (F.col("detail_url") == F.col("_detail")), "left"))
    outcome = (F.when(F.col("link").isNull(), "no link").when(F.col("title").isNull(), "no title")
               .when(F.col("description").isNull(), "no description").when(F.col("_summary").isNull(), "no summary page")
               .when(F.col("on_site") & F.col("_detail").isNull(), "no detail page").otherwise("landed"))
    return joined.select("crawl_id", outcome.alias("outcome"))


def crawl_accounting(feed_pages: DataFrame, html_pages: DataFrame, responses: DataFrame) -> DataFrame:
    """source, crawl_id, unit ('page' or 'item'), outcome and the number of such ``entries``.

    Pages are 'read', 'failed' (the page that ended its crawl) or 'unused'.
    Entries of a unit add up to all pages, or to all items on the pages read.
    """
    units = [
        (FEED_SOURCE, "page", payloads.feed_page_outcomes(feed_pages)),
        (FEED_SOURCE, "item", feed_item_outcomes(payloads.feed_items(feed_pages), html_pages)),
        (SEARCH_SOURCE, "page", payloads.search_page_outcomes(responses)),
        (SEARCH_SOURCE, "item", payloads.search_result_elements(responses).withColumn("outcome", F.lit("landed"))),
    ]
    counted = None
    for source, unit, rows in units:
        part = (rows.groupBy("crawl_id", "outcome").agg(F.count(F.lit(1)).alias("entries"))
                .select(F.lit(source).alias("source"), "crawl_id", F.lit(unit).alias("unit"), "outcome", "entries"))
        counted = part if counted is None else counted.unionByName(part)
    return counted
