"""What to fetch next: wanted pages that no crawl has fetched yet, up to the last page of each list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from glowmart.plans.extract import LISTING_PAGE_SUFFIX, REVIEW_PAGE_SUFFIX, L, S, _struct, listing_urls, records, review_urls, spread
from glowmart.sources import html as cards

_MARKED = _struct(("url", S), ("more", L))


def wanted_pages(categories: DataFrame, products: DataFrame, max_page: int) -> DataFrame:
    """Each page worth fetching once: kind, list (the category or product it pages through), url, page."""
    listings = listing_urls(categories, max_page).select(F.lit("listing").alias("kind"), "url", "page")
    reviews = review_urls(products, max_page).select(F.lit("review").alias("kind"), "url", "page")
    # The list is the url without its page number, so categories stored twice share one.
    paged = listings.unionByName(reviews).withColumn("list", F.regexp_replace("url", r"\d+$", ""))
    details = products.where(F.col("product_url") != "").select(
        F.lit("product").alias("kind"), F.col("product_url").alias("url"), F.lit(1).alias("page"), F.col("product_url").alias("list")
    )
    return paged.unionByName(details).distinct()


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per fetched url: attempts, whether one brought a page, and whether one of those pages shows that the list goes on.

    A listing goes on while it has a button for more, reviews while a page has any.
    """
    filled = F.coalesce(F.col("html") != "", F.lit(False))
    marked = F.lit(False)
    for marker in (cards.MORE_BUTTON, cards.REVIEW_CARD):
        marked = marked | F.col("html").contains(marker)
    attempts = pages.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"), F.max(filled).alias("fetched"))
    is_review = F.col("url").contains(REVIEW_PAGE_SUFFIX)
    wanted = F.when(is_review, F.lit(cards.REVIEW_CARD)).otherwise(F.lit(cards.MORE_BUTTON))
    # Only pages that mention a marker are parsed, to tell elements from scripts and text.
    parsed = spread(pages.where(filled & marked).select("page_id", "url", "html", wanted.alias("marker")))
    found = records(parsed.select("url", "html", "marker"), cards.marker_records, _MARKED)
    goes_on = found.groupBy("url").agg((F.max("more") > 0).alias("goes_on"))
    return attempts.join(goes_on, "url", "left").withColumn("goes_on", F.coalesce("goes_on", F.lit(False)))


def next_crawl(categories: DataFrame, products: DataFrame, pages: DataFrame, max_page: int = 1) -> DataFrame:
    """Wanted pages not fetched yet, with how often that failed; pages after the end of their list are left out.

    ``pages`` are all fetches so far (page_id, url, html). A NULL or empty html is a failed fetch.
    """
    outcome = wanted_pages(categories, products, max_page).join(page_outcomes(pages.where("url IS NOT NULL")), "url", "left")
    fetched = F.coalesce("fetched", F.lit(False))
    is_end = fetched & ~F.col("goes_on") & (F.col("kind") != "product")
    # At most max_page rows meet per list.
    end = F.min(F.when(is_end, F.col("page"))).over(W.partitionBy("kind", "list"))
    return outcome.withColumns({"fetched": fetched, "end": end}).where(~F.col("fetched") & (F.col("end").isNull() | (F.col("page") < F.col("end")))).select(
        "kind", "url", "page", F.coalesce("attempts", F.lit(0)).cast("long").alias("failed_fetches")
    )


# -- equivalent SQL (DuckDB), for pages whose class attributes stand in double quotes ----------

NEXT_CRAWL_SQL = f"""
WITH numbers AS (SELECT unnest(range(1, 6))::INTEGER AS page),
wanted AS (
  SELECT DISTINCT 'listing' AS kind, category_url AS list, category_url || '{LISTING_PAGE_SUFFIX}' || page AS url, page
  FROM bronze_category, numbers WHERE category_url <> ''
  UNION SELECT DISTINCT 'review', product_url, product_url || '{REVIEW_PAGE_SUFFIX}' || page, page
  FROM bronze_product, numbers WHERE product_url <> ''
  UNION SELECT DISTINCT 'product', product_url, product_url, 1 FROM bronze_product WHERE product_url <> ''),
fetches AS (SELECT url, html FROM crawl_pages UNION ALL SELECT url, html FROM deep_pages),
outcomes AS (
  SELECT url, count(*) AS attempts, bool_or(coalesce(html, '') <> '') AS fetched,
         bool_or(coalesce(regexp_matches(html, 'class="([^"]* )?btn-load-more[ "]'), false)) AS more,
         bool_or(coalesce(regexp_matches(html, 'class="([^"]* )?review-card[ "]'), false)) AS cards
  FROM fetches GROUP BY url),
states AS (
  SELECT w.*, coalesce(o.fetched, false) AS fetched, coalesce(o.attempts, 0) AS attempts,
         min(CASE WHEN o.fetched AND (kind = 'listing' AND NOT o.more OR kind = 'review' AND NOT o.cards) THEN page END)
           OVER (PARTITION BY kind, list) AS last_page
  FROM wanted w LEFT JOIN outcomes o ON w.url = o.url)
SELECT kind, url, page, attempts::BIGINT AS failed_fetches FROM states
WHERE NOT fetched AND (last_page IS NULL OR page < last_page)"""
