"""Find file links on catalogue pages with built-in regular expressions.

Anchor tags are pulled out of each page, their attributes tokenised so that a
quoted value can never be mistaken for another attribute, and the wanted
attribute compared with a suffix. Everything runs per page inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An opening <a> tag, any case; quoted values may hold '>'.
ANCHOR_PATTERN = r"""(?i)<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>"""
# name=value pairs of a tag; values double-quoted, single-quoted or bare.
ATTRIBUTE_PATTERN = r"""([^\s=/>"']+)\s*=\s*("[^"]*+"|'[^']*+'|[^\s>"']++)"""


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in an HTML tag, quotes removed; NULL if absent."""
    names = F.regexp_extract_all(tag, F.lit(ATTRIBUTE_PATTERN), F.lit(1))
    values = F.regexp_extract_all(tag, F.lit(ATTRIBUTE_PATTERN), F.lit(2))
    picked = F.filter(F.arrays_zip(names, values),
                      lambda p: F.lower(p.getField("0")) == F.lit(name.lower()))
    raw = F.get(picked, 0).getField("1")
    inner = F.regexp_extract(raw, r"""(?s)^["'](.*)["']$""", 1)
    return F.when(raw.startswith('"') | raw.startswith("'"), inner).otherwise(raw)


def download_url(page_url: Column, href: Column, filename: Column) -> Column:
    """Base + '/download/' + file name; an absolute href is the base, others join the page host."""
    absolute = href.startswith("http://") | href.startswith("https://")
    host = F.concat(F.try_parse_url(page_url, F.lit("PROTOCOL")), F.lit("://"),
                    F.try_parse_url(page_url, F.lit("HOST")))
    rooted = F.concat(host, F.when(href.startswith("/"), F.lit("")).otherwise(F.lit("/")), href)
    base = F.when(absolute, href).otherwise(rooted)
    return F.concat(base, F.lit("/download/"), filename)


def discover_links(pages: DataFrame, attr: str = "title", suffix: str = ".csv") -> DataFrame:
    """One row per anchor whose ``attr`` ends in ``suffix`` (case-sensitive).

    Output: page_id, filename (the attribute value, untouched) and url.
    """
    tags = pages.select("page_id", "url",
                        F.explode(F.regexp_extract_all("html", F.lit(ANCHOR_PATTERN), F.lit(0)))
                        .alias("tag"))
    named = tags.select("page_id", "url", attribute(F.col("tag"), attr).alias("filename"),
                        attribute(F.col("tag"), "href").alias("href"))
    hits = named.where(F.col("filename").endswith(suffix))
    return hits.select("page_id", "filename",
                       download_url(F.col("url"), F.coalesce(F.col("href"), F.lit("")),
                                    F.col("filename")).alias("url"))
