"""Link discovery against Python's own HTML parser on the landed catalogue pages."""

from __future__ import annotations

import os
from html.parser import HTMLParser
from urllib.parse import urlsplit

import duckdb
import pytest

from countylens.jobs import loading


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.found.append(dict(attrs))


def _expected(folder):
    path = os.path.join(folder, "catalogue_pages.parquet")
    out = []
    for page_id, url, html in duckdb.sql(
            f"SELECT page_id, url, html FROM read_parquet('{path}')").fetchall():
        parser = _Anchors()
        parser.feed(html)
        parts = urlsplit(url)
        for attrs in parser.found:
            title, href = attrs.get("title"), attrs.get("href") or ""
            if title is None or not title.endswith(".csv"):
                continue
            if href.startswith(("http://", "https://")):
                base = href
            else:
                base = f"{parts.scheme}://{parts.hostname}" + ("" if href.startswith("/") else "/") \
                    + href
            out.append((page_id, title, f"{base}/download/{title}"))
    return sorted(out)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_links_match_html_parser(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = sorted(tuple(r) for r in loading.discover_links(spark, folder).collect())
    assert got == _expected(folder)
