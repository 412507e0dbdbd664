"""Check catalogue link extraction against Python's HTML parser and the RFC 3986 examples."""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import urljoin

from tarn.functions.markup import decode_references
from tarn.operators.frames import create_small_df
from tarn.operators.links import extract_links, resolve_urls
from tarn.plans.catalog import catalog_data_links, catalog_links
from tarn.sources.store import OutputFolder
from tests.support import assert_rows, read_input

DATA_SERVICE_PATTERN = "^/thredds/dodsC/"
RESOLVED_URLS = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "?": "http://a/b/c/d;p?",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g//h/../i": "http://a/b/c/g//i",
    "g?y/../x": "http://a/b/c/g?y/../x",
}


class AnchorParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found, self.inside = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.inside = "href" in dict(attrs)
            self.found += [["", dict(attrs).get("href")]] * self.inside

    def handle_endtag(self, tag):
        self.inside &= tag != "a"

    def handle_data(self, data):
        if self.inside:
            self.found[-1][0] += data


def reference_links(pages):
    return {
        (url, text, urljoin(url, href))
        for url, html in pages
        for text, href in AnchorParser(html or "").found
    }


def test_url_resolution_follows_rfc_3986(spark):
    rows = [("http://a/b/c/d;p?q", reference) for reference in RESOLVED_URLS]
    references_df = create_small_df(spark, rows, "b string, r string")
    assert_rows(
        resolve_urls(references_df, "b", "r", "url").drop("b"), RESOLVED_URLS.items()
    )


def test_character_references_decode_as_in_python(spark):
    code_points = [
        *range(300),
        0xD7FF,
        0xD800,
        0xFDD0,
        0xFFFE,
        0x1F600,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name} b" for name in html5] + [
        f"&#{n};&#X00{n:x} &#0{n}z" for n in code_points
    ]
    texts += ["", "&", "&&amp;lt;", "&#;&#x;&nosuch;", "plain"]
    expected = {text: unescape(text) for text in texts} | {"?a&copy=1": "?a&copy=1"}
    df = create_small_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.selectExpr("text", decode_references("text")).collect()) == expected


def test_link_extraction_uses_no_python_udfs(spark, tiny_dir, capsys):
    catalog_links(spark, tiny_dir).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_links_from_malformed_html_match_reference_parser(spark):
    # Synthetic HTML, deliberately malformed.
    html = """<A title="a > b href='no'" data-href=no
        HREF = 'x?a=1&amp;b="2"'><tt>a&#46;nc</tt></A >
        <!-- <a href="gone">gone.nc</a> --><abbr href="no">no</abbr><a name="top">top</a>
        <a download href=../bare> sp&aring;ce &lt;b&gt;</a><a href="">1 < 2</a>
        <script>"<a href='code'>code</a>"</script><a href="open">open<a href="next">next</a>"""
    pages = [
        ("https://h.example/d/e/f.html", text) for text in (html, html * 2000, None, "")
    ]
    links_df = extract_links(
        create_small_df(spark, pages, "url string, html string"), ""
    )
    assert len(reference_links(pages)) == 5
    assert_rows(links_df, reference_links(pages))


def test_extracts_grid_file_links_from_sample(spark, sample_dir):
    pages = read_input(sample_dir, "catalog_pages")
    links = reference_links(zip(pages.url, pages.html))
    grid_file_links = [link for link in links if link[1].endswith(".nc")]
    assert_rows(catalog_links(spark, sample_dir), grid_file_links)


def test_catalog_traversal_matches_reference_crawler(spark, sample_dir, tmp_path):
    pages = read_input(sample_dir, "catalog_pages")
    by_page = defaultdict(list)
    for url, text, target in reference_links(zip(pages.url, pages.html)):
        by_page[url].append((text, target))
    expected = set()
    for root in pages.url[pages.is_root]:
        for variable in ("RR", "TG"):
            urls = [root]
            for pattern in (
                variable,
                "type2",
                r"^\d{4}/$",
                r"^\d\d/$",
                r"\.nc$",
                DATA_SERVICE_PATTERN,
            ):
                urls = [
                    href
                    for url in urls
                    for text, href in by_page[url]
                    if re.search(pattern, text)
                ]
            for url in urls:
                years = [
                    int(part)
                    for part in url.split("/")[:-1]
                    if re.fullmatch(r"\d{4}", part)
                ]
                if valid_years := [year for year in years if 1970 <= year <= 2019]:
                    expected.add(
                        (root, variable, url.removesuffix(".html"), valid_years[0])
                    )

    assert expected
    assert_rows(catalog_data_links(spark, sample_dir, str(tmp_path)), expected)
    rain_dir = Path(
        OutputFolder(spark, str(tmp_path)).location("data_links"), "var_name=RR"
    )
    saved_urls = [
        line
        for file in rain_dir.glob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(saved_urls) == sorted(
        {url for _, variable, url, _ in expected if variable == "RR"}
    )
