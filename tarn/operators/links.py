"""Link extraction and traversal for fetched catalogue pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.markup import decode_references
from tarn.functions.numbers import literal
from tarn.operators.frames import derive

IGNORED_HTML_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_OTHER_ATTRIBUTE = rf"\s*+(?!href\s*=)[^\s=>]++(?:\s*=\s*{_ATTRIBUTE_VALUE})?+"
ANCHOR_PATTERN = (
    rf"(?is)<a\s(?:{_OTHER_ATTRIBUTE})*+\s*href\s*=\s*({_ATTRIBUTE_VALUE}){_REST_OF_TAG}"
    r"(.*?)(?=</a\s*>|<a[\s>]|\z)"
)
TAG_PATTERN = rf"</?[A-Za-z]{_REST_OF_TAG}"

# URL components include their delimiters, so an absent component is empty (RFC 3986, Appendix B).
URL_PARTS = ("scheme", "authority", "path", "query", "fragment")
URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)"


def _remove_dot_segments(path: str) -> str:
    segments = f"""aggregate(split({path}, '/'), CAST(array() AS array<string>), (kept, segment) ->
        CASE segment
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
            ELSE array_append(kept, segment)
        END)"""
    ends_in_dots = f"endswith({path}, '/.') OR endswith({path}, '/..')"
    normalized = f"array_join({segments}, '/') || if({ends_in_dots}, '/', '')"
    return f"if(contains({path}, '/.'), {normalized}, {path})"


def resolve_urls(
    df: DataFrame, base_col: str, reference_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the URL in `reference_col` resolved against `base_col` (RFC 3986, 5.2)."""
    parts = {
        f"_{prefix}{part}": f"regexp_extract({column}, {literal(URL_PATTERN)}, {group})"
        for prefix, column in (("base_", base_col), ("", reference_col))
        for group, part in enumerate(URL_PARTS, 1)
    }
    base_dir = "if(_base_path = '', '/', regexp_extract(_base_path, '(?s)^.*/', 0))"
    merged = derive(
        derive(df, **parts),
        _scheme="if(_scheme = '', _base_scheme, _scheme)",
        _authority="if(_scheme || _authority = '', _base_authority, _authority)",
        _path=f"""CASE WHEN _scheme || _authority != '' OR startswith(_path, '/') THEN _path
                       WHEN _path = '' THEN _base_path ELSE {base_dir} || _path END""",
        _query="if(_scheme || _authority || _path || _query = '', _base_query, _query)",
    )
    url_expr = f"concat(_scheme, _authority, {_remove_dot_segments('_path')}, _query, _fragment)"
    return derive(merged, **{output_col: url_expr}).drop(*parts)


def extract_links(pages: DataFrame, text_pattern: str) -> DataFrame:
    """Return distinct (`url`, `link_text`, `link_url`) for anchors whose visible text matches."""
    markup = derive(
        pages, html=f"regexp_replace(html, {literal(IGNORED_HTML_PATTERN)}, '')"
    )
    groups = ", ".join(
        f"regexp_extract_all(html, {literal(ANCHOR_PATTERN)}, {group})"
        for group in (1, 2)
    )
    anchors = markup.selectExpr(
        "url", f"inline(arrays_zip({groups})) AS (href, content)"
    )
    unquoted = (
        """if(left(href, 1) IN ('"', "'"), substr(href, 2, length(href) - 2), href)"""
    )
    stripped = derive(
        anchors,
        content=f"regexp_replace(content, {literal(TAG_PATTERN)}, '')",
        href=f"trim({unquoted})",
    )
    # The stack() generator stops the optimizer from inlining and repeating upstream expressions.
    stripped = stripped.selectExpr("url", "stack(1, content, href) AS (content, href)")
    decoded = stripped.selectExpr(
        "url",
        f"stack(1, {decode_references('content')}) AS link_text",
        f"{decode_references('href')} AS href",
    )
    matched = decoded.filter(f"link_text RLIKE {literal(text_pattern)}")
    return resolve_urls(matched, "url", "href", "link_url").drop("href").distinct()


def follow_links(
    frontier: DataFrame, links: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Advance each row's `url` by one link per condition, preserving its other columns.

    A condition may use `link_text` and the columns of `frontier`. Rows are deduplicated before
    each hop, so the work does not grow with the number of paths to a page.
    """
    passthrough_columns = [column for column in frontier.columns if column != "url"]
    for condition in conditions:
        matched = frontier.distinct().join(links, "url").filter(condition)
        frontier = matched.selectExpr(*passthrough_columns, "link_url AS url")
    return frontier
