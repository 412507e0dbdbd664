"""Decode HTML character references, such as `&amp;` and `&#229;`, in native Spark SQL."""

import html
import json
from collections.abc import Mapping
from html.entities import html5
from itertools import chain

from tarn.functions.numbers import literal

# A name followed by "=" instead of a semicolon is a URL query parameter, not a reference.
CHAR_REFERENCE_PATTERN = r"(?U)^&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|\w++(?:;|(?!=)))"
COMMON_ENTITY_NAMES = ("amp;", "lt;", "gt;", "quot;", "nbsp;")

# Control characters and noncharacters, most of which browsers replace or drop.
_SPECIAL_CODE_POINTS = chain(
    range(0xA0),
    range(0xFDD0, 0xFDF0),
    range(0xFFFE, 0x110000, 0x10000),
    range(0xFFFF, 0x110000, 0x10000),
)
_CODE_POINT_REPLACEMENTS = {
    str(n): text
    for n in _SPECIAL_CODE_POINTS
    if (text := html.unescape(f"&#{n};")) != chr(n)
}


def _map_literal(entries: Mapping[str, str]) -> str:
    """Build a map literal that Spark parses as one token. Lookups scan the entries in order."""
    return f"from_json({literal(json.dumps(entries))}, 'map<string, string>')"


def _decode_code_point(code_point: str) -> str:
    return f"""CASE WHEN {code_point} > {0x10FFFF} OR {code_point} BETWEEN {0xD800} AND {0xDFFF} THEN '�'
        ELSE coalesce({_map_literal(_CODE_POINT_REPLACEMENTS)}[string({code_point})],
                      decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32')) END"""


def decode_references(text: str) -> str:
    """Decode character references in `text` in a single pass, leaving unknown entities unchanged."""
    entity_map = _map_literal(
        {name: html5[name] for name in (*COMMON_ENTITY_NAMES, *html5)}
    )
    digits = "left(regexp_extract(name, '0*([0-9a-fA-F]+)'), 8)"
    code_point = f"bigint(conv({digits}, if(lower(name) LIKE '#x%', 16, 10), 10))"
    decoded = f"""if(startswith(name, '#'),
        transform(array({code_point}), number -> {_decode_code_point("number")})[0],
        {entity_map}[nullif(name, '')])"""
    decoded_part = f"""transform(array(regexp_extract(part, {literal(CHAR_REFERENCE_PATTERN)})),
        name -> coalesce({decoded} || substr(part, length(name) + 2), part))[0]"""
    decoded_parts = f"transform(split({text}, '(?=&)'), part -> {decoded_part})"
    return f"if(contains({text}, '&'), array_join({decoded_parts}, ''), {text})"
