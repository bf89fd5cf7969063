"""Extract links and headings from saved HTML pages.

Each regex scans a page once from left to right and skips whole comments, scripts, styles and
tags, so markup embedded in them is never matched as page content. Possessive quantifiers keep
the scan linear and the regex stack depth constant on pages of any length.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTES = rf"(?:[^>=]+|=\s*{_VALUE})*+"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = "|".join(
    rf"(?i:{name}){_NAME_END}{_ATTRIBUTES}.*?(?:</(?i:{name}){_NAME_END}[^>]*>?|\z)"
    for name in ("script", "style")
)
_MARKUP = rf"<(?:{_RAW_TEXT}|/?[a-zA-Z]{_ATTRIBUTES}>?|{_COMMENT}|[!?/][^>]*>?)"


def _pattern_until_tag(tag_pattern: str) -> str:
    """Build a regex for all text and markup before the next tag whose start matches ``tag_pattern``."""
    return rf"(?:[^<]+|(?!{tag_pattern})(?:{_MARKUP}|<))*+"


_HREF = r"[\s/]*+(?i:href)(?=[\s/>=])"
_OTHER_ATTRIBUTE = rf"(?!{_HREF})[\s/]*+[^\s/>][^\s/>=]*(?:\s*=\s*{_VALUE})?"
_LINK_START = rf"<[aA]{_NAME_END}(?:{_OTHER_ATTRIBUTE})*+{_HREF}"
_LINK_VALUE = r"""(?>\s*=\s*(["']?)((?<=")[^"]*|(?<=')[^']*|[^\s>]*)\1?)?+"""
_NEXT_LINK = (
    rf"(?s)\G{_pattern_until_tag(_LINK_START)}{_LINK_START}{_LINK_VALUE}{_ATTRIBUTES}>"
)

_HEADING_START = rf"<[hH]3{_NAME_END}"
_HEADING_EDGE = rf"</?[hH]3{_NAME_END}"
_NEXT_HEADING = rf"(?s)\G{_pattern_until_tag(_HEADING_START)}{_HEADING_START}{_ATTRIBUTES}>({_pattern_until_tag(_HEADING_EDGE)})"

_LEADING_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[0-9a-zA-Z]++(?:;|(?!=)))"
# Entities that browsers emit when saving a page. The ampersand is last to avoid double decoding.
_COMMON_ENTITIES = {"&nbsp;": "\N{NO-BREAK SPACE}", "&#39;": "'", "&amp;": "&"}
_UNCOMMON_ENTITY = "&(?!{})".format("|".join(name[1:] for name in _COMMON_ENTITIES))
# Numeric character references 128 to 159 map to Windows-1252 characters.
_CP1252_ENTITIES = {
    f"#{code}": character
    for code in range(128, 160)
    if (character := bytes([code]).decode("cp1252", "ignore"))
}
_ENTITIES_JSON = json.dumps(html5 | _CP1252_ENTITIES, ensure_ascii=False)


def _decode_leading_entity(piece: Column) -> Column:
    entity = regexp_extract(piece, _LEADING_ENTITY, 1)
    digits = regexp_extract(entity, r"\A#[xX]?0*([0-9a-fA-F]+)", 1)
    code_point = when(
        entity.rlike("^#[xX]"), conv(digits.substr(1, 8), 16, 10)
    ).otherwise(digits)
    code_point = code_point.try_cast("int")
    is_numeric = entity.startswith("#")
    is_encodable = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = coalesce(
        try_element_at(
            from_json(lit(_ENTITIES_JSON), "map<string,string>"),
            when(is_numeric, concat(lit("#"), code_point.cast("string"))).otherwise(
                entity
            ),
        ),
        when(is_encodable, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")),
        when(is_numeric, "\N{REPLACEMENT CHARACTER}"),
    )
    return coalesce(concat(character, substr(piece, length(entity) + 2)), piece)


def decode_references(text: Column) -> Column:
    """Decode named and numeric HTML character references, leaving unknown ones unchanged."""
    fast_decoded = text
    for entity, character in _COMMON_ENTITIES.items():
        fast_decoded = replace(fast_decoded, lit(entity), lit(character))
    fully_decoded = array_join(
        transform(split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return (
        when(~text.contains("&"), text)
        .when(~text.rlike(_UNCOMMON_ENTITY), fast_decoded)
        .otherwise(fully_decoded)
    )


def anchor_hrefs(html: Column) -> Column:
    """Extract the decoded ``href`` of every anchor that has one, in document order."""
    return transform(regexp_extract_all(html, lit(_NEXT_LINK), 2), decode_references)


def heading_texts(html: Column) -> Column:
    """Extract the decoded text of every ``h3`` in document order, stripping nested markup."""
    contents = regexp_extract_all(html, lit(_NEXT_HEADING), 1)
    stripped = transform(
        contents, lambda inner_html: regexp_replace(inner_html, f"(?s){_MARKUP}", "")
    )
    return transform(stripped, decode_references)
