"""Extract raw strings from fetched HTML, the only step with no built-in Spark function.

``xpath`` and ``from_xml`` need well-formed XML, which these pages are not. The helpers here only
locate text; casting, validation and reshaping happen in Spark. Tags are matched with a single
regex, because ``html.parser`` is several times slower and raises on some malformed markup. The
module is pickled to the executors with its UDFs, so it imports only the standard library.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html import unescape
from itertools import zip_longest
from xml.etree.ElementTree import Element, TreeBuilder

# Elements whose content is never parsed as markup, mapped to whether entities are decoded in it.
_TEXT_ONLY_TAGS = {"script": False, "style": False, "textarea": True, "title": True}

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>?"""
_TEXT_ELEMENTS = "|".join(
    rf"{name}(?=[\s/>]){_TAG_REST}.*?(?=</{name}[\s/>]|\Z)" for name in _TEXT_ONLY_TAGS
)
_MARKUP = re.compile(
    rf"(<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|{_TEXT_ELEMENTS}|/?[a-z]{_TAG_REST}))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(
    rf"<(/?)([a-z][^\s/>]*+)({_TAG_REST})(?<=>)(.*)", re.DOTALL | re.IGNORECASE
)
_LONG_CHAR_REF = re.compile(r"&#([0-9]{8,})")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(("tr", "tbody", "tfoot"), ("tr",)),
    **dict.fromkeys(("div", "p", "table"), ("p",)),
}


def _decode_entities(text: str) -> str:
    """Decode HTML entities in ``text``. Code points outside the Unicode range become U+FFFD."""
    if "&#" in text:
        # Truncate to stay under Python's int conversion limit; eight digits is already out of range.
        text = _LONG_CHAR_REF.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    return unescape(text)


def _parse_tag(
    markup: str,
) -> tuple[tuple[str, ...], str | None, dict[str, str], str | None]:
    """Parse ``markup`` into (tags to close, tag to open, attributes, text content).

    The text content is None if the element stays open.
    """
    if not (match := _TAG.match(markup)):
        return (), None, {}, None
    name = match[2].lower()
    raw_attrs = match[3][:-1]
    text = match[4]
    if match[1]:
        return (name,), None, {}, None
    attr_matches = reversed(_ATTRIBUTE.findall(raw_attrs))
    attributes = {
        key.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
        for key, double_quoted, single_quoted, unquoted in attr_matches
    }
    if name in _TEXT_ONLY_TAGS:
        return (
            (),
            name,
            attributes,
            _decode_entities(text) if _TEXT_ONLY_TAGS[name] else text,
        )
    is_empty = (
        name in _VOID_TAGS
        or raw_attrs.endswith("/")
        and _ATTRIBUTE.sub("a", raw_attrs).endswith("/")
    )
    return _IMPLIED_END_TAGS.get(name, ()), name, attributes, "" if is_empty else None


def parse_html(page: str) -> Element:
    """Parse ``page`` into an element tree, dropping comments and repairing unbalanced tags."""
    builder = TreeBuilder()
    parse_tag_cached = cache(_parse_tag)
    root, open_tags = builder.start("#page", {}), ["#page"]
    depths = defaultdict(list)
    table_depths = depths["table"]
    tokens = _MARKUP.split(page)
    for text, markup in zip_longest(tokens[::2], tokens[1::2], fillvalue=""):
        if text:
            builder.data(_decode_entities(text))
        end_tags, start_tag, attributes, text_content = parse_tag_cached(markup)
        for name in end_tags:
            # An end tag also closes nested elements, but nothing outside the innermost open table.
            if (tag_depths := depths[name]) and not (
                table_depths and table_depths[-1] > tag_depths[-1]
            ):
                for _ in range(len(open_tags) - tag_depths[-1]):
                    depths[builder.end(open_tags.pop()).tag].pop()
        if start_tag:
            element = builder.start(start_tag, attributes)
            if text_content is None:
                depths[start_tag].append(len(open_tags))
                open_tags.append(start_tag)
            else:
                builder.end(start_tag)
                element.text = text_content or None
    while open_tags:
        builder.end(open_tags.pop())
    return root


def listing_table(page: str) -> list[list[str | None]] | None:
    """Return the cell text of the page's company table by row, or None if the table is missing."""
    table = parse_html(page).find(".//table[@id='listedCompanies']")
    if table is None:
        return None
    return [
        [_get_leaf_text(cell) for cell in row.iter("td")] for row in table.iter("tr")
    ]


def _get_leaf_text(node: Element) -> str | None:
    while len(node) == 1 and not node.text and not node[0].tail:
        node = node[0]
    return None if len(node) else node.text


def statement_outline(body: str) -> dict | None:
    """Extract a response's header strings, line items and data rows; None if it contains no page.

    Items and data rows appear in the same order, but an item may have no row. An item's
    ``data_no`` is therefore the index of the next unmatched row, set only if their ids match.
    """
    try:
        # JSON can encode lone surrogates, which Arrow rejects, so replace them.
        page = parse_html(json.loads(body)["result"].encode(errors="replace").decode())
    except (ValueError, LookupError, TypeError, AttributeError, RecursionError):
        return None
    labels = _find_div(_find_div(page, css_class="left"))
    data_table = _find_div(_find_div(page, css_class="main"), css_class="rf_table")
    years = _find_div(data_table, div_id="Year")
    units = _find_div(labels, div_id="unitsAndFiscalYear")
    data_rows = [
        {"label_id": label_id, "cells": [cell.get("rawvalue") for cell in node]}
        for node, label_id, _ in _iter_visible_lines(data_table, "data")
    ]
    items, next_row_index = [], 0
    for node, label_id, parent_index in _iter_visible_lines(labels, "label"):
        caption = _find_div(node)
        title = (
            None
            if caption is None
            else caption.get("title", _get_text_content(caption))
        )
        items.append({"parent_no": parent_index, "label_id": label_id, "title": title})
        if (
            next_row_index < len(data_rows)
            and data_rows[next_row_index]["label_id"] == label_id
        ):
            items[-1]["data_no"] = next_row_index
            next_row_index += 1
    return {
        "first_period": _get_text_content(_find_div(years)),
        "period_count": None if years is None else len(years),
        "fiscal_year_end": None if units is None else units.get("fyenumber"),
        "currency": None if units is None else units.get("currency"),
        "items": items,
        "data_rows": data_rows,
    }


def _find_div(
    node: Element | None, css_class: str = "", div_id: str = ""
) -> Element | None:
    """Return the first descendant div of ``node`` matching any given class and id, or None."""
    for div in () if node is None else node.iter("div"):
        has_class = not css_class or css_class in div.get("class", "").split()
        if div is not node and has_class and (not div_id or div.get("id") == div_id):
            return div
    return None


def _get_text_content(node: Element | None) -> str | None:
    return None if node is None else "".join(node.itertext())


def _iter_visible_lines(
    container: Element | None, kind: str
) -> Iterator[tuple[Element, str, int]]:
    """Yield (element, id, parent index) for each visible label or data line in ``container``."""
    stack = [] if container is None else [(node, None) for node in reversed(container)]
    index = 0
    while stack:
        node, parent_index = stack.pop()
        if "r_content" in node.get("class", "").split():
            stack += [(child, index - 1) for child in reversed(node)]
        node_id = node.get("id", "")
        is_hidden = node_id.endswith("padding") or "display:none" in node.get(
            "style", ""
        )
        if node_id.startswith(kind) and not is_hidden:
            yield node, node_id[len(kind) + 1 :], (
                index if parent_index is None else parent_index
            )
            index += 1
