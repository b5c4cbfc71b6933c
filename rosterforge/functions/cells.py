"""Column functions for text taken out of stored HTML pages.

All of them are built from Spark SQL expressions so they run inside the JVM.
Entity decoding calls Commons Text's ``unescapeHtml4`` (on Spark's classpath)
through ``reflect``, and only for strings that contain ``&``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, including the no-break space that ``&nbsp;`` decodes to.
_EDGE_SPACE = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"
_TAG = r"<[^>]*>"
# What a cell that needs cleaning holds.
_UNCLEAN = r"[<&\s\x{00A0}]"
# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_entities(text: Column | str) -> Column:
    """Decode HTML character references (``&amp;``, ``&#39;``, ``&nbsp;`` ...)."""
    t = _col(text)
    decoded = F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), t
    )
    return F.when(t.contains("&"), decoded).otherwise(t)


def strip_tags(html: Column | str) -> Column:
    return F.regexp_replace(_col(html), _TAG, "")


def trim_space(text: Column | str) -> Column:
    """Trim white space and no-break spaces at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def clean_cell(html: Column | str) -> Column:
    """Cell text: tags removed, entities decoded, outer white space trimmed.

    Most cells are a plain number, which one look shows to be clean already.
    """
    h = _col(html)
    return F.when(h.rlike(_UNCLEAN), trim_space(decode_entities(strip_tags(h)))).otherwise(h)


def parse_double(text: Column | str) -> Column:
    """A cleaned cell as DOUBLE; anything that is not a plain number gives NULL."""
    t = _col(text)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def parse_money(text: Column | str) -> Column:
    """Like :func:`parse_double`, ignoring a leading ``$`` and thousands commas."""
    t = F.regexp_replace(F.regexp_replace(_col(text), r"^\$", ""), r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    return parse_double(t)


def parse_int(text: Column | str) -> Column:
    """A cleaned cell as INT; anything but an optionally signed integer gives NULL."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def minute_seconds(mp: Column | str) -> Column:
    """Whole seconds of an ``MM:SS`` duration, NULL when it is not one."""
    t = _col(mp)
    ok = t.rlike(r"^[0-9]+:[0-9]+$")
    mins = F.split_part(t, F.lit(":"), F.lit(1)).try_cast("long")
    secs = F.split_part(t, F.lit(":"), F.lit(2)).try_cast("long")
    return F.when(ok, mins * 60 + secs)


def parse_minutes(mp: Column | str) -> Column:
    """``MM:SS`` as minutes, ``MM + SS / 60``; NULL when the text is not a duration."""
    return minute_seconds(mp) / F.lit(60.0)


def _attr_in_tag(tag: str, attr: str, value: str) -> str:
    """A pattern for ``attr="value"`` inside an opening ``<tag``.

    It starts with the attribute's text, which Java's regex engine finds without
    trying every character, and looks back to the tag only from there.
    """
    text = f'{attr}="{value}"'
    return rf"{text}(?<=<{tag}\b[^>]{{0,100000}}\b{text})"


def attr_cell(row: Column | str, tag: str, attr: str, value: str) -> Column:
    """Inner HTML of the first ``<tag ... attr="value">`` element of a row fragment."""
    return F.regexp_extract(_col(row), rf"(?s){_attr_in_tag(tag, attr, value)}[^>]*>(.*?)</{tag}>", 1)


def has_attr_cell(row: Column | str, tag: str, attr: str, value: str) -> Column:
    return _col(row).rlike(_attr_in_tag(tag, attr, value))


def link_text(fragment: Column | str) -> Column:
    """Inner HTML of the first ``<a>`` element of a fragment (empty if none)."""
    return F.regexp_extract(_col(fragment), r"(?s)<a\b[^>]*>(.*?)</a>", 1)


def link_href(fragment: Column | str) -> Column:
    return F.regexp_extract(_col(fragment), r'<a\b[^>]*\bhref="([^"]*)"', 1)
