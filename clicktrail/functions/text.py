"""Spark SQL expressions for parsing and normalizing text in export files."""

from __future__ import annotations

from string import ascii_uppercase

from clicktrail.contract import ORDER
from clicktrail.functions.literals import sql_string_literal

_INTEGER_PATTERN = sql_string_literal(r"\A *[+-]?[0-9]{1,18} *\z")
_DECIMAL_PATTERN = sql_string_literal(r"\A-?[0-9]+(\.[0-9]+)?\z")

# All characters whose lowercase form contains a-z. Avoids Spark's `lower`, which takes a second to load Unicode tables.
_CAPITALS = ascii_uppercase + "\N{KELVIN SIGN}"
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def strip_trailing_cr(line: str) -> str:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def normalize_header(header: str) -> str:
    """Normalize a raw header to a column name, e.g. 'Page 1 (Main Category)' becomes page_1_main_category."""
    lowercased = f"replace(translate({header}, '{_CAPITALS}', '{_CAPITALS.lower()}'), '{_DOTTED_I}', 'i_')"
    name = f"btrim(regexp_replace({lowercased}, '[^0-9a-z]+', '_'), '_')"
    return f"if({name} = 'order', '{ORDER}', {name})"


def parse_integer(text: str) -> str:
    """Parse an optional sign and 1-18 ASCII digits as BIGINT, ignoring surrounding spaces. Other text yields null."""
    return f"if({text} RLIKE {_INTEGER_PATTERN}, CAST({text} AS BIGINT), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal such as -12.50 as DOUBLE. Text with spaces, commas or an exponent yields null."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, CAST({text} AS DOUBLE), NULL)"


def percent_decode(uri_part: str) -> str:
    """Percent-decode a URI component. Unlike form decoding, this preserves '+'."""
    return f"url_decode(replace({uri_part}, '+', '%2B'))"
