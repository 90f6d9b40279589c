"""CSV cell parsing: line splitting, missing-value detection and numeric conversion.

Every file has its own header, so lines are split into arrays and cells are accessed by position.
These expressions never raise: unparseable text becomes null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that data loggers and spreadsheets use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_NUMBER_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_PLAIN_DECIMAL_PATTERN = r"-?+[0-9]{1,99}+(?:\.[0-9]*+)?+"
_PLAIN_CELL_PATTERN = (
    f"(?:{'|'.join([_PLAIN_DECIMAL_PATTERN, *map(re.escape, MISSING_TOKENS)])})(?![^,])"
)
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)'
_QUOTED_CELL_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?+(.*)'


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def is_non_blank(line: Column) -> Column:
    """Return false if the line is null, empty or contains only spaces and tabs."""
    return line.isNotNull() & line.rlike(r"[^ \t]")


def split_cells(line: Column) -> Column:
    """Split a line on unquoted commas, preserving quotes. An unclosed quote extends to the end of the line."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def unquote(cell: Column) -> Column:
    """Remove the enclosing quotes from a `split_cells` cell and unescape doubled quotes."""
    content = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    trailing = F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return F.when(cell.startswith('"'), F.concat(content, trailing)).otherwise(cell)


def unquote_cell(cell: Column) -> Column:
    """Unquote and trim a `split_cells` cell."""
    return strip_padding(unquote(cell))


def is_missing(value: Column) -> Column:
    """Check whether a trimmed value is null or a missing-value token."""
    return F.coalesce(value, F.lit("")).isin(*MISSING_TOKENS)


def to_number(value: Column) -> Column:
    """Parse a trimmed value as a finite double, or return null.

    The regex rejects values that a plain cast would accept, such as `12d`, `0x1p3` or `Infinity`.
    Adding `0 * number` turns an overflow like `1e999` into NaN and leaves other values unchanged.
    """
    number = F.when(value.rlike(_NUMBER_PATTERN), value.cast("double"))
    return F.nanvl(number + number * 0, F.lit(None))


def cell_number(cell: Column) -> Column:
    """Parse a `split_cells` cell as a number, or return null.

    This runs for every cell of every line. Nearly all are plain decimals, so a fast path casts those directly.
    """
    is_plain_decimal = cell.rlike(rf"^{_PLAIN_DECIMAL_PATTERN}\z")
    return F.when(is_plain_decimal, cell.cast("double")).otherwise(
        to_number(unquote_cell(cell))
    )


def has_at_most_one_non_numeric_cell(line: Column) -> Column:
    """Check that at most one cell in the line is neither a plain decimal nor a missing-value token."""
    return line.rlike(
        rf"^(?:{_PLAIN_CELL_PATTERN},)*+[^,]*+(?:,{_PLAIN_CELL_PATTERN})*+\z"
    )
