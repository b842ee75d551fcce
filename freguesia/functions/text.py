"""Helpers for trimming whitespace, handling missing-value markers and normalising column names.

The cleaning functions take a column name and build SQL expressions. Every job applies them to many
columns, and composing them with the Column API would take hundreds of JVM calls.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and DataFrame libraries. Matching is case-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _strip_sql(sql_expr: str) -> str:
    # Trimming by character set is slow, so skip it for values that start and end in visible ASCII (nearly all).
    return f"""
        if({sql_expr} BETWEEN '!' AND '~' AND substr(binary({sql_expr}), -1) BETWEEN X'21' AND X'7E',
           {sql_expr}, btrim({sql_expr}, '{WHITE_SPACE}'))
    """


def _missing_to_null_sql(sql_expr: str) -> str:
    return f"if({sql_expr} IN {MISSING_MARKERS}, NULL, {sql_expr})"


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.expr(_strip_sql(quoted(column)))


def missing_to_null(column: str) -> Column:
    """Replace empty strings and exact missing-value markers with null. Values are not trimmed first."""
    return F.expr(_missing_to_null_sql(quoted(column)))


def clean_map_values(column: str) -> Column:
    """Apply :func:`strip` and then :func:`missing_to_null` to the string values of a map column."""
    return F.expr(
        f"transform_values({quoted(column)}, (_, text) -> {_missing_to_null_sql(_strip_sql('text'))})"
    )


def upper_snake(header: Column) -> Column:
    """Convert a column of header names to UPPER_SNAKE case, preserving accented letters."""
    return F.upper(
        F.btrim(F.regexp_replace(header, r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
    )


def upper_snake_name(name: str) -> str:
    """Convert a DataFrame column name to UPPER_SNAKE case, as :func:`upper_snake` does for values."""
    return re.sub(r"[\W_]+", "_", name).strip("_").upper()
