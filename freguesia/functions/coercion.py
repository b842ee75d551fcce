"""Safe type coercion for cleaned strings: invalid values become null instead of failing the job.

Each function takes a column name and matches the accepted formats explicitly, because Spark's casts are
too permissive (``2024`` as a date, non-ASCII digits). Results do not depend on ANSI mode or on
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freguesia.functions.text import quoted

MONEY_TYPE = "decimal(18,2)"
TIER_TYPE = "decimal(6,0)"

# Years outside this range are placeholders or typos. The range also limits any table with
# one row per day to about 213,000 rows.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_ISO_DATE = r"^\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?+\z"
_DAY_FIRST_DATE = r"^(\d\d?)/(\d\d?)/(\d{4})\z"
_PLAIN_NUMBER = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)\z"
_EXPONENT_NUMBER = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)[eE][+-]?\d+\z"
_DECIMAL_POINT_AMOUNT = r"^-?\d++(?:\.\d\d?)?\z"
_DECIMAL_COMMA_AMOUNT = r"^-?(?:\d{1,3}(?:\.\d{3})++|\d++),\d\d?\z"


def _iso_date_sql(col_sql: str) -> str:
    year_range_sql = f"BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}-99'"
    return f"""
        CASE
            WHEN {col_sql} RLIKE r'{_ISO_DATE}' AND {col_sql} {year_range_sql} THEN {col_sql}
            WHEN {col_sql} RLIKE r'{_DAY_FIRST_DATE}' AND substr({col_sql}, -4) {year_range_sql}
            THEN regexp_replace({col_sql}, r'{_DAY_FIRST_DATE}', '$3-$2-$1')
        END
    """


def to_timestamp(column: str) -> Column:
    """Parse ``YYYY-MM-DD`` with optional ``HH:MM:SS``, or day-first ``D/M/YYYY``; time defaults to midnight."""
    return F.expr(_iso_date_sql(quoted(column))).try_cast("timestamp_ntz")


def to_date(column: str) -> Column:
    """Parse the same formats as :func:`to_timestamp`, discarding the time of day."""
    return F.expr(_iso_date_sql(quoted(column))).try_cast("date")


def _decimal_cast_sql(col_sql: str, decimal_type: str) -> str:
    # An exponent such as 1e-999999999 would make the decimal cast allocate a huge number, so
    # check the magnitude as a double first.
    return f"""
        try_cast(CASE
            WHEN {col_sql} RLIKE r'{_PLAIN_NUMBER}' THEN {col_sql}
            WHEN {col_sql} NOT RLIKE r'{_EXPONENT_NUMBER}' THEN NULL
            WHEN abs(try_cast({col_sql} AS double)) < 1e-40 THEN '0'
            WHEN abs(try_cast({col_sql} AS double)) < 1e40 THEN {col_sql}
        END AS {decimal_type})
    """


def to_money(column: str) -> Column:
    """Parse a number in decimal-point or scientific notation, rounding half away from zero to cents."""
    return F.expr(_decimal_cast_sql(quoted(column), MONEY_TYPE))


def to_local_money(column: str) -> Column:
    """Parse an amount in Brazilian spreadsheet format: ``R$ 12.50``, ``1.250,00``, or ``(40.00)`` for -40.

    Three digits after the last separator are ambiguous (thousands or a fraction), so the result is null.
    """
    signed_amount = F.regexp_replace(F.col(quoted(column)), r"^\((.*)\)\z", "-$1")
    amount = F.regexp_replace(signed_amount, r"^(-?)R\$\h*", "$1")
    normalised_amount = F.translate(amount, ",.", ".")
    return (
        F.when(amount.rlike(_DECIMAL_POINT_AMOUNT), amount)
        .when(amount.rlike(_DECIMAL_COMMA_AMOUNT), normalised_amount)
        .try_cast(MONEY_TYPE)
    )


def to_tier(column: str) -> Column:
    """Parse the same formats as :func:`to_money`, rounding to a whole number."""
    return F.expr(_decimal_cast_sql(quoted(column), TIER_TYPE))


def to_id(column: str) -> Column:
    """Parse an exact integer that fits in 64 bits: ``12``, ``0012``, ``12.0``, ``1.2e1``."""
    col_sql = quoted(column)
    decimal_sql = _decimal_cast_sql(col_sql, "decimal(38,19)")
    # Rounding to 19 decimal places could hide a fractional part, so also count the significant digits.
    digit_count_sql = (
        rf"length(btrim(regexp_replace({col_sql}, r'[eE].*|\D', ''), '0'))"
    )
    return F.expr(rf"""
        CASE
            WHEN {col_sql} RLIKE r'^\d++\z' THEN try_cast({col_sql} AS bigint)
            WHEN {decimal_sql} % 1 = 0 AND {digit_count_sql} <= if({decimal_sql} = 0, 0, 19) THEN try_cast({decimal_sql} AS bigint)
        END
    """)
