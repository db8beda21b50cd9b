"""Parsing of the text values that landed files carry: verbose dates, money, costs,
integers, missing-value tokens and the order-line key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"

# Full English month names in calendar order; a verbose date must use one of them.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Field values read as missing (pandas' default list of missing-value markers).
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

_VERBOSE = "(?i)^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}$"

# Characters trimmed from both ends of a value.
WHITE_SPACE = " \t\n\r\f\u000b\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, no-break)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_verbose_date(c: Column | str) -> Column:
    """'Friday, August 25, 2017' or 'August 25, 2017' -> date; anything else -> null.

    A leading weekday ('letters, ') is dropped without being checked. The month must be
    a full English name in any case, the day one or two digits, the year four digits,
    and together they must name a real date ('February 30, 2021' is null). The shape
    is checked by one pattern; Spark's strict, case-insensitive date parser does the
    rest.
    """
    rest = F.regexp_replace(strip_space(c), r"^[A-Za-z]+, ", "")
    return F.when(rest.rlike(_VERBOSE), F.try_to_date(rest, "MMMM d, yyyy"))


def clean_currency(c: Column | str, dtype: str = MONEY) -> Column:
    """Signed money text ('$1,234.56', ' -$35.00 ') -> exact decimal, else null.

    White space is trimmed, every '$' and ',' removed, and the rest must be an optional
    '-', digits, and optionally '.' plus digits.
    """
    body = F.translate(strip_space(c), "$,", "")
    return F.when(body.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), body.try_cast(dtype))


def extract_numeric(c: Column | str, dtype: str = MONEY) -> Column:
    """Keep only digits and dots, then read a decimal; the sign is lost ('-$30' -> 30).

    Null when nothing numeric is left ('NaN', 'NA', blank) or more than one dot remains.
    """
    body = F.regexp_replace(_col(c), r"[^0-9.]", "")
    ok = body.rlike(r"^[0-9]*\.?[0-9]*$") & body.rlike(r"[0-9]")
    return F.when(ok, body.try_cast(dtype))


def integer_text(c: Column | str, dtype: str = "int") -> Column:
    """Trimmed optional '-' and digits -> integer; anything else (or overflow) -> null."""
    body = strip_space(c)
    return F.when(body.rlike(r"^-?[0-9]+$"), body.try_cast(dtype))


def null_if_token(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null when the whole value is one of the missing-value tokens (exact match)."""
    col = _col(c)
    return F.when(~col.isin(NULL_TOKENS if tokens is None else tokens), col)


def sales_order_key(order: Column | str = "SalesOrderNumber",
                    product: Column | str = "ProductKey") -> Column:
    """Order-line key 'order.product'; a null part counts as empty text, so never null."""
    return F.concat(F.coalesce(_col(order), F.lit("")), F.lit("."),
                    F.coalesce(_col(product), F.lit("")))
