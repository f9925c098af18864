"""Column expressions that parse the text fields of raw records and the inventory.

All are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after the comma has become a point: optional sign, digits
# with at most one point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"
HOUR_PATTERN = r"^[0-9]{1,2}$"
DMS_PATTERN = r"^([0-9]+)([0-9]{2})([0-9]{2})([A-Za-z])$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Marker the network writes when an extreme was reached several times a day.
SEVERAL_TIMES = "varias"
# Trace and accumulated precipitation markers, compared trimmed and lower case.
TRACE = "ip"
ACCUMULATED = "acum"
# Gust direction codes: no data, and variable direction.
DIR_NO_DATA = 88
DIR_VARIABLE = 99

# Alternative province spellings and their canonical names.
PROVINCE_ALIASES = {
    "ILLES BALEARS": "BALEARES",
    "STA. CRUZ DE TENERIFE": "SANTA CRUZ DE TENERIFE",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around text fields: blank, tab, line feed, vertical tab,
# form feed and carriage return (the characters of the regular-expression class \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c) -> Column:
    """Remove surrounding white space (not only blanks), without a regular expression."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


DIGITS = "0123456789"


def only_chars(t: Column, allowed: str, rest: str = "") -> Column:
    """True when removing every character of ``allowed`` from ``t`` leaves exactly ``rest``."""
    return F.translate(t, allowed, "") == F.lit(rest)


def decimal_comma(c) -> Column:
    """Decimal-comma text to double; junk, empty text and 'nan' give null.

    Accepts exactly ``DECIMAL_PATTERN``: text made only of digits, signs and
    points that parses as a number has no exponent, suffix or special name, so
    the parse succeeds just for an optional sign and digits with at most one
    point. Checking the characters avoids a regular expression per value.
    """
    s = F.translate(strip_space(c), ",", ".")
    return F.when(only_chars(s, DIGITS + "+-."), s.try_cast("double"))


def flag(cond: Column) -> Column:
    """A 0/1 byte flag that is 0, never null, when the condition is unknown."""
    return F.coalesce(cond, F.lit(False)).cast("tinyint")


def precipitation(c) -> tuple[Column, Column, Column]:
    """(precip, trace flag, accumulated flag) of a precipitation text field."""
    t = F.lower(strip_space(c))
    is_trace = t == F.lit(TRACE)
    is_acc = t == F.lit(ACCUMULATED)
    value = F.when(is_trace, F.lit(0.0)).when(is_acc, F.lit(None).cast("double")).otherwise(decimal_comma(c))
    return value, flag(is_trace), flag(is_acc)


def several_times(c) -> Column:
    return flag(F.lower(strip_space(c)) == F.lit(SEVERAL_TIMES))


def clock_minutes(c) -> Column:
    """'HH:MM' from 00:00 to 23:59 to minutes after midnight; anything else null.

    Matches ``CLOCK_PATTERN`` without a regular expression: four or five
    characters, all digits but one colon, and that colon third from the end.
    """
    t = strip_space(c)
    shaped = F.length(t).isin(4, 5) & (F.substring(t, -3, 1) == ":") & only_chars(t, DIGITS, ":")
    hh = F.substring_index(t, ":", 1).try_cast("int")
    mm = F.substring(t, -2, 2).try_cast("int")
    return F.when(shaped & (hh <= 23) & (mm <= 59), hh * 60 + mm)


def hour_minutes(c) -> Column:
    """Whole hour 'HH' from 0 to 24 to minutes after midnight ('24' is 1440)."""
    t = strip_space(c)
    hh = t.try_cast("int")
    return F.when(t.rlike(HOUR_PATTERN) & (hh <= 24), hh * 60)


def dms_degrees(c) -> Column:
    """'DDMMSSH' (degrees of any width) to signed decimal degrees; malformed text gives null."""
    t = _col(c)
    d = F.regexp_extract(t, DMS_PATTERN, 1).try_cast("double")
    m = F.regexp_extract(t, DMS_PATTERN, 2).try_cast("double")
    s = F.regexp_extract(t, DMS_PATTERN, 3).try_cast("double")
    h = F.regexp_extract(t, DMS_PATTERN, 4)
    value = d + m / 60.0 + s / 3600.0
    return F.when(t.rlike(DMS_PATTERN), F.when(h.isin("N", "E"), value).otherwise(-value))


def wind_direction(c) -> tuple[Column, Column]:
    """(direction in tens of degrees, variable flag); 88 and 99 give null."""
    v = decimal_comma(c)
    return F.when(~v.isin(DIR_NO_DATA, DIR_VARIABLE), v), flag(v == DIR_VARIABLE)


def strict_date(c) -> Column:
    """'YYYY-MM-DD' to a date. Any other text stops the job with an error."""
    t = _col(c)
    d = F.try_to_date(t, "yyyy-MM-dd")
    return F.when(t.rlike(DATE_PATTERN) & d.isNotNull(), d).otherwise(
        F.raise_error(F.concat(F.lit("invalid record date: "), F.coalesce(t, F.lit("NULL"))))
    )


def canonical_province(c) -> Column:
    """Exact-match mapping of alternative province spellings; all else unchanged."""
    out = _col(c)
    expr = None
    for alias, name in PROVINCE_ALIASES.items():
        expr = (F.when(out == alias, F.lit(name)) if expr is None else expr.when(out == alias, F.lit(name)))
    return expr.otherwise(out)


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that it can never compare as extreme."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
