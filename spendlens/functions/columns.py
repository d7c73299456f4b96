"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs row-at-a-time in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres, and the radius plus kilometre-to-mile
# factor of the alternative great-circle variant.
EARTH_RADIUS_KM = 6371.0
ALT_EARTH_RADIUS_KM = 6372.8
KM_TO_MILES = 0.62137

# A plain decimal or exponent number, with optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_us_date(col: Column | str) -> Column:
    """Unpadded ``M/d/yyyy`` text (leading zeros allowed) to a date; else null."""
    c = _c(col)
    shaped = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, "M/d/yyyy"))


def parse_padded_us_date(col: Column | str) -> Column:
    """Two-digit month and day, four-digit year (``MM/dd/yyyy``); else null."""
    c = _c(col)
    shaped = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, "MM/dd/yyyy"))


def parse_compact_date(col: Column | str) -> Column:
    """``yyyyMMdd'T'HHmmss`` text to its date; null if malformed or impossible."""
    c = _c(col)
    shaped = c.rlike(r"^[0-9]{8}T[0-9]{6}$")
    return F.when(shaped, F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd'T'HHmmss"))))


def utc_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` date and a ``HH:mm:ss`` time read together as a UTC instant."""
    joined = F.concat_ws(" ", _c(date_text), _c(time_text))
    return parse_utc_timestamp(joined)


def parse_utc_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as an instant (session time zone is UTC)."""
    c = _c(col)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shaped, F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def age_years(dob: Column | str, as_of: str) -> Column:
    """Whole days from the UTC date of ``dob`` to ``as_of``, over 365, truncated."""
    days = F.datediff(F.to_date(F.lit(as_of)), F.to_date(_c(dob)))
    return (days / F.lit(365)).cast("int")


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere; null when any coordinate is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(radius) * F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def parse_number(col: Column | str) -> Column:
    """Text holding a decimal or exponent number (surrounding white space ignored) to double."""
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def capitalize_pieces(col: Column | str, sep: str = " ") -> Column:
    """Upper-case the first character of each ``sep``-separated piece; leave the rest."""
    pieces = F.split(_c(col), sep.replace("\\", "\\\\").replace("|", "\\|").replace(".", "\\."), -1)
    raised = F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(raised, sep)


def title_case(col: Column | str) -> Column:
    """Trimmed text with every space-separated word capitalised, the rest lower case."""
    pieces = F.split(F.trim(_c(col)), " ", -1)
    titled = F.transform(
        pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.array_join(titled, " ")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; null if either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))
