"""Text rendering and date-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters besides the separator that force a report field into double quotes.
_SPECIAL = '"\r\n'

# Scientific notation as printed by ``%.Ne``: sign, lead digit, fraction, exponent.
_SCIENTIFIC = r"^(-?)(\d)(?:\.(\d+))?e([+-]\d+)$"

# A 32-bit float needs at most 9 significant digits to round-trip.
_MAX_DIGITS = 9


def float32_scientific(x: Column) -> Column:
    """Shortest ``%.Ne`` rendering of ``x`` as a 32-bit float that reads back as the same float.

    Tries 1 to 9 significant digits and keeps the first that round-trips;
    NaN and infinities give their names.
    """
    f = x.cast("float")
    exact = f.cast("double")
    candidates = [F.format_string(f"%.{p}e", exact) for p in range(_MAX_DIGITS)]
    return F.coalesce(*[F.when(c.cast("float") == f, c) for c in candidates], f.cast("string"))


def scientific_to_plain(sci: Column) -> Column:
    """Lay out ``d.ddde±XX`` in plain notation with at least one digit after the point."""
    sign = F.regexp_extract(sci, _SCIENTIFIC, 1)
    raw_digits = F.concat(F.regexp_extract(sci, _SCIENTIFIC, 2), F.regexp_extract(sci, _SCIENTIFIC, 3))
    stripped = F.regexp_replace(raw_digits, "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    # Digits before the decimal point once the exponent is applied.
    point = F.regexp_extract(sci, _SCIENTIFIC, 4).cast("int") + 1
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    middle = F.concat(F.substring(digits, 1, point), F.lit("."), F.substr(digits, point + 1))
    plain = (F.when(digits == "0", F.lit("0.0"))
             .when(point <= 0, small)
             .when(point >= n, large)
             .otherwise(middle))
    return F.when(sci.rlike(_SCIENTIFIC), F.concat(sign, plain)).otherwise(sci)


def float32_text(x: Column) -> Column:
    """Shortest decimal that reads back as the same 32-bit float.

    At least one digit follows the point and there is never an exponent, so
    13/3 prints as ``4.3333335`` and 4 as ``4.0``.  Inside higher-order
    functions, apply :func:`float32_scientific` and
    :func:`scientific_to_plain` in two steps so the digit search runs once.
    """
    return scientific_to_plain(float32_scientific(x))


def csv_field(x: Column, sep: str = ",") -> Column:
    """Quote a field only when it holds the separator, a double quote, CR or LF."""
    needs = "[" + "".join("\\" + c if c in "\\^]-[" else c for c in sep + _SPECIAL) + "]"
    return (F.when(x.rlike(needs), always_quoted(x))
            .otherwise(x))


def always_quoted(x: Column) -> Column:
    """Wrap in double quotes, doubling inner quotes."""
    return F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))


def year_of(date: Column) -> Column:
    """First four characters of a date string, kept as text; null when shorter."""
    return F.when(F.length(date) >= 4, F.substring(date, 1, 4))


def iso_day(date: Column) -> Column:
    """The date a string names when it is exactly ``YYYY-MM-DD`` and a real day."""
    shaped = date.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, F.try_to_timestamp(date, F.lit("yyyy-MM-dd")).cast("date"))
