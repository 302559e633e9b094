"""Scalar feature functions.

Each takes and returns a ``Column``, so the whole derivation stays inside one
whole-stage-codegen projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEND_DATE_PATTERN = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def send_date_day(col: Column | str) -> Column:
    """The date of a ``dd-MM-yyyy HH:mm`` text, null unless the whole text is valid.

    One pattern check and one strict date parse per row; an impossible date
    (31-02) or time (24:00, 10:60) gives null.
    """
    c = _c(col)
    hour = F.substring(c, 12, 2).try_cast("int")
    minute = F.substring(c, 15, 2).try_cast("int")
    shape_ok = c.rlike(SEND_DATE_PATTERN) & (hour < 24) & (minute < 60)
    return F.when(shape_ok, F.try_to_date(F.substring(c, 1, 10), "dd-MM-yyyy"))


def send_time(col: Column | str) -> Column:
    """Parse ``dd-MM-yyyy HH:mm`` into a zone-less timestamp; anything else is null.

    Validity means exactly that layout naming a real date and time, so
    ``31-02-2026 10:00``, ``7-3-2026 8:05``, ``NA`` and blanks are all null.
    """
    c = _c(col)
    clock = F.make_dt_interval(F.lit(0), F.substring(c, 12, 2).try_cast("int"),
                               F.substring(c, 15, 2).try_cast("int"), F.lit(0))
    return send_date_day(c).cast("timestamp_ntz") + clock


def send_hour_start(col: Column | str) -> Column:
    """A valid send time text cut to its hour, as a zone-less timestamp."""
    c = _c(col)
    hour = F.make_dt_interval(F.lit(0), F.substring(c, 12, 2).try_cast("int"), F.lit(0), F.lit(0))
    return send_date_day(c).cast("timestamp_ntz") + hour


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one zone-less timestamp to another, whatever the session's time zone."""
    gap = end - start
    return (F.extract(F.lit("DAY"), gap) * 24.0 + F.extract(F.lit("HOUR"), gap) + F.extract(F.lit("MINUTE"), gap) / 60.0
            + F.extract(F.lit("SECOND"), gap).cast("double") / 3600.0)


def send_hour(col: Column | str) -> Column:
    """Hour 0-23 of a valid send time text, else null."""
    c = _c(col)
    return F.when(send_date_day(c).isNotNull(), F.substring(c, 12, 2).cast("int"))


def iso_weekday(col: Column | str) -> Column:
    """ISO weekday of a valid send time text: Monday 1 to Sunday 7."""
    return F.weekday(send_date_day(col)) + 1


def hour_band(hour: Column | str, include_lowest: bool = False) -> Column:
    """Right-closed six-hour bands: (0,6] EM, (6,12] M, (12,18] AN, (18,24] N.

    Hour 0 lies outside the first band and gives null unless ``include_lowest``.
    """
    h = _c(hour)
    lowest = (h >= 0) if include_lowest else (h > 0)
    return (F.when(lowest & (h <= 6), "EM").when((h > 6) & (h <= 12), "M")
            .when((h > 12) & (h <= 18), "AN").when((h > 18) & (h <= 24), "N"))


def contains_any(col: Column | str, needles: Sequence[str]) -> Column:
    """True when the text contains any needle, case-sensitively."""
    c = _c(col)
    out = F.lit(False)
    for needle in needles:
        out = out | c.contains(needle)
    return F.when(c.isNotNull(), out)


def band(col: Column | str, cuts: Sequence[float], labels: Sequence[str], default: str) -> Column:
    """Left-closed bands: below ``cuts[i]`` gives ``labels[i]``; the last label is open-ended.

    Only a null value keeps ``default``.
    """
    c = _c(col)
    out = F.when(c.isNull(), F.lit(default))
    for cut, label in zip(cuts, labels):
        out = out.when(c < cut, F.lit(label))
    return out.otherwise(F.lit(labels[len(cuts)]))


def round_even(col: Column | str, scale: int = 0) -> Column:
    """Round halves to even: 15 and 25 both give 20 at ``scale=-1``."""
    return F.bround(_c(col), scale)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with null for a zero or null denominator."""
    return F.try_divide(_c(num), F.nullif(_c(den), F.lit(0)))


def compound_amount(principal: Column | str, years: Column | str, rate: float = 0.07) -> Column:
    """``P * (1 + r) ^ n``."""
    return _c(principal) * F.pow(F.lit(1.0 + rate), _c(years))


def instalment(principal: Column | str, years: Column | str, rate: float = 0.07,
               formula: str = "annuity") -> Column:
    """Periodic repayment of ``principal`` over ``years`` at yearly ``rate``.

    ``annuity`` is ``P r (1+r)^n / ((1+r)^n - 1)``. ``as_written`` divides by
    ``(1+r)^(n-1)`` instead, which cancels the term and leaves ``P r (1+r)``.
    """
    growth = F.pow(F.lit(1.0 + rate), _c(years))
    top = _c(principal) * F.lit(rate) * growth
    if formula == "annuity":
        return safe_ratio(top, growth - F.lit(1.0))
    if formula == "as_written":
        return safe_ratio(top, F.pow(F.lit(1.0 + rate), _c(years) - F.lit(1.0)))
    raise ValueError(f"unknown instalment formula {formula!r}")


def binarize_label(col: Column | str, positive: str = "Y") -> Column:
    """1 when the value is exactly ``positive``, 0 for anything else, null included."""
    return _c(col).eqNullSafe(F.lit(positive)).cast("int")


def set_where(cond: Column, value, col: Column | str) -> Column:
    """``value`` where ``cond`` holds, else the column; a null condition keeps the column."""
    return F.when(cond, F.lit(value) if not isinstance(value, Column) else value).otherwise(_c(col))


def number_text(col: Column | str) -> Column:
    """A number as text in plain decimal: 360.0 gives '360', 2.5 gives '2.5'."""
    c = _c(col)
    return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))


def value_text(col: Column | str, dtype: str) -> Column:
    """Any value as text; integral numbers without a trailing ``.0``."""
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return number_text(col)
    return _c(col).cast("string")


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A repeatable pseudo-random 64-bit number per row, fixed by ``seed`` and the key."""
    return F.xxhash64(F.lit(int(seed)), *[_c(c) for c in cols])


def powers(col: Column | str, degrees: Sequence[int]) -> list[Column]:
    """``col`` raised to each degree by repeated multiplication (null stays null)."""
    c = _c(col)
    out = []
    for d in degrees:
        p = c
        for _ in range(d - 1):
            p = p * c
        out.append(p)
    return out


def interact(cols: Sequence[Column | str], op: str = "product") -> Column:
    """Product or sum of columns; a null in any input gives null."""
    cs = [_c(c) for c in cols]
    out = cs[0]
    for c in cs[1:]:
        out = out * c if op == "product" else out + c
    return out
