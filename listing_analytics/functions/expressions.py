"""Column expressions: exact rounding, percentages, classifications and dates.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation.

Rounding is half away from zero on the decimal value.  Doubles are cast to
``decimal(38,9)`` before rounding (a cast of the double's shortest decimal
form), and means are taken over decimals so that they do not depend on the
order in which partitions are summed.  Ratios of counts are rounded with
integer arithmetic, which is exact for any count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "DECIMAL",
    "CORE_CITY",
    "PROVINCE",
    "TOWN_KIND",
    "ACTIVITY_BANDS",
    "MONTH_NAMES",
    "ROOM_CLASSES",
    "round_half_up",
    "exact_mean",
    "round_ratio",
    "percent",
    "price_per_sqm",
    "region",
    "activity_category",
    "activity_order",
    "is_studio",
    "is_first_floor",
    "is_last_floor",
    "room_class",
    "floor_position",
    "area_class",
    "balcony_class",
    "month_start",
    "month_name",
    "removal_time",
    "removal_date",
    "year_range_filter",
    "normalized_name",
    "as_date",
]

# Decimal type used for exact means and rounding.
DECIMAL = "decimal(38,9)"

# Region labels: the core city by its exact stored name, every other settlement is the province.
CORE_CITY = "Санкт-Петербург"
PROVINCE = "ЛенОбл"

# Settlement kind that counts as a town.
TOWN_KIND = "город"

# Time-on-market bands in report order; the last one is for still-active listings.
ACTIVITY_BANDS = ["1-30 days", "31-90 days", "91-180 days", "181+ days", "non category"]

# Russian month names, January to December.
MONTH_NAMES = [
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
]

# Housing classes by room count.
ROOM_CLASSES = ["studio", "1", "2", "3+", "unknown"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value, digits: int) -> Column:
    """Rounds half away from zero to ``digits`` places on the decimal value; returns double."""
    return F.round(_col(value).cast(DECIMAL), digits).cast("double")


def exact_mean(value) -> Column:
    """NULL-skipping mean taken over ``decimal(38,9)`` values (exact, order independent)."""
    return F.avg(_col(value).cast(DECIMAL))


def round_ratio(numerator, denominator, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, computed exactly on integers.

    Both arguments are integral columns (counts, or values already rounded to
    whole units).  The result is NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10**digits
    top = F.abs(n) * F.lit(2 * scale).cast("decimal(38,0)") + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    magnitude = ((top - top % bottom) / bottom).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * magnitude).cast("double") / F.lit(float(scale)))


def percent(count, total, digits: int = 2) -> Column:
    """``count * 100 / total`` rounded exactly; NULL when ``total`` is 0."""
    return round_ratio(_col(count).cast("long") * 100, total, digits)


def price_per_sqm(price="last_price", area="total_area") -> Column:
    """Price per square metre; NULL when either input is NULL or the area is 0."""
    return F.try_divide(_col(price), _col(area))


def region(city="city") -> Column:
    """The core city for its exact stored name, otherwise the province (NULL names too)."""
    return F.when(_col(city) == F.lit(CORE_CITY), F.lit(CORE_CITY)).otherwise(F.lit(PROVINCE))


def activity_category(days="days_exposition") -> Column:
    """Time-on-market band with inclusive bounds; values between or below bands are '181+ days'."""
    d = _col(days)
    return (
        F.when(d.isNull(), F.lit("non category"))
        .when(d.between(1, 30), F.lit("1-30 days"))
        .when(d.between(31, 90), F.lit("31-90 days"))
        .when(d.between(91, 180), F.lit("91-180 days"))
        .otherwise(F.lit("181+ days"))
    )


def activity_order(category="activity_category") -> Column:
    """Position of a band in report order (1 to 5)."""
    c = _col(category)
    expr = None
    for position, band in enumerate(ACTIVITY_BANDS, start=1):
        expr = (F.when(c == band, position) if expr is None else expr.when(c == band, position))
    return expr.otherwise(len(ACTIVITY_BANDS) + 1)


def is_studio(rooms="rooms") -> Column:
    return F.when(_col(rooms) == 0, 1).otherwise(0)


def is_first_floor(floor="floor") -> Column:
    return F.when(_col(floor) == 1, 1).otherwise(0)


def is_last_floor(floor="floor", floors_total="floors_total") -> Column:
    return F.when(_col(floor) == _col(floors_total), 1).otherwise(0)


def room_class(rooms="rooms") -> Column:
    r = _col(rooms)
    return (
        F.when(r == 0, F.lit("studio"))
        .when(r == 1, F.lit("1"))
        .when(r == 2, F.lit("2"))
        .when(r >= 3, F.lit("3+"))
        .otherwise(F.lit("unknown"))
    )


def floor_position(floor="floor", floors_total="floors_total") -> Column:
    f, t = _col(floor), _col(floors_total)
    return (
        F.when(f == 1, F.lit("first"))
        .when(f == t, F.lit("last"))
        .when(f.isNotNull() & t.isNotNull(), F.lit("middle"))
        .otherwise(F.lit("unknown"))
    )


def area_class(area="total_area", limit: float = 55) -> Column:
    return F.when(_col(area) <= limit, F.lit(f"up to {limit:g}")).otherwise(F.lit(f"over {limit:g}"))


def balcony_class(balcony="balcony") -> Column:
    b = _col(balcony)
    return F.when(b >= 1, F.lit("yes")).when(b == 0, F.lit("no")).otherwise(F.lit("unknown"))


def month_start(date) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date).cast("date"), "month")


def month_name(month_num) -> Column:
    """Russian month name for 1-12, NULL for anything else."""
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(number).cast("long"), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(month_num).cast("long"))


def removal_time(start="first_day_exposition", days="days_exposition") -> Column:
    """Publication date at midnight plus ``days`` days (fractions are part days); zone-free."""
    return _col(start).cast("timestamp_ntz") + _col(days) * F.expr("INTERVAL '1' DAY")


def removal_date(start="first_day_exposition", days="days_exposition") -> Column:
    """Calendar date of the removal time: the publication date plus whole days, rounded down."""
    return F.date_add(_col(start), F.floor(_col(days)).cast("int"))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return _dt.date.fromisoformat(text)


def year_range_filter(date, first_year: int, last_year: int) -> Column:
    """Years ``first_year`` to ``last_year`` inclusive, written as a pushable date range."""
    return (_col(date) >= F.lit(_dt.date(first_year, 1, 1))) & (
        _col(date) < F.lit(_dt.date(last_year + 1, 1, 1))
    )


def normalized_name(name="city") -> Column:
    """Settlement name with outer white space removed, inner runs made one space,
    lower-cased and with ё written as е."""
    trimmed = F.regexp_replace(_col(name), r"^\s+|\s+$", "")
    single = F.regexp_replace(trimmed, r"\s+", " ")
    return F.translate(F.lower(single), "ё", "е")
