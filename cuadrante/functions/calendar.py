"""Calendar and time-of-day column expressions (all JVM-side)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January first.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
               "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]
# Spanish weekday names, Sunday first (matching dayofweek = 1 for Sunday).
DAY_NAMES = ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]

# A time of day written exactly HH:MM:SS with hour 00-23.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Parts of the day by hour, right-closed: 0-6, 7-12, 13-18, 19-23.
DAY_PARTS = [(6, "Madrugada"), (12, "Mañana"), (18, "Tarde"), (23, "Noche")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month: Column | str) -> Column:
    """Spanish name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month).cast("int"))


def day_name(dow: Column | str) -> Column:
    """Spanish name of a Sunday-first weekday number 1-7."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), _col(dow).cast("int"))


def weekday_monday0(d: Column | str) -> Column:
    """Weekday with Monday = 0 … Sunday = 6."""
    return F.weekday(_col(d))


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.dayofweek(_col(d)).isin(1, 7).cast("int")


def cyclical(x: Column | str, period: float) -> tuple[Column, Column]:
    """sin and cos of 2πx/period."""
    angle = _col(x) * F.lit(2 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_parts(d: Column | str, prefix: str = "") -> dict[str, Column]:
    """Year, month, day, Monday-0 weekday, quarter, ISO week and cyclic
    month/weekday encodings of a date, with the weekend flag."""
    d = _col(d)
    dow = weekday_monday0(d)
    mes_sin, mes_cos = cyclical(F.month(d), 12)
    dow_sin, dow_cos = cyclical(dow, 7)
    return {
        f"{prefix}anio": F.year(d),
        f"{prefix}mes": F.month(d),
        f"{prefix}dia": F.dayofmonth(d),
        f"{prefix}dia_semana": dow,
        f"{prefix}trimestre": F.quarter(d),
        f"{prefix}semana_anio": F.weekofyear(d),
        f"{prefix}mes_sin": mes_sin,
        f"{prefix}mes_cos": mes_cos,
        f"{prefix}dia_semana_sin": dow_sin,
        f"{prefix}dia_semana_cos": dow_cos,
        f"{prefix}es_fin_semana": (dow >= 5).cast("int"),
    }


def parse_hour(t: Column | str) -> Column:
    """Hour of an exact ``HH:MM:SS`` string; anything else gives null."""
    t = _col(t)
    return F.when(t.rlike(TIME_OF_DAY_PATTERN), F.substring(t, 1, 2).cast("int"))


def day_part(hour: Column | str) -> Column:
    """Madrugada, Mañana, Tarde or Noche for an hour; null for null."""
    hour = _col(hour)
    expr = None
    for upper, label in DAY_PARTS:
        cond = hour <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(hour.isNotNull(), expr)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a (year, month)."""
    return F.make_date(_col(year), _col(month), F.lit(1))
