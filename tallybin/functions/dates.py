"""Date filters and conversions between dates and indices on the shared calendar."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybin.functions.columns import column
from tallybin.settings import Calendar


def in_period(day: Column | str, period: tuple[date, date]) -> Column:
    """Check whether `day` falls within `period`, inclusive of both bounds."""
    return column(day).between(*period)


def each_window(day: Column | str, windows: Mapping[str, tuple[date, date]]) -> Column:
    """Explode the names of the windows containing `day`. Intended for a few windows, which may overlap."""
    return F.explode(
        F.array_compact(
            F.array(
                [F.when(in_period(day, span), name) for name, span in windows.items()]
            )
        )
    )


def in_dates(day: str, days: Iterable[date]) -> Column:
    """Check whether column `day` is in `days`, using a predicate that allows partition and row group pruning."""
    date_literals = ", ".join(f"DATE '{value}'" for value in sorted(days))
    return F.expr(f"{day} IN ({date_literals})") if date_literals else F.lit(False)


def month_of(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_index(day: Column | str, calendar: Calendar) -> Column:
    start = calendar.history_start
    return (F.year(day) - start.year) * 12 + F.month(day) - start.month


def month_start(index: Column | str, calendar: Calendar) -> Column:
    return F.add_months(F.lit(calendar.month_start(0)), column(index))


def week_index(day: Column | str, calendar: Calendar) -> Column:
    return F.floor(F.datediff(day, F.lit(calendar.first_monday)) / 7).cast("int")


def week_start(index: Column | str, calendar: Calendar) -> Column:
    return F.date_add(F.lit(calendar.first_monday), column(index) * 7)


def week_origin(index: Column | str, calendar: Calendar) -> Column:
    """Return a week's forecast origin: its Monday, or the go-live date for the go-live week."""
    index = column(index)
    return F.when(index == calendar.go_live_week, calendar.go_live).otherwise(
        week_start(index, calendar)
    )


def next_origin(day: Column | str, calendar: Calendar) -> Column:
    """Return the first forecast origin on or after `day`, starting from go-live."""
    monday = F.next_day(F.date_sub(day, 1), "Mon")
    return F.when(column(day) <= calendar.go_live, calendar.go_live).otherwise(monday)


def explode_dates(
    days: Iterable[date], where: Callable[[Column], Column] | None = None
) -> Column:
    """Explode a short list of fixed dates into one row per date, optionally filtered by `where`."""
    date_array = F.split(F.lit(",".join(day.isoformat() for day in days)), ",").cast(
        "array<date>"
    )
    return F.explode(F.filter(date_array, where) if where else date_array)
