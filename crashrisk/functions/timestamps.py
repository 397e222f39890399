"""Parsing of the export's free-text crash date-time.

The export writes crash times in a handful of shapes. ``crash_timestamp``
accepts exactly four of them and returns null for anything else, including
impossible dates and times, so downstream reports never see a guessed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, anchored after trimming surrounding spaces.
SHORT_DATE_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$"  # M/D/YY H:MM, year 20YY
LONG_DATE_TIME_12H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}) ([AaPp][Mm])$"  # MM/DD/YYYY hh:mm AM
SHORT_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"  # M/D/YY, midnight
ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$"  # YYYY-MM-DD HH:MM


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a Column -> Column function).

    Column expressions are trees, so using a sub-expression several times
    copies it; binding it to a lambda variable computes it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def crash_timestamp_parts(c: Column | str) -> Column:
    """Struct (y, m, d, h, mi) for text in an accepted shape, else null.

    One regular-expression test picks the shape; the numbers then come from a
    single split on the separators, shared by every shape, so each row costs
    a few pattern tests and one split. Values are not range-checked here;
    ``crash_timestamp`` rejects impossible ones.
    """

    def from_text(text: Column) -> Column:
        return let(F.split(text, "[-/ :]"), lambda pieces: _shapes(text, pieces))

    return let(F.trim(F.col(c) if isinstance(c, str) else c), from_text)


def _shapes(text: Column, pieces: Column) -> Column:
    def n(i: int) -> Column:
        return F.get(pieces, i).try_cast("int")

    def parts(y: Column, m: Column, d: Column, h: Column, mi: Column) -> Column:
        return F.struct(y.alias("y"), m.alias("m"), d.alias("d"), h.alias("h"), mi.alias("mi"))

    # 12-hour clock: 12 AM is midnight, 12 PM noon; hour 0 or above 12 is invalid.
    hh = n(3)
    pm = F.upper(F.get(pieces, 5)) == F.lit("PM")
    hour_24 = F.when((hh >= 1) & (hh <= 12), F.pmod(hh, F.lit(12)) + F.when(pm, 12).otherwise(0))

    return (
        F.when(text.rlike(SHORT_DATE_TIME), parts(n(2) + 2000, n(0), n(1), n(3), n(4)))
        .when(text.rlike(LONG_DATE_TIME_12H), parts(n(2), n(0), n(1), hour_24, n(4)))
        .when(text.rlike(SHORT_DATE), parts(n(2) + 2000, n(0), n(1), F.lit(0), F.lit(0)))
        .when(text.rlike(ISO_DATE_TIME), parts(n(0), n(1), n(2), n(3), n(4)))
    )


def days_in_month(y: Column, m: Column) -> Column:
    """Days of month ``m`` (1-12) in year ``y``, by the Gregorian leap-year rule."""
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    return (
        F.when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(31))
    )


def crash_timestamp(c: Column | str) -> Column:
    """Wall-clock crash time (timestamp without time zone), or null.

    '12/10/20 11:05' and '12/10/2020 11:05 AM' both give 2020-12-10 11:05:00;
    month or day 0, 31 April, hour 24 or minute 60 give null. Ranges are
    checked with arithmetic before the timestamp is built, so invalid text
    costs no exception handling.
    """

    def build(p: Column) -> Column:
        y, m, d, h, mi = p["y"], p["m"], p["d"], p["h"], p["mi"]
        valid = m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, m)) & h.between(0, 23) & mi.between(0, 59)
        return F.when(F.coalesce(valid, F.lit(False)), F.make_timestamp_ntz(y, m, d, h, mi, F.lit(0)))

    return let(crash_timestamp_parts(c), build)


def utc_micros(wall_clock: Column) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC.

    Put together from the date and the time of day, whole seconds only, so no
    time zone is involved and the session's settings don't matter.
    """
    day = F.unix_date(wall_clock.cast("date")).cast("long")
    return (day * 86_400 + F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60 + F.second(wall_clock)) * 1_000_000


def delay_micros(received: Column, wall_clock: Column) -> Column:
    """``received`` (an instant) minus ``wall_clock`` read as UTC, in microseconds."""
    return F.unix_micros(received) - utc_micros(wall_clock)


def crash_timestamp_sql(col: str) -> str:
    """Reference SQL (DuckDB dialect) for ``crash_timestamp`` of the text column ``col``."""
    s = f"trim({col}, ' ')"

    def g(pattern: str, i: int) -> str:
        return f"TRY_CAST(regexp_extract({s}, '^{pattern[1:-1]}$', {i}) AS INTEGER)"

    def shape(pattern: str, y: str, m: str, d: str, h: str, mi: str) -> str:
        return f"WHEN regexp_full_match({s}, '{pattern[1:-1]}') THEN {{'y': {y}, 'm': {m}, 'd': {d}, 'h': {h}, 'mi': {mi}}}"

    a, b, c, d = SHORT_DATE_TIME, LONG_DATE_TIME_12H, SHORT_DATE, ISO_DATE_TIME
    hh = g(b, 4)
    pm = f"upper(regexp_extract({s}, '^{b[1:-1]}$', 6)) = 'PM'"
    hour_24 = f"CASE WHEN {hh} BETWEEN 1 AND 12 THEN {hh} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END END"
    parts = (
        "CASE "
        + shape(a, f"2000 + {g(a, 3)}", g(a, 1), g(a, 2), g(a, 4), g(a, 5))
        + " "
        + shape(b, g(b, 3), g(b, 1), g(b, 2), hour_24, g(b, 5))
        + " "
        + shape(c, f"2000 + {g(c, 3)}", g(c, 1), g(c, 2), "0", "0")
        + " "
        + shape(d, g(d, 1), g(d, 2), g(d, 3), g(d, 4), g(d, 5))
        + " END"
    )
    p = f"({parts})"
    days = (
        f"CASE WHEN {p}.m IN (4, 6, 9, 11) THEN 30 WHEN {p}.m = 2 THEN "
        f"CASE WHEN ({p}.y % 4 = 0 AND {p}.y % 100 <> 0) OR {p}.y % 400 = 0 THEN 29 ELSE 28 END ELSE 31 END"
    )
    valid = (
        f"{p}.m BETWEEN 1 AND 12 AND {p}.d >= 1 AND {p}.d <= {days} "
        f"AND {p}.h BETWEEN 0 AND 23 AND {p}.mi BETWEEN 0 AND 59"
    )
    return (
        f"CASE WHEN coalesce({valid}, false) THEN "
        f"make_timestamp({p}.y, {p}.m, {p}.d, {p}.h, {p}.mi, 0.0) END"
    )
