"""Date and instant parsing; all instants are handled in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions.text import strip

DAY_FIRST = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _date_from_parts(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def day_first_date(c: Column) -> Column:
    """``D.M.YYYY`` (one or two digits) or ``YYYY-MM-DD``; null unless a real date."""
    s = strip(c)
    dm = _date_from_parts(F.regexp_extract(s, DAY_FIRST, 3), F.regexp_extract(s, DAY_FIRST, 2),
                          F.regexp_extract(s, DAY_FIRST, 1))
    iso = _date_from_parts(F.regexp_extract(s, ISO_DATE, 1), F.regexp_extract(s, ISO_DATE, 2),
                           F.regexp_extract(s, ISO_DATE, 3))
    return F.when(s.rlike(DAY_FIRST), dm).when(s.rlike(ISO_DATE), iso)


# Date, 'T' or a space, time, optional fraction, optional 'Z' or +HH:MM offset.
INSTANT = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
           r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def utc_instant(c: Column) -> Column:
    """Parse a measurement instant to a UTC timestamp; text without offset is UTC.

    Anything that is not of the accepted shape, or names an impossible date or
    time, gives null (second 60 is the next minute's 0, as in make_timestamp).
    The result does not depend on the session time zone.  One regular
    expression checks the shape; the parts then sit at fixed positions (date
    and time in the first 19 characters, then an optional fraction and an
    optional zone), so they are cut out with substrings and combined in
    integer microseconds, without resolving a time zone per row.
    """
    s = strip(c)

    def part(text, pos, length):
        return F.substring(text, pos, length).try_cast("int")

    rest = s.substr(F.lit(20), F.lit(1_000_000))  # after the seconds
    n = F.length(rest)
    zone_len = (F.when(rest.endswith("Z"), F.lit(1))
                .when((n >= 6) & F.substring(rest, -6, 1).isin("+", "-"), F.lit(6))
                .otherwise(F.lit(0)))
    digits = rest.substr(F.lit(2), n - zone_len - 1)  # the fraction's digits, if any
    micro = F.when(n - zone_len > 1, F.rpad(F.substring(digits, 1, 6), 6, "0").try_cast("int")).otherwise(F.lit(0))
    year, month, day = part(s, 1, 4), part(s, 6, 2), part(s, 9, 2)
    hour, minute, second = part(s, 12, 2), part(s, 15, 2), part(s, 18, 2)
    zone = F.substring(rest, -6, 6)
    zone_hours, zone_minutes = part(zone, 2, 2), part(zone, 5, 2)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(zone_len == 6, sign * (zone_hours * 60 + zone_minutes)).otherwise(F.lit(0))

    month_ok = month.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.when(month_ok, F.make_date(year, month, F.lit(1)))))
    date_ok = month_ok & day.between(1, last_day)
    time_ok = (hour.between(0, 23) & minute.between(0, 59)
               & ((second <= 59) | ((second == 60) & (micro == 0))))
    zone_ok = (zone_len < 6) | ((zone_hours <= 18) & (zone_minutes <= 59))
    valid = s.rlike(INSTANT) & date_ok & time_ok & zone_ok
    micros = (F.unix_date(F.make_date(year, month, day)).cast("long") * F.lit(86_400_000_000)
              + ((hour * 60 + minute - offset_minutes) * 60 + second).cast("long") * F.lit(1_000_000)
              + micro.cast("long"))
    return F.when(valid, F.timestamp_micros(micros))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def monday_zero_weekday(d: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(d).cast("int")
