"""Parsing of hand-written date-time text and calendar labels.

Log lines carry date-times such as ``2015-4-21 14:32:21`` or
``2016-06-09 07:05:03``: a four-digit year and one- or two-digit other fields.
Parsing goes through ``try_make_timestamp`` with an explicit UTC zone, so the
result does not depend on the session time zone, impossible dates (30
February, month 13) give null instead of rolling over, and nothing throws.
Month labels come from the parsed month number, not from a zone-dependent
formatter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_DATETIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# English month names, January first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def split_datetime(df: DataFrame, text_col: str, out_col: str = "dt_parts") -> DataFrame:
    """Add ``out_col``: the six digit fields of a well-shaped date-time text, else null.

    The shape test and the split run once per row. They sit in a one-row
    generator, so later filters on the parsed values stay above it instead
    of being pushed below and re-running the text parsing once per reference.
    """
    text = F.col(text_col)
    parts = F.when(text.rlike(LOG_DATETIME_PATTERN), F.split(text, "[- :]"))
    return df.select("*", F.explode_outer(F.array(parts)).alias(out_col))


def datetime_fields(parts: Column) -> Column:
    """Struct of year, month, day, hour, minute, second and the UTC instant.

    ``parts`` is the array from ``split_datetime``. Every field is null unless
    the parts form a real calendar date-time: hours 0-23, minutes and seconds
    0-59, no 30 February, no month 13.
    """
    year, month, day, hour, minute, second = (parts[i].try_cast("int") for i in range(6))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    instant = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    ok = in_range & instant.isNotNull()
    fields = {
        "year": year,
        "month": month,
        "day": day,
        "hour": hour,
        "minute": minute,
        "second": second,
        "instant": instant,
    }
    return F.struct(*[F.when(ok, v).alias(k) for k, v in fields.items()])


def padding_bits(parts: Column) -> Column:
    """Which of month, day, hour, minute and second were written with two digits.

    Bits 16, 8, 4, 2 and 1 in that order. With the parsed instant, these bits
    determine the written text exactly (the year always has four digits).
    """
    weights = [16, 8, 4, 2, 1]
    bits = [F.when(F.length(parts[i + 1]) == 2, F.lit(w)).otherwise(F.lit(0)) for i, w in enumerate(weights)]
    total = bits[0]
    for b in bits[1:]:
        total = total + b
    return total.cast("int")


def packed_time_text(instant: Column, bits: Column) -> Column:
    """One long ordering by instant, then by padding bits: micros x 32 + bits.

    The maximum of this long is a hash-aggregatable stand-in for the maximum
    of (instant, written text); ``unpack_time`` and ``unpack_text`` undo it.
    Four-digit years keep it well inside a signed 64-bit range.
    """
    return F.shiftleft(F.unix_micros(instant), 5).bitwiseOR(bits.cast("bigint"))


def unpack_time(packed: Column) -> Column:
    """The instant packed by ``packed_time_text``."""
    return F.timestamp_micros(F.shiftright(packed, 5))


def unpack_text(packed: Column) -> Column:
    """The written date-time text packed by ``packed_time_text``, from its UTC fields.

    Fields come from the day number and the second of the day, so the result
    does not depend on the session time zone.
    """
    bits = packed.bitwiseAND(F.lit(31))
    seconds = F.unix_seconds(unpack_time(packed))
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    in_day = F.pmod(seconds, F.lit(86400))

    def field(value: Column, bit: int) -> Column:
        text = value.cast("bigint").cast("string")
        return F.when(bits.bitwiseAND(F.lit(bit)) != 0, F.lpad(text, 2, "0")).otherwise(text)

    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("-"),
        field(F.month(day), 16),
        F.lit("-"),
        field(F.dayofmonth(day), 8),
        F.lit(" "),
        field(F.floor(in_day / 3600), 4),
        F.lit(":"),
        field(F.floor(F.pmod(in_day, F.lit(3600)) / 60), 2),
        F.lit(":"),
        field(F.pmod(in_day, F.lit(60)), 1),
    )


def month_name(month_num: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_num)


def month_number(name: Column) -> Column:
    """Month number 1-12 of an English month name; null for anything else."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)
    return F.when(position > 0, position.cast("int"))


def day_label(year: Column, month_num: Column, day: Column) -> Column:
    """Text ``yyyy MonthName dd``, e.g. ``2016 December 31``."""
    return F.format_string("%04d %s %02d", year, month_name(month_num), day)
