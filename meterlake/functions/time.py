"""Calendar parts, text labels and parsing of timestamp text.

Timestamps carry no zone (``timestamp_ntz``), so no session zone ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message time text: date, a space or 'T', time, and an optional fraction of 1 to 6 digits.
MESSAGE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The start of the hour of a zone-less timestamp, built from its own parts (no zone involved).

    ``date_trunc`` would return a zoned timestamp and move hours that fall into a daylight-saving
    gap of the session's zone.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, 'Monday' ... 'Sunday' (formatted from the date, so zone-free)."""
    return F.date_format(F.to_date(_col(ts)), "EEEE")


def is_weekend(ts: Column | str) -> Column:
    """1 for Saturday and Sunday (``weekday`` numbers Monday as 0)."""
    return (F.weekday(_col(ts)) >= 5).cast("int")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day_of_month": F.dayofmonth(t),
        "month": F.month(t),
        "year": F.year(t),
        "date": F.to_date(t),
        "weekday": weekday_name(t),
        "is_weekend": is_weekend(t),
    }


# Text labels are assembled from the timestamp's own parts: formatting a zone-less timestamp
# directly would pass through the session zone and shift times inside daylight-saving gaps.


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def month_key(ts: Column | str) -> Column:
    return F.date_format(F.to_date(_col(ts)), "yyyy-MM")


def clock_label(ts: Column | str) -> Column:
    t = _col(ts)
    return F.concat(_two(F.hour(t)), F.lit(":"), _two(F.minute(t)))


def hour_label(ts: Column | str) -> Column:
    return F.concat(F.hour(_col(ts)).cast("string"), F.lit(":00"))


def second_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with any fraction cut off."""
    t = _col(ts)
    return F.concat(F.date_format(F.to_date(t), "yyyy-MM-dd"), F.lit(" "), _two(F.hour(t)), F.lit(":"),
                    _two(F.minute(t)), F.lit(":"), _two(F.second(t)))


def micros_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    t = _col(ts)
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000
    return F.concat(second_text(t), F.lit("."), F.lpad(micros.cast("string"), 6, "0"))


def parse_message_time(text: Column | str) -> Column:
    """Message time text to ``timestamp_ntz``; null when the text is not an accepted time.

    The shape is checked first, then the parts go to ``try_make_timestamp_ntz``, which rejects
    impossible calendar values (30 February, hour 25) with null. No time zone is involved at any
    step, so the result does not depend on the session's zone or its daylight-saving gaps.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, MESSAGE_TIME_PATTERN, i).cast("int")

    fraction = F.rpad(F.regexp_extract(t, MESSAGE_TIME_PATTERN, 7), 6, "0")
    seconds = F.concat(F.regexp_extract(t, MESSAGE_TIME_PATTERN, 6), F.lit("."), fraction).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    return F.when(t.rlike(MESSAGE_TIME_PATTERN), built)


def strict_message_time(text: Column | str) -> Column:
    """As :func:`parse_message_time`, but the query fails on the first text not accepted."""
    t = _col(text)
    parsed = parse_message_time(t)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable message time: "), F.coalesce(t, F.lit("<null>")))),
    ).otherwise(parsed).cast("timestamp_ntz")


def text_piece_int(text: Column | str, pos: int, length: int) -> Column:
    """Characters ``pos``..``pos+length-1`` of the text as an integer; null when not a whole number."""
    piece = F.substring(_col(text), pos, length)
    return F.when(piece.rlike(r"^[0-9]+$"), piece.try_cast("int"))
