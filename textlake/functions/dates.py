"""Publication dates: rewrite free-text dates to ``yyyy-MM-dd HH:mm:ss``.

Accepted forms (the whole trimmed text must match one):

* ``2026-03-05T10:46:45Z`` or with a ``+hh:mm`` / ``-hh:mm`` offset
* ``2026-03-05 10:46:45``
* ``March 5, 2026 9:05:03 AM`` (full month name, 12-hour clock)
* ``Mar 05, 2026 16:20 IST`` (three-letter month, seconds 00)
* ``05/03/2026`` (day/month/year, time 00:00:00)

A zone or offset is dropped, not converted.  Month names ignore case.
Anything else (including impossible dates) becomes ``""``; null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlake.functions.text import col_, strip_ws

MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]

ISO_ZONED = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:Z|[+-]\d{2}:\d{2})$"
ISO_PLAIN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
LONG_MONTH = r"^(?i:(" + "|".join(MONTHS) + r")) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$"
SHORT_MONTH = r"^(?i:(" + "|".join(m[:3] for m in MONTHS) + r")) (\d{1,2}), (\d{4}) (\d{2}):(\d{2}) IST$"
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4})$"


def _month_number(name: Column, length: int | None = None) -> Column:
    names = [m if length is None else m[:length] for m in MONTHS]
    lookup = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(i + 1) for i in range(12)]))
    return F.try_element_at(lookup, F.lower(name))


def _canonical(y, mo, d, h, mi, s) -> Column:
    def pad(c, n=2):
        return F.lpad(c.cast("string"), n, "0")

    text = F.concat(pad(y, 4), F.lit("-"), pad(mo), F.lit("-"), pad(d), F.lit(" "),
                    pad(h), F.lit(":"), pad(mi), F.lit(":"), pad(s))
    valid = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(valid, text)


def normalise_date(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` for a readable date, ``""`` otherwise, null for null."""
    raw = col_(c)
    t = strip_ws(raw)

    def g(pattern, i):
        return F.regexp_extract(t, pattern, i)

    def as_int(x):
        return x.cast("int")

    iso_z = _canonical(g(ISO_ZONED, 1), g(ISO_ZONED, 2), g(ISO_ZONED, 3), g(ISO_ZONED, 4), g(ISO_ZONED, 5),
                       g(ISO_ZONED, 6))
    iso_p = _canonical(g(ISO_PLAIN, 1), g(ISO_PLAIN, 2), g(ISO_PLAIN, 3), g(ISO_PLAIN, 4), g(ISO_PLAIN, 5),
                       g(ISO_PLAIN, 6))
    h12 = as_int(g(LONG_MONTH, 4))
    pm = F.upper(g(LONG_MONTH, 7)) == "PM"
    h24 = F.when((h12 < 1) | (h12 > 12), F.lit(None)).otherwise((h12 % 12) + F.when(pm, 12).otherwise(0))
    long_m = _canonical(g(LONG_MONTH, 3), _month_number(g(LONG_MONTH, 1)), as_int(g(LONG_MONTH, 2)), h24,
                        g(LONG_MONTH, 5), g(LONG_MONTH, 6))
    short_m = _canonical(g(SHORT_MONTH, 3), _month_number(g(SHORT_MONTH, 1), 3), as_int(g(SHORT_MONTH, 2)),
                         g(SHORT_MONTH, 4), g(SHORT_MONTH, 5), F.lit("00"))
    day_first = _canonical(g(DAY_FIRST, 3), g(DAY_FIRST, 2), g(DAY_FIRST, 1), F.lit("00"), F.lit("00"), F.lit("00"))
    parsed = (
        F.when(t.rlike(ISO_ZONED), iso_z)
        .when(t.rlike(ISO_PLAIN), iso_p)
        .when(t.rlike(LONG_MONTH), long_m)
        .when(t.rlike(SHORT_MONTH), short_m)
        .when(t.rlike(DAY_FIRST), day_first)
    )
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(raw == "", F.lit("")).otherwise(
        F.coalesce(parsed, F.lit(""))
    )
