"""Column expressions that read the text columns of the raw exports.

Every raw column arrives as text.  These helpers turn that text into typed
values with Spark's own expressions, so they run inside whole-stage codegen
and never leave the JVM.  Text that does not have the expected shape becomes
NULL instead of raising, which keeps a single bad row from failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid text, matched after trimming surrounding spaces.
WHOLE_NUMBER = r"^-?[0-9]+$"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Brazilian currency text: optional minus, R$, optional spaces, digits with
# '.' between thousands and an optional ',' before the decimals.
CURRENCY = r"^(-?)R\$ *([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$"
# Month/day/4-digit-year date part, leading zeros optional.
DATE_PART = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Full moment text: date, 12-hour clock time and AM or PM.
MOMENT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)$"

DATE_PATTERN = "M/d/yyyy"
MOMENT_PATTERN = "M/d/yyyy h:m:s a"

# Exact numbers keep ten decimals, which is more than any export writes.
NUMBER_TYPE = "decimal(38,10)"
MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """BIGINT when the trimmed text is a whole number such as '123' or '0123'."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def whole_int(c: Column | str) -> Column:
    """INT when the trimmed text is a whole number that fits in 32 bits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def decimal_number(c: Column | str) -> Column:
    """Exact number for plain decimal text ('12', '12.5', '-3.40'); else NULL.

    Currency text, comma decimals, 'n/a' and empty text are not numbers.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(NUMBER_TYPE))


def double_number(c: Column | str) -> Column:
    """Plain decimal text as DOUBLE; else NULL."""
    return decimal_number(c).cast("double")


def money(c: Column | str) -> Column:
    """Plain decimal text rounded half up to cents, as DECIMAL(18,2)."""
    return F.round(decimal_number(c), 2).try_cast(MONEY_TYPE)


def float32(c: Column | str) -> Column:
    """Plain decimal text as the nearest 32-bit float."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("float"))


def currency(c: Column | str) -> Column:
    """Brazilian currency text ('R$ 1.234,56', '-R$ 5,00') or plain decimal
    text ('49.9') as DECIMAL(18,2), rounded half up; anything else is NULL."""
    t = F.trim(_col(c))
    sign = F.regexp_extract(t, CURRENCY, 1)
    digits = F.regexp_replace(F.regexp_extract(t, CURRENCY, 2), r"\.", "")
    cents = F.regexp_replace(F.regexp_extract(t, CURRENCY, 4), ",", ".")
    as_currency = F.concat(sign, digits, cents).try_cast(NUMBER_TYPE)
    value = (
        F.when(t.rlike(CURRENCY), as_currency)
        .when(t.rlike(PLAIN_DECIMAL), t.try_cast(NUMBER_TYPE))
    )
    return F.round(value, 2).try_cast(MONEY_TYPE)


def order_date(c: Column | str) -> Column:
    """Calendar date from moment text: the part before the first space read as
    month/day/4-digit year.  Impossible dates and other formats are NULL."""
    head = F.substring_index(_col(c), " ", 1)
    return F.when(head.rlike(DATE_PART), F.try_to_date(head, DATE_PATTERN))


def moment(c: Column | str) -> Column:
    """Timestamp from 'M/d/yyyy h:mm:ss AM|PM' text; other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MOMENT), F.try_to_timestamp(t, F.lit(MOMENT_PATTERN)))


def local_moment(c: Column | str) -> Column:
    """As `moment`, but without a time zone: the clock time exactly as written,
    whatever the session's zone."""
    t = F.trim(_col(c))
    month, day, year, hour, minute, second = (F.split(t, "[/: ]")[i].try_cast("int") for i in range(6))
    on_clock = hour % 12 + F.when(F.endswith(t, F.lit("PM")), F.lit(12)).otherwise(F.lit(0))
    value = F.try_make_timestamp_ntz(year, month, day, on_clock, minute, second.cast("decimal(16,6)"))
    return F.when(t.rlike(MOMENT) & hour.between(1, 12) & (second < 60), value)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from one clock time without a zone to another."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")


def status(c: Column | str) -> Column:
    """Order status trimmed and upper-cased, so ' finished ' reads FINISHED."""
    return F.upper(F.trim(_col(c)))


def is_canceled(c: Column | str) -> Column:
    """True for a canceled status, whatever its case or padding."""
    return F.coalesce(status(c) == F.lit("CANCELED"), F.lit(False))
