"""Typing of history text, result recoding and UTC time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens import schema as S


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def text_to_long(c: Column, name: str) -> Column:
    """History text to bigint.

    Empty text and NULL give NULL.  A number written with a fraction (pandas
    writes gappy integer columns as ``3.0``) is rounded half away from zero
    through ``decimal(38,0)``.  Text that is not a number stops the job.
    """
    # The parse appears once: only a NULL result looks at why (empty text or not a number).
    return F.coalesce(payload_long(c), F.when(c.isNotNull() & (c != ""), _fail(f"non-numeric text in column {name}")))


def text_to_double(c: Column, name: str) -> Column:
    """History text to double; empty text and NULL give NULL, other non-numbers fail."""
    return F.coalesce(payload_double(c),
                      F.when(c.isNotNull() & (c != ""), _fail(f"non-numeric text in column {name}")))


def checked_text(c: Column, name: str, limit: int | None) -> Column:
    """Text kept as is, but longer than the warehouse column allows stops the job."""
    if limit is None:
        return c
    return F.when(F.length(c) > limit, _fail(f"text longer than {limit} in column {name}")).otherwise(c)


def typed_field(c: Column, name: str, check_length: bool = True) -> Column:
    """Type one stored history column by the field's declared type."""
    if name in S.TEXT_FIELDS:
        return checked_text(c, name, S.TEXT_LIMITS.get(name) if check_length else None)
    if name in S.DOUBLE_FIELDS:
        return text_to_double(c, name)
    return text_to_long(c, name)


def payload_long(c: Column) -> Column:
    """Text of a number to bigint, a fraction rounded half away from zero; anything else is NULL.

    Whole numbers take the direct integer parse; only text with a fraction or
    an exponent goes through ``decimal(38,0)``.
    """
    return F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,0)").try_cast("bigint"))


def payload_double(c: Column) -> Column:
    """Text of a decimal number to double; anything else, ``NaN`` and ``7.5d`` included, is NULL."""
    return F.when(c.try_cast("decimal(38,9)").isNotNull(), c.try_cast("double"))


def recode_result(c: Column) -> Column:
    """Whole-value recoding of API result labels; other labels and NULL pass through."""
    out = c
    for raw, label in S.RESULT_RECODE.items():
        out = F.when(c == raw, F.lit(label)).otherwise(out)
    return out


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` holding ``ts``, independent of the session zone."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def run_hour(batch_id: Column) -> Column:
    """Hours from 1970 to the UTC hour of a scheduled run ``yyyymmddhh``."""
    year, month, day = (F.floor(batch_id / unit).cast("int") for unit in (1_000_000, 10_000, 100))
    return F.unix_date(F.make_date(year, month % 100, day % 100)).cast("bigint") * 24 + batch_id % 100


def due_hour(ts: Column, minute: int) -> Column:
    """Hours from 1970 to the first UTC hour whose given minute isn't before ``ts``."""
    micros, step = F.unix_micros(ts) - minute * 60_000_000 - 1, 3_600_000_000
    return ((micros - F.pmod(micros, F.lit(step))) / step).cast("bigint") + 1
