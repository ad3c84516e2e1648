"""Scalar ``Column -> Column`` functions for decoding and typing shop text.

Everything here is a built-in Catalyst expression, so it stays inside
whole-stage code generation.  The strict casts fail the job on text that does
not parse (with ``raise_error``, independent of the session's ANSI setting)
instead of turning it into a silent NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import STATUS_LABELS, UNKNOWN_STATUS

AMOUNT_TYPE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_if(cond: Column, value: Column | str) -> Column:
    """The value where ``cond`` holds, else NULL."""
    return F.when(cond, _col(value))


def decode_status(status: Column | str, labels: Mapping[str, str] = STATUS_LABELS,
                  default: str = UNKNOWN_STATUS) -> Column:
    """Map status codes to labels; anything unlisted, NULL included, gets ``default``."""
    status = _col(status)
    expr = None
    for code, label in labels.items():
        expr = F.when(status == F.lit(code), F.lit(label)) if expr is None else expr.when(status == F.lit(code), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _blank_to_null(text: Column | str) -> Column:
    trimmed = F.trim(_col(text))
    return F.nullif(trimmed, F.lit(""))


# The forms of text that the load reads; blanks around it are trimmed first.  Decimals of an amount beyond the ninth are
# rounded, half away from zero.
AMOUNT_FORM = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_FORM = r"\A[+-]?[0-9]+\z"
TIME_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def is_readable(text: Column | str, type_name: str, form: str) -> Column:
    """Whether the load reads ``text`` as ``type_name``; blank text counts as readable, since it gives NULL."""
    blank_free = _blank_to_null(text)
    return blank_free.isNull() | (blank_free.try_cast(type_name).isNotNull() & blank_free.rlike(form))


def _strict(text: Column | str, type_name: str, what: str, form: str) -> Column:
    """``text`` read as ``type_name``; text that is neither blank nor readable fails the job.

    The failure is an explicit ``raise_error``, so the rule holds whatever the
    session's ANSI setting is.
    """
    blank_free = _blank_to_null(text)
    error = F.raise_error(F.concat(F.lit(f"cannot read {what} from text: "), blank_free))
    return F.when(~is_readable(text, type_name, form), error).otherwise(blank_free.try_cast(type_name))


def to_amount(text: Column | str) -> Column:
    """Exact decimal(38,9) from shop text; NULL and '' give NULL, malformed text fails the job."""
    return _strict(text, AMOUNT_TYPE, "an amount", AMOUNT_FORM)


def to_integer(text: Column | str) -> Column:
    """64-bit integer from shop text; NULL and '' give NULL, '1.5' or 'abc' fail the job."""
    return _strict(text, "bigint", "an integer", INTEGER_FORM)


def to_timestamp(text: Column | str) -> Column:
    """Wall-clock timestamp from 'yyyy-MM-dd HH:mm:ss' (or 'yyyy-MM-dd') text; '' gives NULL, bad text fails."""
    return _strict(text, "timestamp_ntz", "a timestamp", TIME_FORM)


def try_amount(text: Column | str) -> Column:
    """Like :func:`to_amount`, but malformed text gives NULL instead of raising."""
    return _blank_to_null(text).try_cast(AMOUNT_TYPE)


def try_integer(text: Column | str) -> Column:
    """Like :func:`to_integer`, but malformed text gives NULL instead of raising."""
    return _blank_to_null(text).try_cast("bigint")


def read_integer(text: Column | str) -> Column:
    """Text read as an integer id for joining; anything that is not an integer matches nothing."""
    return _col(text).try_cast("bigint")


def truncate_to_second(ts: Column | str) -> Column:
    """Drop fractions of a second from a timestamp_ntz, keeping the type zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def format_day(ts: Column | str) -> Column:
    """'yyyy-MM-dd' text of a timestamp, i.e. its day."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def format_month(ts: Column | str) -> Column:
    """'yyyy-MM' text of a timestamp, i.e. its month."""
    return F.date_format(_col(ts), "yyyy-MM")


def normalized_text(text: Column | str) -> Column:
    """Text trimmed of surrounding spaces and lower-cased, for matching people and codes."""
    return F.lower(F.trim(_col(text)))
