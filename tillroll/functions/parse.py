"""Lenient parsing of raw order values: bad input becomes null, the row stays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import AMOUNT_TYPE

# ISO-8601 local date, optionally 'T' or one space and HH:mm:ss with an
# optional fraction, then an optional Z or +hh:mm / -hh:mm that is ignored;
# white space around it is allowed. Group 1 is the date, group 2 the time.
# Any other text falls through to the second alternative, where both groups
# are empty.
_ISO_LOCAL_OR_ANY = (
    r"(?sU)^(?:\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\s*|.*)$"
)
# A plain decimal number with optional white space around it: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
# No separators, symbols or words. Group 1 is the number, empty for any
# other text.
_DECIMAL_OR_ANY = (
    r"(?sU)^(?:\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*|.*)$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_timestamp(c: str | Column) -> Column:
    """Parse text as a zone-less wall-clock timestamp, or null.

    The text may carry white space around it and must be an ISO-8601 local
    date with an optional time; a bare date means midnight and a trailing
    zone is ignored, keeping the written wall time. Impossible dates
    (2025-02-30, month 13) fail the cast and give null, as does anything
    else. A single regex pass rewrites valid text to ``date time`` and any
    other text to a blank, which the cast turns into null.
    """
    canonical = F.trim(F.regexp_replace(_col(c), _ISO_LOCAL_OR_ANY, "$1 $2"))
    return canonical.try_cast("timestamp_ntz")


def _number(c: str | Column, target: str) -> Column:
    """The text's number (one regex pass) cast to ``target``; null when not a number."""
    return F.regexp_replace(_col(c), _DECIMAL_OR_ANY, "$1").try_cast(target)


def parse_amount(c: str | Column) -> Column:
    """Parse a money amount: a plain decimal number rounded half-up to 2 places.

    Thousands separators, currency signs, NaN, inf, words and empty text give
    null; negative values are kept. A value too large for the amount type is
    null as well.
    """
    return _number(c, AMOUNT_TYPE)


def parse_quantity(c: str | Column) -> Column:
    """Parse a quantity: the integer value of a plain decimal number.

    ``2.0`` gives 2, ``1e3`` gives 1000 and ``-1`` gives -1; a fractional
    value such as ``2.5`` or anything unparsable gives null.
    """
    exact = _number(c, "decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast("int"))
