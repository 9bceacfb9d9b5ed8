"""Text normalisation for raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import NULL_TOKENS

# Unicode white space at either end (tabs and no-break spaces included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Every character that is not a Unicode decimal digit.
_NON_DIGIT = r"(?U)\D"
# Maximal runs of letters, and of anything else.
_LETTER_RUNS = r"(?s)\p{L}+|\P{L}+"
_PLAIN = r"^[A-Za-z ]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the value equals one of the null tokens exactly, else the value."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def digits_only(c: str | Column) -> Column:
    """Keep only the decimal digits, in order; null when none remain.

    No length check is made, so a country code stays and a trailing ``.0``
    adds a digit, exactly as the characters were typed.
    """
    digits = F.regexp_replace(_col(c), _NON_DIGIT, "")
    return F.when(digits == "", F.lit(None).cast("string")).otherwise(digits)


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner runs stay."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def title_case_letter_runs(c: str | Column) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Any non-letter starts a new run, so ``o'brien`` becomes ``O'Brien`` and
    ``mary-jane SMITH`` becomes ``Mary-Jane Smith``. Runs are found before any
    case changes, and a letter whose other case takes several characters stays
    as it is (a dotted capital I becomes a plain i), so a second pass changes
    nothing. Names of plain letters and spaces take the faster ``initcap``.
    """
    c = _col(c)

    def fix(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        upper = F.upper(first)
        rest = F.substring(run, F.lit(2), F.char_length(run))
        return F.concat(F.when(F.char_length(upper) == 1, upper).otherwise(first),
                        F.lower(F.translate(rest, "\u0130", "i")))

    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), F.lit(0))
    return F.when(c.rlike(_PLAIN), F.initcap(c)).otherwise(F.array_join(F.transform(runs, fix), ""))


def tidy_label(c: str | Column) -> Column:
    """Strip outer white space, title-case letter runs, and turn blank into null."""
    stripped = strip_unicode_space(c)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(
        title_case_letter_runs(stripped))
