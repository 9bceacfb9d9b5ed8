"""Column expressions: text normalisation, lenient parsing and dates.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python
in the row path.
"""

from tillroll.functions.dates import lookback_cutoff, month_label, resolve_as_of
from tillroll.functions.parse import parse_amount, parse_local_timestamp, parse_quantity
from tillroll.functions.text import (
    digits_only, null_if_token, strip_unicode_space, title_case_letter_runs, tidy_label,
)

__all__ = [
    "digits_only", "null_if_token", "strip_unicode_space", "title_case_letter_runs",
    "tidy_label", "parse_amount", "parse_local_timestamp", "parse_quantity",
    "month_label", "lookback_cutoff", "resolve_as_of",
]
