"""Column expressions that clean and type the untyped text of raw tables.

Every helper returns a ``Column`` built from Spark's own functions, so the work
stays inside the JVM and whole-stage code generation; no Python runs per row.
Parsers never throw: text that does not fit becomes NULL, as a lenient loader
of hand-made exports should behave.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" once outer spaces are gone.
NULL_TOKENS = ("", "NULL", "null")

# Spellings accepted as booleans, compared after lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# All patterns end in \z, as Java's '$' would let a trailing newline pass.

# A plain decimal number: optional sign, digits, optional point with digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The same with an optional exponent, as JSON writes very large and very small numbers.
JSON_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An ISO calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# An ISO date-time with 'T' or a space, optional fraction and optional zone.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Local part, '@', domain, a dot and two or more letters.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# A word starts after any character that is not a letter, digit, combining
# mark or apostrophe: 'jean-luc' -> 'Jean-Luc', "d'arvel" -> "D'arvel".
WORD_BREAK = r"(?<=[^\p{L}\p{N}\p{M}'])"

MONEY = "decimal(10,2)"
QUANTITY = "decimal(38,0)"
AMOUNT = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the value is one of ``tokens`` exactly, else the value."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column | str) -> Column:
    """Strip outer spaces (tabs and newlines stay), then map null tokens to NULL."""
    return null_tokens(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every word and lower-case the rest."""
    words = F.split(F.lower(_col(c)), WORD_BREAK)
    capitalised = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def safe_boolean(c: Column | str) -> Column:
    """Boolean from common spellings in any case, else NULL."""
    v = F.lower(_col(c))
    return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))


def safe_date(c: Column | str) -> Column:
    """Date from 'YYYY-MM-DD' naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_decimal(c: Column | str, type_name: str, pattern: str = NUMBER_PATTERN) -> Column:
    """Decimal from number text of the pattern, rounded half up; NULL on other text or overflow."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def parse_money(c: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """decimal(10,2) amount; '7,25', 'n/a' and values beyond 99999999.99 give NULL."""
    return parse_decimal(c, MONEY, pattern)


def parse_quantity(c: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """Whole-number quantity as decimal(38,0): '2.5' gives 3, '1.0' gives 1."""
    return parse_decimal(c, QUANTITY, pattern)


def safe_timestamp_ntz(c: Column | str) -> Column:
    """Local date-time from ISO text; a zone suffix is dropped, the wall time kept."""
    c = _col(c)
    local = F.regexp_replace(c, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "")
    return F.when(c.rlike(TIMESTAMP_PATTERN), local.try_cast("timestamp_ntz"))


def is_valid_email(email: Column | str) -> Column:
    """True when the lower-cased email matches the basic pattern; NULL stays NULL."""
    return F.lower(_col(email)).rlike(EMAIL_PATTERN)


def net_amount(gross: Column | str, discount: Column | str) -> Column:
    """Gross minus discount, floored at zero; a missing gross counts as zero."""
    gross = F.coalesce(_col(gross), F.lit(0))
    discount = F.coalesce(_col(discount), F.lit(0))
    return F.greatest(gross - discount, F.lit(0)).cast(AMOUNT)
