"""Column expressions for labels, numbers, years and cleaned text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, ASCII digits, optional fraction.  Markers
# such as '-', 'X', '…', '*', '' and '1,234' are not numbers.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Unicode white space, plus the four separator controls that Python's
# str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meta_name(metadata) -> Column:
    """The ``name`` field of a dimension-metadata JSON value (NULL if absent)."""
    return F.get_json_object(_col(metadata), "$.name")


def plain_number(text) -> Column:
    """The text as a double when it is a plain decimal, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def first_year(label) -> Column:
    """The first four consecutive ASCII digits of a period label, as an integer.

    '2020年度' and '2024年1月' give 2020 and 2024; era-style labels give NULL.
    """
    digits = F.regexp_extract(_col(label), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def clean_text(text) -> Column:
    """U+3000 becomes a space, Unicode white space is stripped, blanks become NULL."""
    t = F.translate(_col(text), "　", " ")
    t = F.regexp_replace(t, rf"(?U)^{_WS}+|{_WS}+$", "")
    return F.when(t != "", t)


def leading_code(cleaned) -> Column:
    """Leading (Unicode) digits of a cleaned cell, NULL when it has none."""
    code = F.regexp_extract(_col(cleaned), r"(?U)^(\d+)", 1)
    return F.when(code != "", code)


def trailing_name(cleaned) -> Column:
    """The cleaned cell without its leading digits, stripped; NULL when empty.

    A cell without leading digits is all name.
    """
    rest = F.regexp_replace(_col(cleaned), r"(?U)^\d+", "")
    rest = F.regexp_replace(rest, rf"(?U)^{_WS}+|{_WS}+$", "")
    return F.when(rest != "", rest)


def share_pct(part, total) -> Column:
    """``100 * part / total`` rounded half away from zero to one decimal.

    The rounding is exact: both are taken as decimals with six places, and the
    quotient is worked out without a remainder.
    """
    p, t = _col(part).cast("decimal(24,6)"), _col(total).cast("decimal(24,6)")
    # floor((2000|p| + t) / 2t): less its remainder, the dividend is a multiple of the divisor.
    a, b = F.abs(p) * 2000 + t, t * 2
    whole = ((a - F.pmod(a, b)) / b).cast("double")
    return F.when(t > 0, F.signum(p.cast("double")) * whole / 10)


def round1(x) -> Column:
    """Round half away from zero to one decimal, as ``round(x * 10) / 10``."""
    return F.round(_col(x) * 10) / 10
