"""Column expressions that turn raw fields into join keys.

Every key is compared exactly after these steps: case is never folded, and
only ASCII spaces are stripped, because an address that differs in case or
padding is a different address to the feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable transponder address: six hex digits, either case, no padding.
ICAO_PATTERN = r"^[0-9A-Fa-f]{6}\z"
# A registry address after trimming: six upper-case hex digits.
REGISTRY_ADDRESS_PATTERN = r"^[0-9A-F]{6}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_address(c: str | Column = "mode_s_code_hex") -> Column:
    """Registry address with leading and trailing spaces removed."""
    return F.trim(_col(c))


def right_trimmed_address(c: str | Column = "mode_s_code_hex") -> Column:
    """Registry address with only trailing spaces removed."""
    return F.rtrim(_col(c))


def tail_number(c: str | Column = "n_number") -> Column:
    """Flight-history tail number of a registration: 'N' + trimmed number.

    NULL stays NULL.
    """
    return F.concat(F.lit("N"), F.trim(_col(c)))


def code_prefix(c: str | Column = "mfr_mdl_code", length: int = 5) -> Column:
    """First characters of a model code, naming a manufacturer-model block."""
    return F.substring(_col(c), 1, length)


def is_good_report(c: str | Column = "bad") -> Column:
    """Filter condition for reports the feed did not flag; a NULL flag is not good.

    A plain equality, so the Parquet scan can skip row groups by their
    statistics; a NULL flag yields NULL, which a filter drops.
    """
    return _col(c) == F.lit(False)


def is_valid_icao(c: str | Column = "icao") -> Column:
    """True when the value is exactly six hex digits, untrimmed; NULL is invalid."""
    return F.coalesce(_col(c).rlike(ICAO_PATTERN), F.lit(False))


def icao_problem(c: str | Column = "icao") -> Column:
    """Reason a report has no usable address, or NULL when it has one."""
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit("missing icao"))
        .when(v == F.lit(""), F.lit("empty icao"))
        .when(F.length(v) != 6, F.lit("icao not six characters"))
        .when(~v.rlike(ICAO_PATTERN), F.lit("icao not hexadecimal"))
    )
