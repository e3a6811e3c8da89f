"""Parse and validate codes, ids, dates and numbers in raw string columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from fundtrail.codes import (
    CANDIDATE_ID_PREFIX,
    NO_INDUSTRY,
    SUPPORT_TYPES,
    VALID_CYCLES,
)
from fundtrail.schemas import AMOUNT_TYPE

TypeList = Collection[str] | None

AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"


def sql_text(value: str) -> str:
    """Quote and escape `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Collection[str]) -> Column:
    """Build an IN predicate with a single JVM call, avoiding the several calls per value that `isin` makes."""
    return (
        F.expr(f"{column} IN ({', '.join(map(sql_text, values))})")
        if values
        else F.lit(False)
    )


def has_type(types: TypeList = SUPPORT_TYPES) -> Column:
    """Check whether `trans_type` exactly matches one of `types`. None matches all rows; an empty list matches none."""
    if isinstance(types, str):
        raise ValueError(
            f"expected a list of transaction types, not the text {types!r}"
        )
    return F.lit(True) if types is None else is_in("trans_type", types)


def in_valid_cycle() -> Column:
    return F.col("cycle_year").isin(list(VALID_CYCLES))


def previous_cycle_value(value: Column | str, *keys: str) -> Column:
    """Return `value` from the cycle two years earlier, or null. Assumes one row per cycle and `keys`."""
    return F.max(value).over(
        Window.partitionBy(*keys).orderBy("cycle_year").rangeBetween(-2, -2)
    )


def normalize_industry_code(code: Column | str) -> Column:
    """Uppercase an industry code, replacing null with `NO_INDUSTRY`."""
    return F.coalesce(F.upper(code), F.lit(NO_INDUSTRY))


def is_candidate_id(identifier: Column | str) -> Column:
    return F.startswith(identifier, F.lit(CANDIDATE_ID_PREFIX))


def is_not_blank(text: Column | str) -> Column:
    """Check whether `text` contains a non-space character."""
    return F.trim(text) != ""


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(pattern), text)


def plain_amount(text: Column | str) -> Column:
    """Parse `text` as a dollar amount (digits with an optional minus sign and cents), or return null if invalid."""
    return _null_unless_matches(text, AMOUNT_PATTERN).cast(AMOUNT_TYPE)


def plain_year(text: Column | str) -> Column:
    """Parse `text` as a four-digit year, or return null if invalid."""
    return _null_unless_matches(text, YEAR_PATTERN).cast("int")


def filed_day(text: Column | str = "trans_date") -> Column:
    """Parse `text` as a strict MM/DD/YYYY date from 1900 to 2099, or return null if invalid."""
    year = F.substring(text, 7, 4)
    month = F.substring(text, 1, 2)
    day = F.substring(text, 4, 2)
    has_valid_format = _null_unless_matches(
        text, r"\A[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}\z"
    ).isNotNull()
    return F.when(has_valid_format, F.concat_ws("-", year, month, day).try_cast("date"))


def zip5(zip_code: Column | str) -> Column:
    """Extract the five-digit prefix of a ZIP code, or null if there is none."""
    return _null_unless_matches(F.substring(zip_code, 1, 5), r"\A[0-9]{5}\z")
