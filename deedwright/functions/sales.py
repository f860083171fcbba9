"""Column expressions for validating sales records, encoding property types and binning prices."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedwright.functions.literals import double_sql, string_sql, strings_sql
from deedwright.schema import (
    LOCATION_COLUMNS,
    PROPERTY_TYPES,
    REQUIRED_COLUMNS,
    SALE_COLUMNS,
    VALID_CODES,
)

_IS_COMPLETE_SQL = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
# Spark orders NaN above infinity, so one comparison rules out both.
_FINITE_PRICE_SQL = "abs(price) < double('inf')"
_INVALID_CONDITIONS = {
    "price": f"NOT (price > 0 AND {_FINITE_PRICE_SQL})",
    **{
        name: f"{name} NOT IN ({strings_sql(codes)})"
        for name, codes in VALID_CODES.items()
    },
    **{name: f"ltrim({name}) = ''" for name in LOCATION_COLUMNS},
}


def is_complete() -> Column:
    """Check that no required column is null. Blank strings, "NA" and NaN count as non-null."""
    return F.expr(_IS_COMPLETE_SQL)


def has_finite_price() -> Column:
    """Check that the price is not null, NaN or infinite."""
    return F.expr(f"price IS NOT NULL AND {_FINITE_PRICE_SQL}")


def is_usable() -> Column:
    """Check that a sale is complete and has a finite price, as statistics and models require."""
    return F.expr(f"{_IS_COMPLETE_SQL} AND {_FINITE_PRICE_SQL}")


def null_required_columns() -> Column:
    """Return the names of the required columns that are null, in schema order."""
    return _matching_condition_names(
        {name: f"{name} IS NULL" for name in REQUIRED_COLUMNS}
    )


def has_invalid_value() -> Column:
    """Check whether a complete sale has an invalid price, an unknown code or a blank location."""
    return F.expr(" OR ".join(_INVALID_CONDITIONS.values()))


def invalid_columns() -> Column:
    """Return the names of the columns flagged by ``has_invalid_value``, in schema order."""
    return _matching_condition_names(
        {
            name: _INVALID_CONDITIONS[name]
            for name in SALE_COLUMNS
            if name in _INVALID_CONDITIONS
        }
    )


def ordinal_encode(column: str, codes: Sequence[str]) -> Column:
    """Encode a value as its index in ``codes``. Unknown values and nulls map to ``len(codes)``."""
    cases = " ".join(
        f"WHEN {string_sql(code)} THEN {index}" for index, code in enumerate(codes)
    )
    return F.expr(f"CASE {column} {cases} ELSE {len(codes)} END")


def encode_property_type() -> Column:
    """Ordinal-encode the property type: D, S, T, F, O map to 0-4 and anything else to 5."""
    return ordinal_encode("property_type", PROPERTY_TYPES)


def band(column: str, cut_points: Iterable[str | float | None]) -> Column:
    """Return a value's bucket index: the number of cut points at or below it.

    Cut points are numbers or column names. A value equal to a cut point falls in the upper
    bucket, duplicate cut points leave a bucket empty, and a null cut point makes the result null.
    """
    thresholds = [
        cut if isinstance(cut, str) else double_sql(cut) for cut in cut_points
    ]
    return F.expr(
        " + ".join(
            ["0", *(f"int({column} >= {threshold})" for threshold in thresholds)]
        )
    )


def bin_start(column: str, width: int) -> Column:
    """Round a value down to a multiple of ``width``, avoiding rounding errors from division."""
    remainder = f"{column} % {width}"
    return F.expr(f"{column} - {remainder} - if({remainder} < 0, {width}, 0)")


def truncate_to_month(column: str) -> Column:
    """Return the first day of a TIMESTAMP_NTZ's month, regardless of the session time zone."""
    return F.expr(f"trunc(date({column}), 'MONTH')")


def _matching_condition_names(conditions: Mapping[str, str]) -> Column:
    names = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in conditions.items()
    )
    return F.expr(f"array_remove(array({names}), '')")
