"""Parse CSV lines and their numeric and date fields without raising on malformed input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes inside a quoted field are escaped by doubling; a backslash is a literal character.
CSV_DIALECT = {"escape": '"'}

_FIELD_PATTERN = '(?:"[^"]*+"?|[^,"]++)*+'
# Spark's CSV parser fails on lines with more fields than this.
_MAX_PARSED_FIELDS = 20480


@dataclass(frozen=True)
class FieldType:
    """A CSV field type, defined by a validation regex and the Spark type it is cast to."""

    name: str
    pattern: str
    spark_type: str

    def read_sql(self, column: str) -> str:
        """Build SQL that casts a field to this type, or to null unless the whole field is valid."""
        matches_pattern = rf"{column} RLIKE r'\A{self.pattern}\z'"
        return f"try_cast(if({matches_pattern}, {column}, NULL) AS {self.spark_type})"


INTEGER = FieldType("integer", r"-?\d{1,18}", "bigint")
NUMBER = FieldType("number", r"-?\d+(\.\d+)?", "double")
TIMESTAMP = FieldType(
    "timestamp", r"\d{4}-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?", "timestamp_ntz"
)


def is_blank(line: str) -> Column:
    """Check whether a line is empty or all spaces, and therefore contains no record."""
    return F.expr(f"ltrim({line}) = ''")


def field_count(line: str) -> Column:
    """Count the fields in a line as the number of unquoted commas plus one."""
    return F.expr(f"""length(regexp_replace({line}, '"[^"]*+"?|[^,"]++', '')) + 1""")


def parse_csv_fields(line: str, field_names: Sequence[str]) -> Column:
    """Parse a line into one string column per field name. Empty and missing fields are null.

    The result is a generator expression. Catalyst does not push filters on its output below it,
    so each line is parsed once regardless of how many fields are filtered on downstream.
    """
    # Close an opening quote at the end of a line, which the parser would otherwise read as text.
    repaired = F.expr(rf"""
        CASE WHEN ltrim({line}) = '' THEN ''
             WHEN endswith(concat(',', {line}), ',"') AND regexp_count({line}, '"') % 2 = 1
             THEN concat({line}, '"') ELSE {line} END""")
    prefix_pattern = (
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(field_names) - 1}}}+"
    )
    truncated = F.when(
        F.expr(f"octet_length({line}) >= {_MAX_PARSED_FIELDS}"),
        F.regexp_extract(repaired, prefix_pattern, 0),
    ).otherwise(repaired)
    schema = ", ".join(f"{name} string" for name in field_names)
    return F.inline(F.array(F.from_csv(truncated, schema, CSV_DIALECT)))
