"""Strict parsing and type casting of single-line CSV records.

`from_csv` pads short records, accepts unclosed quotes and trims numbers, and a stray U+FFFF in one
line corrupts subsequent lines, so it cannot reliably separate valid from malformed records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from wattmill.functions.times import TIME_PATTERN, ISO_DATE_PATTERN

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Accepted text format for each declared type.
_VALUE_PATTERNS = {
    "double": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN",
    "int": r"[+-]?\d+",
    "boolean": "True|False",
    "date": ISO_DATE_PATTERN,
    "timestamp": f"{ISO_DATE_PATTERN} {TIME_PATTERN}",
}
# Types whose values can match the pattern but still be out of range, such as February 30.
RANGED_TYPES = ("int", "date", "timestamp")


def _unquote(field: Column) -> Column:
    stripped = field.substr(lit(2), length(field) - 2)
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def is_well_formed(line: Column, type_names: Iterable[str]) -> Column:
    """Check that a line has exactly one field per type, each empty or in that type's format."""

    def field_pattern(type_name: str) -> str:
        if type_name == "string":
            return _FIELD_PATTERN
        value_pattern = f"(?:{_VALUE_PATTERNS[type_name]}|)"
        return f'(?:{value_pattern}|"{value_pattern}")'

    return line.rlike(rf"\A{','.join(map(field_pattern, type_names))}\z")


def typed_value_sql(field: str, type_name: str) -> str:
    """Return SQL that casts `field` to `type_name`; empty strings and NaN become null."""
    cast_sql = f"try_cast(nullif({field}, '') AS {type_name})"
    return f"nanvl({cast_sql}, NULL)" if type_name == "double" else cast_sql
