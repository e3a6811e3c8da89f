"""Split raw lines into fields.

Fields are comma-delimited, and leading spaces are skipped. The quote character is ``|``, escaped as ``||``
inside a quoted field. An unterminated quote runs to the end of the line. Empty fields are null.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtrail.functions.names import non_empty

_CSV_DIALECT = {
    "quote": "|",
    "escape": "|",
    "ignoreLeadingWhiteSpace": "true",
    "columnNameOfCorruptRecord": "misfit",
}
_FIELD_PATTERN = r", *((?:\|[^|]*\|?)*+[^,]*)"


def split_fields(
    line: Column, num_fields: int, ignored: Collection[int] = ()
) -> Column:
    """Split `line` into an array of all its fields, regardless of count. Fields at `ignored` positions may be null.

    Spark's CSV parser handles lines with exactly `num_fields` fields. It can't count the fields of other
    lines, strips leading tabs as well as spaces, and retains an opening quote at the end of a line, so those
    rare cases fall back to a slower regex.
    """
    schema = (
        "".join(f"_{position} string, " for position in range(num_fields))
        + "misfit string"
    )
    may_end_in_open_quote = F.ltrim(F.substring_index(line, ",", -1)) == "|"
    needs_regex = line.contains("\t") | may_end_in_open_quote

    def to_array(row: Column) -> Column:
        csv_fields = [
            F.lit(None) if position in ignored else row[f"_{position}"]
            for position in range(num_fields)
        ]
        return F.when(
            row.misfit.isNull() & ~needs_regex, F.array(*csv_fields)
        ).otherwise(_split_by_pattern(line))

    return F.transform(F.array(F.from_csv(line, schema, _CSV_DIALECT)), to_array)[0]


def _split_by_pattern(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(F.substr(field, F.lit(2)), r"\|(\|?)", "$1")
        return F.when(field.startswith("|"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.transform(F.transform(raw_fields, unquote), non_empty)
