"""Parse CSV stored in a string column, following RFC 4180 quoting rules.

`from_csv` requires one schema for all rows and tolerates malformed quoting. Archived files each
have their own schema, and their malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long inputs.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_LONE_CR = r"\r(?!\n)"
_FIELD = rf'(?:{_QUOTED_FIELD}|(?:[^",\r\n]++|{_LONE_CR})*+)'
_WELL_FORMED_CSV = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = rf'(?:{_QUOTED_FIELD}|[^"\r\n]++|{_LONE_CR})++'
_LINE = rf"(?:[^\r\n]++|{_LONE_CR})++"


def csv_lines(text: Column) -> Column:
    """Split a file with one record per line into its non-empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def csv_records(text: Column) -> Column:
    """Split a file into records, allowing multiline fields. Malformed quoting yields no records."""
    records = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    return F.when(text.rlike(_WELL_FORMED_CSV), records).otherwise(F.array())


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_WELL_FORMED_CSV), F.transform(raw_fields, _unquote)
    )


def is_well_quoted(text: Column) -> Column:
    """Check that every quote opens a field, closes it or is escaped by doubling inside it."""
    return ~text.contains('"') | text.rlike(_WELL_FORMED_CSV)


def csv_header(text: Column) -> Column:
    """Return the fields of the first non-empty line, or an empty array if missing or malformed."""
    line = F.regexp_extract(text, _LINE, 0)
    return F.coalesce(F.when(line != "", csv_fields(line)), F.array())


def format_csv_record(fields: Column) -> Column:
    """Format a string array as a CSV record with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted_field).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")


def drop_first(items: Column, count: int = 1) -> Column:
    """Return the array without its first `count` elements."""
    return F.slice(items, count + 1, F.size(items))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
