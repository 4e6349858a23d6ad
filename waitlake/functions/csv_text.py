"""Expressions for parsing the contents of small CSV files.

Spark's CSV reader applies one header to all files in a scan. Each legacy file has its own header, so the files
are read whole and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'{_QUOTED_PATTERN}[^,]*+|(?!")[^,]*+'


def split_csv_lines(content: Column) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    text = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quoted field is unterminated."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes, preserving any text after the closing quote."""
    inner, rest = (
        F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    ).otherwise(field)
