"""Strict CSV parsing.

Spark's CSV reader applies one column order to a whole folder and silently repairs malformed quoting.
Each sales file has its own header, and malformed lines must be reported rather than repaired.

These helpers take and return SQL expression strings so they can be used in catalog view definitions.
"""

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?:"({_QUOTED_PATTERN})"|({_UNQUOTED_PATTERN}))'


def split_lines(text_expr: str) -> str:
    """Return SQL that splits text into lines on LF or CRLF, dropping the line endings."""
    return rf"split(replace({text_expr}, '\r\n', '\n'), '\n')"


def split_fields(line_expr: str) -> str:
    """Return SQL that splits a line into unquoted fields, or yields null if its quoting is malformed."""
    # A line never contains a newline, so newlines can safely replace the delimiting commas.
    newline_delimited = rf"substring(regexp_replace(',' || {line_expr}, r',{_FIELD_PATTERN}', '\n$1$2'), 2)"
    return rf"""CASE
        WHEN NOT contains({line_expr}, '"') THEN split({line_expr}, ',')
        WHEN {line_expr} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN split(replace({newline_delimited}, '""', '"'), '\n')
    END"""


def parse_header(text_expr: str) -> str:
    """Return SQL that extracts the header names from a file's first line, skipping any byte order mark."""
    return split_fields(
        rf"regexp_extract({text_expr}, r'^\x{{FEFF}}?+([^\n]*?)(?:\r?\n|\z)', 1)"
    )
