"""Reading CSV text out of file bytes, as Spark column expressions.

A landing file is one row whose ``content`` column holds its bytes, so a file
is parsed where it lies: decoding, line splitting, header parsing and counting
are array expressions over that row. Nothing here shuffles; a file's work
stays in the task that read it.

Dialect: UTF-8 (invalid bytes become U+FFFD), a leading byte order mark is
dropped, lines end at LF with a CR before it dropped, empty and white-space
lines are skipped, the first line is the header, fields split at ``;``
outside double quotes, enclosing quotes are removed and empty fields are
null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.names import BLANK_LINE, REQUIRED_COLUMNS

SEPARATOR = ";"
_BOM_BYTES = bytearray(b"\xef\xbb\xbf")
_LF_BYTES = bytearray(b"\n")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _separator_pattern(sep: str) -> str:
    return "\\" + sep if not sep.isalnum() else sep


def _field_pattern(sep: str) -> str:
    # One field and its separator, matched left to right from where the last
    # one ended: runs of plain characters, quoted segments closed by a quote,
    # or a quote left open up to the end of the line (the sentinel separator).
    s = _separator_pattern(sep)
    return rf'\G((?:[^{s}"]++|"[^"]*+"|"[^"]*?(?={s}$))*+){s}'


def computed_once(value: Column) -> Column:
    """``value`` as a column that later filters read.

    Spark moves a filter below the projection it follows and there repeats the
    expressions of its columns, even for each element of an array. A generated
    column stays as it is.
    """
    return F.explode(F.array(value))


def decoded_text(content: Column | str) -> Column:
    """File bytes as text: UTF-8 with U+FFFD for invalid bytes, leading BOM dropped."""
    text = F.make_valid_utf8(_col(content).cast("string"))
    return F.regexp_replace(text, "^\ufeff", "")


def text_lines(text: Column | str) -> Column:
    """All lines of a text; a CR before each LF is dropped.

    A literal replace and a one-character split, both without regular
    expressions.
    """
    return F.split(F.replace(_col(text), F.lit("\r\n"), F.lit("\n")), "\n")


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_LINE)


def is_not_blank(line: Column) -> Column:
    """A line with some non-white-space character.

    Lines starting with a visible ASCII character, nearly all of them, are
    decided without the Unicode white-space pattern.
    """
    first = F.ascii(line)
    return ((first > 32) & (first < 127)) | ((line != "") & ~is_blank(line))


def content_lines(content: Column | str) -> Column:
    """Non-blank lines of a file: header first, then its data lines."""
    return F.filter(text_lines(decoded_text(content)), is_not_blank)


def header_line(lines: Column | str) -> Column:
    """First non-blank line, or null for a file without one."""
    return F.get(_col(lines), 0)


def data_lines(lines: Column | str) -> Column:
    """Non-blank lines after the header."""
    ls = _col(lines)
    return F.slice(ls, 2, F.greatest(F.size(ls) - 1, F.lit(0)))


def data_row_count(lines: Column | str) -> Column:
    """Data rows: non-blank lines after the header, 0 for a file without lines."""
    return F.greatest(F.size(_col(lines)) - 1, F.lit(0)).cast("bigint")


def _quoted_fields(line: Column, sep: str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(_field_pattern(sep)), 1)


def split_fields(line: Column | str, sep: str = SEPARATOR) -> Column:
    """Raw fields of one line, split at ``sep`` outside double quotes."""
    ln = _col(line)
    return F.when(F.instr(ln, '"') > 0, _quoted_fields(ln, sep)).otherwise(F.split(ln, _separator_pattern(sep)))


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.regexp_replace(field, r'(?s)^"(.*)"$', "$1")


def field_values(line: Column | str, sep: str = SEPARATOR) -> Column:
    """Values of one data line: unquoted text, empty fields null."""
    ln, empty = _col(line), F.lit("")
    # Nearly all lines hold no quote, so nothing is searched for one field by field.
    quoted = F.transform(_quoted_fields(ln, sep), lambda f: F.nullif(unquote(f), empty))
    plain = F.transform(F.split(ln, _separator_pattern(sep)), lambda f: F.nullif(f, empty))
    return F.when(F.instr(ln, '"') > 0, quoted).otherwise(plain)


def header_fields(line: Column | str, sep: str = SEPARATOR) -> Column:
    """Raw names of a header line: split and unquoted, before renaming."""
    return F.transform(split_fields(line, sep), unquote)


def safe_header_names(fields: Column | str) -> Column:
    """Column names from raw header fields, as a CSV reader names them.

    A blank name becomes ``_c<position>``; a name occurring more than once,
    ignoring case, gets its 0-based position appended (``a;A`` reads as
    ``a0``, ``A1``). Null fields (no header line) give an empty array.
    """
    raw = _col(fields)

    def safe(name: Column, pos: Column) -> Column:
        repeats = F.size(F.filter(raw, lambda other: F.lower(other) == F.lower(name)))
        return (
            F.when(name == "", F.concat(F.lit("_c"), pos.cast("string")))
            .when(repeats > 1, F.concat(name, pos.cast("string")))
            .otherwise(name)
        )

    return F.coalesce(F.transform(raw, safe), F.array().cast("array<string>"))


def header_names(line: Column | str, sep: str = SEPARATOR) -> Column:
    """Column names of a header line (see :func:`safe_header_names`)."""
    return safe_header_names(header_fields(line, sep))


def missing_names(header: Column | str, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Required names absent from a header, in required order; exact, case-sensitive."""
    h = _col(header)
    req = F.array(*[F.lit(r) for r in required]).cast("array<string>")
    return F.filter(req, lambda r: ~F.array_contains(h, r))


def count_of(text: Column, needle: str) -> Column:
    """Occurrences of a literal substring."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)).cast(
        "bigint"
    )


def text_flags(content: Column | str) -> dict[str, Column]:
    """Text-level defects of a file's bytes, one column each (see :func:`header_flags`)."""
    c = _col(content)
    raw_text = c.cast("string")
    lines = F.split(decoded_text(c), "\n")
    # A final newline (or an empty file) does not make an extra line.
    whole_lines = F.when(
        F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)
    ).otherwise(lines)
    return {
        "valid_utf8": F.is_valid_utf8(raw_text),
        "has_bom": F.substring(c, 1, 3) == F.lit(_BOM_BYTES),
        "crlf_lines": count_of(F.make_valid_utf8(raw_text), "\r\n"),
        "blank_lines": F.size(F.filter(whole_lines, is_blank)).cast("bigint"),
        "final_newline": F.substring(c, -1, 1) == F.lit(_LF_BYTES),
    }


def header_flags(header_line: Column | str) -> dict[str, Column]:
    """Separators counted in the header line (0 without one)."""
    h = _col(header_line)
    return {
        "header_semicolons": F.coalesce(count_of(h, ";").cast("int"), F.lit(0)),
        "header_commas": F.coalesce(count_of(h, ",").cast("int"), F.lit(0)),
    }
