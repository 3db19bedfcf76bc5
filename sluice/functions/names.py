"""Name rules of the intake, as Spark column expressions.

A landing path is split into directory, file, stem and extension; a stem is
cleaned into a dataset name; a CSV header name is cleaned into a Parquet
column name. Every rule is a built-in expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Root of the landing folder; a landing file's name is the path after it.
LANDING_ROOT = "/landing/incoming/"

#: Default column names every measurement file must carry: ``Time`` and
#: ``Vпр`` (Latin V, then Cyrillic U+043F U+0440).
REQUIRED_COLUMNS = ("Time", "Vпр")

# White space as Python's ``str.strip`` sees it: the Unicode White_Space
# property plus the information separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"[\s\x1c-\x1f]"
_EDGE_WHITE_SPACE = rf"(?U)^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
BLANK_LINE = rf"(?U)^{WHITE_SPACE_CLASS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_name(path: Column | str, root: str = LANDING_ROOT) -> Column:
    """Path relative to the landing root; null for a path outside it."""
    p = _col(path)
    return F.when(p.startswith(root), p.substr(F.lit(len(root) + 1), F.length(p) + 1))


def is_csv_name(name: Column | str) -> Column:
    """True for a name the intake takes: one folder level, not hidden, ending in ``.csv`` exactly."""
    n = _col(name)
    return (
        n.isNotNull()
        & ~n.contains("/")
        & ~n.startswith(".")
        & n.endswith(".csv")
    )


def skip_reason(name: Column | str) -> Column:
    """Why the intake skips a landing entry, or null when it takes it."""
    n = _col(name)
    return (
        F.when(n.contains("/"), F.lit("nested"))
        .when(n.startswith("."), F.lit("hidden"))
        .when(~n.endswith(".csv"), F.lit("extension"))
    )


def directory_of(path: Column | str) -> Column:
    """Text before the last ``/`` (empty when there is none)."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/", 1)


def file_of(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_col(path), r"(?s)([^/]*)$", 1)


def extension_of(file: Column | str) -> Column:
    """From the last dot to the end, when some non-dot character precedes that dot.

    So ``a.b.csv`` has ``.csv``, ``.csv`` has none and ``a.`` has ``.``,
    which is the rule of ``os.path.splitext``.
    """
    return F.regexp_extract(_col(file), r"(?s)^\.*[^.].*(\.[^.]*)$", 1)


def stem_of(file: Column | str) -> Column:
    """The file name without its extension (see :func:`extension_of`)."""
    f = _col(file)
    return F.left(f, F.length(f) - F.length(extension_of(f)))


def stripped(text: Column | str) -> Column:
    """``text`` without white space at its ends."""
    return F.regexp_replace(_col(text), _EDGE_WHITE_SPACE, "")


def dataset_name(stem: Column | str) -> Column:
    """Clean a stem into a dataset name.

    Surrounding white space is stripped; then each pair of spaces, scanning
    left to right, becomes ``_``, and each remaining single space too. A run
    of n inner spaces thus gives ceil(n/2) underscores. Tabs and every other
    character stay.
    """
    return F.regexp_replace(stripped(stem), " {1,2}", "_")


def clean_column_name(name: Column | str) -> Column:
    """Parquet-friendly column name: drop ``(`` and ``)``, one ``_`` per space."""
    return F.translate(_col(name), " ()", "_")


def clean_name(name: str) -> str:
    """:func:`clean_column_name` of a name that is known before the query runs."""
    return name.translate({ord("("): None, ord(")"): None, ord(" "): "_"})


def clean_column_names(names: Column | str) -> Column:
    """:func:`clean_column_name` over an array of names."""
    return F.transform(_col(names), clean_column_name)
