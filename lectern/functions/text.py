"""Column expressions for text and path handling.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from item and chunk text: the 29 code
# points that Python's str.isspace() accepts.  Zero-width space (U+200B) and
# the byte-order mark (U+FEFF) are deliberately not in the set.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Strip WHITESPACE from both ends; inner characters are untouched."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter, whatever stands beside a letter."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def file_name(path: Column | str) -> Column:
    """Last segment of a path or URI (text after the last "/")."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def extension(name: Column) -> Column:
    """Lower-cased text after the last "." of a file name, or "" without a dot."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def stem(name: Column) -> Column:
    """File name without its last "." and what follows; names without a dot stay whole."""
    tail = F.substring_index(name, ".", -1)
    return F.when(
        F.instr(name, ".") > 0,
        F.substring(name, F.lit(1), F.length(name) - F.length(tail) - F.lit(1)),
    ).otherwise(name)


def utc_date_string(ts: Column) -> Column:
    """yyyy-MM-dd of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def iso_micros_utc(ts: Column) -> Column:
    """ISO 8601 text with six fractional digits and no offset, in UTC."""
    day = utc_date_string(ts)
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    secs = F.floor(micros_of_day / F.lit(1_000_000))
    frac = F.pmod(micros_of_day, F.lit(1_000_000))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        day,
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
        frac.cast("int"),
    )
