"""Column expressions that turn a raw story line into header, labels, body and terms.

A story line is ``HEADER<whitespace>words``. Whitespace means exactly space, tab, line feed,
vertical tab, form feed and carriage return; a no-break space or any other Unicode space is an
ordinary character. Every expression here is a built-in Spark function, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that separate words (Java's default meaning of \s).
WHITESPACE = " \\t\\n\\x0B\\f\\r"
WS_CLASS = f"[{WHITESPACE}]"
NON_WS_CLASS = f"[^{WHITESPACE}]"

# A class label is one ASCII letter followed by CAT, found anywhere in the header.
LABEL_PATTERN = "[A-Za-z]CAT"
# Characters that survive term cleaning.
TERM_CHARS = "A-Za-z0-9"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header(value: str | Column) -> Column:
    """Characters before the first whitespace; empty when the line starts with whitespace."""
    return F.regexp_extract(_col(value), f"^({NON_WS_CLASS}*)", 1)


def body(value: str | Column) -> Column:
    """What follows the first whitespace run after the header, trailing whitespace kept."""
    return F.regexp_replace(_col(value), f"^{NON_WS_CLASS}*{WS_CLASS}*", "")


def labels(header_col: str | Column) -> Column:
    """Every non-overlapping label match in the header, left to right, repeats kept."""
    return F.regexp_extract_all(_col(header_col), F.lit(LABEL_PATTERN), 0)


def is_blank(value: str | Column) -> Column:
    """True for a line made of whitespace only (the empty string included)."""
    return _col(value).rlike(f"^{WS_CLASS}*\\z")


def tokens(text: str | Column) -> Column:
    """The body split on whitespace runs, without the empty strings at its edges."""
    return F.array_remove(F.split(_col(text), f"{WS_CLASS}+"), "")


def clean(token: str | Column) -> Column:
    """A token with every character outside ASCII letters and digits deleted."""
    return F.regexp_replace(_col(token), f"[^{TERM_CHARS}]", "")


def terms(text: str | Column) -> Column:
    """The cleaned, non-empty terms of a body, in text order.

    Dropping the unwanted characters before splitting gives the same terms as cleaning each
    token, because whitespace itself is never dropped; it does one regex pass per document
    instead of one per token. Joining the runs of wanted characters is several times faster
    than replacing the unwanted ones, which are tried for at every character.
    """
    kept = F.array_join(F.regexp_extract_all(_col(text), F.lit(f"[{TERM_CHARS}{WHITESPACE}]+"), 0), "")
    return F.array_remove(F.split(kept, f"{WS_CLASS}+"), "")


def header_codes(header_col: str | Column) -> Column:
    """The header cut at every comma and semicolon, empty pieces dropped, case kept."""
    return F.array_remove(F.split(_col(header_col), "[,;]"), "")


def is_label(code: str | Column) -> Column:
    """True when the whole code is one ASCII letter followed by CAT."""
    return _col(code).rlike(f"^{LABEL_PATTERN}\\z")


def each(array: str | Column) -> Column:
    """One row per element, for use with ``where(<alias>.isNotNull())`` right after.

    Exploding an array makes the optimizer add a ``size(array) > 0`` filter below the
    generator, which evaluates the array expression (for terms: two regex passes over the
    whole text) a second time. The outer form adds no such filter; its single null row for
    an empty array is dropped by the caller's null check, so the rows are the same and every
    text is cleaned once.
    """
    return F.explode_outer(_col(array))


def counted(array: str | Column) -> Column:
    """The distinct elements of an array with their numbers, as (value, n) structs in order.

    The array is sorted, and an element counts from the end of the run before to that of its own.
    An empty array gives null. Sorted values and ends are each bound to a lambda variable, so
    that they are worked out once for the whole array.
    """

    def runs(values: Column) -> Column:
        size = F.size(values)
        last = lambda i: (i == size) | ~F.get(values, i - 1).eqNullSafe(F.get(values, i))
        ends = F.filter(F.sequence(F.lit(1), size), last)
        return F.when(size > 0, F.get(F.transform(F.array(ends), lambda e: lengths(values, e)), F.lit(0)))

    def lengths(values: Column, ends: Column) -> Column:
        before = lambda k: F.coalesce(F.get(ends, k - 1), F.lit(0))
        return F.transform(
            ends, lambda e, k: F.struct(F.get(values, e - 1).alias("value"), (e - before(k)).cast("long").alias("n"))
        )

    return F.get(F.transform(F.array(F.sort_array(_col(array))), runs), F.lit(0))
