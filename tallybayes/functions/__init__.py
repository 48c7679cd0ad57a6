"""Column expressions shared by the operators."""

from tallybayes.functions.text import (
    LABEL_PATTERN,
    body,
    clean,
    each,
    header,
    header_codes,
    is_blank,
    is_label,
    labels,
    terms,
    tokens,
)

__all__ = [
    "LABEL_PATTERN",
    "body",
    "clean",
    "each",
    "header",
    "header_codes",
    "is_blank",
    "is_label",
    "labels",
    "terms",
    "tokens",
]
