"""Text normalisation expressions used by the extracts and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c) -> Column:
    """Trim blanks and lower-case: statuses and manager codes ('M007 ' == 'm007')."""
    return F.lower(F.trim(_col(c)))


def norm_tag(c) -> Column:
    """Normalised tag text, or null when nothing is left.

    No-break spaces become spaces, runs of white space become one space, the
    ends are trimmed and the text is lower-cased (Unicode).
    """
    spaced = F.regexp_replace(_col(c), "[\\s\\u00A0]+", " ")
    text = F.lower(F.trim(spaced))
    return F.when(text != "", text)


def norm_company_name(c) -> Column:
    """Company name for matching: lower-cased, without « » and double quotes,
    white-space runs made one space, trimmed; null when empty."""
    text = F.lower(_col(c))
    text = F.regexp_replace(text, "[«»\"]", "")
    text = F.regexp_replace(text, "[\\s\\u00A0]+", " ")
    text = F.trim(text)
    return F.when(text != "", text)


def blank_to_null(c) -> Column:
    """Trimmed text, null when empty."""
    text = F.trim(_col(c))
    return F.when(text != "", text)
