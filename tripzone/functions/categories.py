"""Venue category flags from category label paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripzone import config


def has_label_prefix(labels: Column, prefix: str) -> Column:
    """True when some label starts with ``prefix`` (case-sensitive).

    The prefix ignores path boundaries, so 'Dining and Drinking > Bar' also
    matches 'Dining and Drinking > Barbecue Joint'.  Null lists, empty lists
    and null elements give false.
    """
    return F.coalesce(F.exists(labels, lambda l: l.startswith(prefix)), F.lit(False))


def category_flags(labels: Column, prefixes=config.VENUE_CATEGORY_PREFIXES) -> list[Column]:
    """One ``is_<name>`` boolean column per configured category."""
    return [has_label_prefix(labels, p).alias(f"is_{name}") for name, p in prefixes]


def primary_category(labels: Column) -> Column:
    """Text before the first ' > ' of the first label (whole label if none).

    Null when the list or its first element is null, or the list is empty.
    """
    first = F.get(labels, 0)
    return F.split(first, " > ", 2).getItem(0)
