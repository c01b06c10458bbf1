"""Column functions over file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(c: Column) -> Column:
    """The last path segment."""
    return F.substring_index(c, "/", -1)


def file_stem(c: Column, suffix: str | None = None) -> Column:
    """The file name without its last extension.

    With ``suffix`` (such as ``.csv``) only that exact ending is removed,
    so the case of the rest of the name is kept as it is.
    """
    name = file_name(c)
    if suffix is not None:
        return F.regexp_replace(name, re.escape(suffix) + "$", "")
    return F.regexp_replace(name, r"\.[^.]*$", "")


def file_ext(c: Column) -> Column:
    """The last extension in lower case, or null when the name has none."""
    name = file_name(c)
    ext = F.regexp_extract(name, r"\.([^./]*)$", 1)
    return F.when(ext != "", F.lower(ext))


def snapshot_of(c: Column) -> Column:
    """The snapshot date of a landed path ``data_<yyyy-MM-dd>/...``."""
    return F.regexp_extract(c, r"data_([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
