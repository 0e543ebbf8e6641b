"""Column functions for catalog names and author links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def community_slug(name: Column | str) -> Column:
    """The community a brand or product would have: every space (U+0020)
    removed, then lower-cased (``Fire TV`` gives ``firetv``)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def profile_link(author: Column | str, prefix: str) -> Column:
    """``prefix`` immediately followed by the author name, unescaped."""
    c = F.col(author) if isinstance(author, str) else author
    return F.concat(F.lit(prefix), c)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")
