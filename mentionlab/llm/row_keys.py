"""A key for each row of documents whose ids can be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """Text that only rows with equal doc_id and text share; it sorts by doc_id, rows without one last.

    A null text counts as empty.
    """
    # Ids are counted from the least one of 64 bits, so that negative ones sort first.
    place = docs["doc_id"].cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")
    place = F.coalesce(F.lpad(place.cast("string"), 20, "0"), F.lit("none"))
    return F.concat(place, F.lit(" "), F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary")))
