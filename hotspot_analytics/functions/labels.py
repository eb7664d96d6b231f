"""Display labels computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte units, base 1024, as shown on the dashboard.
BYTE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def format_bytes(col: Column | str) -> Column:
    """Human-readable size: base 1024, at most two decimals with trailing zeros
    dropped, ``0 B`` for zero (``1536`` gives ``1.5 KB``)."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    exp = F.least(F.floor(F.log(1024.0, F.greatest(c, F.lit(1.0)))), F.lit(len(BYTE_UNITS) - 1))
    exp = F.when(c < 1, F.lit(0)).otherwise(exp).cast("int")
    value = F.round(c / F.pow(F.lit(1024.0), exp), 2)
    text = F.regexp_replace(F.format_number(value, 2), ",", "")
    text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    units = F.array(*[F.lit(u) for u in BYTE_UNITS])
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.concat(text, F.lit(" "), F.element_at(units, exp + 1)))
