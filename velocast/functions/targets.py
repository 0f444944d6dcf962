"""Target transforms: log, offset log, their inverses, and the zero floor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset added before taking logs of components that may be zero.
COMPONENT_OFFSET = 0.0001


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_target(c: str | Column) -> Column:
    """Natural log; callers keep only positive values (see ``positive``)."""
    return F.ln(_c(c).cast("double"))


def positive(c: str | Column) -> Column:
    return _c(c) > 0


def offset_log_target(c: str | Column, eps: float = COMPONENT_OFFSET) -> Column:
    return F.ln(_c(c).cast("double") + F.lit(eps))


def inverse_target(c: str | Column, eps: float = 0.0) -> Column:
    """``exp(c) - eps``: back to the original scale, no bias correction."""
    out = F.exp(_c(c))
    return out - F.lit(eps) if eps else out


def clamp_zero(c: str | Column) -> Column:
    """Floor at zero; NULL stays NULL (``greatest`` would turn it into 0)."""
    col = _c(c)
    return F.when(col < 0, F.lit(0.0)).otherwise(col)
