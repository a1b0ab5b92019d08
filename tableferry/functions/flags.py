"""Predicates on the 'Y'/'N' stage flags of a status row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.schemas import FLAGS


def all_flags_set(*flags: str) -> Column:
    """Return true if all the flags are exactly 'Y'."""
    return F.expr(" AND ".join(f"{flag} = 'Y'" for flag in flags))


def no(*flags: str) -> Column:
    """Return true if all the flags are exactly 'N'. An invalid flag satisfies neither ``all_flags_set`` nor ``no``."""
    return F.expr(" AND ".join(f"{flag} = 'N'" for flag in flags))


def any_flag_set(*flags: str) -> Column:
    """Return true if at least one of the flags is exactly 'Y'."""
    return F.expr(f"'Y' IN ({', '.join(flags)})")


def concat_flags() -> Column:
    """Concatenate the nine flags into one string, such as 'NYNYNNNNN' for a table pending upload."""
    return F.concat(*FLAGS)
