"""Join helpers: broadcast a derived key table only behind a checked size, null-safe keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.session import checkpoint_dir

log = logging.getLogger(__name__)

# Largest key table (rows) that is broadcast. Key tables here hold a handful of narrow columns
# (a day, a run date, a base), so this keeps a broadcast well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


class KeyTable:
    """A small derived table, materialised once, broadcast only if its row count is checked.

    The table is checkpointed to the shared checkpoint folder, which cuts its lineage and gives
    an exact row count. Up to ``limit`` rows it is handed out with a broadcast hint; beyond,
    as is, so the join shuffles instead.
    """

    def __init__(self, keys: DataFrame, limit: int = BROADCAST_ROW_LIMIT):
        checkpoint_dir(keys.sparkSession)
        self.frame = keys.checkpoint(eager=True)
        self.rows = self.frame.count()
        self.small = self.rows <= limit
        if not self.small:
            log.info("key table of %d rows exceeds the broadcast limit %d; shuffle join", self.rows, limit)

    def side(self, *columns: str) -> DataFrame:
        """The table (or some of its columns) as a join side."""
        frame = self.frame.select(*columns) if columns else self.frame
        return F.broadcast(frame) if self.small else frame


def bounded_broadcast(keys: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """:class:`KeyTable` of ``keys`` as a join side."""
    return KeyTable(keys, limit).side()


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null. Only the left side's columns remain for
    semi and anti joins; for other joins the right side's key copies are dropped."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__key{i}")
    cond = reduce(
        lambda a, b: a & b,
        [left[k].eqNullSafe(renamed[f"__key{i}"]) for i, k in enumerate(keys)],
    )
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__key{i}" for i in range(len(keys))])
