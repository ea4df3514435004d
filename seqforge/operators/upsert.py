"""Keyed upserts on append-only data: the highest version of each key wins.

A wide-column table replaces a key's other columns on every write.  On plain
files we append every write with its ``version`` and resolve on read: one row
per key, taken whole from its highest version.  Replayed writes carry the same
version, so they change nothing.  The aggregate combines map-side, so a hot
key costs one partial row per task, not one task for all of its writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.schema import KEY_COLUMNS


def resolve_latest(rows: DataFrame, key: Sequence[str] = tuple(KEY_COLUMNS),
                   version: str = "version", keep_version: bool = True) -> DataFrame:
    """One row per ``key`` with every column from the highest ``version``."""
    payload = [c for c in rows.columns if c not in key and c != version]
    carried = payload + ([version] if keep_version else [])
    winner = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(version))
    return (rows.groupBy(*key).agg(winner.alias("_w"))
            .select(*key, *[F.col(f"_w.{c}").alias(c) for c in carried]))


def superseded(rows: DataFrame, key: Sequence[str], version: str = "version") -> DataFrame:
    """Rows that are not their key's highest version, joined to the winner.

    Adds ``winner_description`` for the description the winner carries.
    """
    latest = (rows.groupBy(*key)
              .agg(F.max(F.col(version)).alias("_top"),
                   F.max_by(F.col("description"), F.col(version)).alias("winner_description")))
    return (rows.join(latest, list(key))
            .where(F.col(version) < F.col("_top"))
            .drop("_top"))
