"""Joins to the zone dimension (or any small lookup)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every executor.  The zone
# lookup has a few hundred rows and does not grow with the trips.
BROADCAST_MAX_ROWS = 200_000


# Outcomes of earlier size checks: (context, plan hash, input files, limit) -> fits.
# Rewritten tables get new file names, so a changed input is checked again.
_checked: dict[tuple, bool] = {}


def fits_in(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``).

    The answer is remembered for the same plan over the same files in the
    same Spark context, so a lookup joined by many jobs is counted once.
    """
    key = (id(df.sparkSession.sparkContext), df.semanticHash(),
           tuple(sorted(df.inputFiles())), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    A larger side is left to the planner (sort-merge or, with adaptive
    execution, shuffled hash join).
    """
    return F.broadcast(df) if fits_in(df, max_rows) else df


def join_role(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
              columns: Sequence[str], prefix: str, how: str = "inner") -> DataFrame:
    """Attach lookup columns for one role of a key, named ``prefix + column``."""
    key_alias = f"_{prefix}key"
    side = lookup.select(F.col(lookup_key).alias(key_alias),
                         *[F.col(c).alias(prefix + c) for c in columns])
    return facts.join(side, facts[fact_key] == side[key_alias], how).drop(key_alias)


def join_two_roles(facts: DataFrame, zones: DataFrame, pickup_key: str, dropoff_key: str,
                   columns: Sequence[str] = ("borough", "zone"),
                   prefixes: Sequence[str] = ("pickup_", "dropoff_"),
                   zone_key: str = "locationid") -> DataFrame:
    """Inner-join one dimension twice, as pickup and as dropoff.

    Trips whose id is null or absent from the dimension drop out.  The
    dimension is broadcast when its size allows, so the trips are not
    shuffled.
    """
    z = bounded_broadcast(zones.select(zone_key, *columns))
    out = join_role(facts, z, pickup_key, zone_key, columns, prefixes[0])
    return join_role(out, z, dropoff_key, zone_key, columns, prefixes[1])


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is not exactly 'Unknown' (nulls are dropped too)."""
    return zones.filter(F.col("borough") != F.lit("Unknown"))


def join_known_zones(facts: DataFrame, zones: DataFrame, pickup_key: str,
                     dropoff_key: str) -> DataFrame:
    """Two-role join on the zones that are not 'Unknown'."""
    return join_two_roles(facts, known_zones(zones), pickup_key, dropoff_key)


def join_aggregate_to_dim(aggregated: DataFrame, dim: DataFrame, key: str,
                          dim_key: str) -> DataFrame:
    """Attach dimension rows to an already aggregated table (inner)."""
    d = bounded_broadcast(dim)
    return aggregated.join(d, aggregated[key] == d[dim_key], "inner")
