"""Row selection: look-back windows, optional filters, latest row, busiest pairs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("station_uri", "route_uri")


def as_list(values: str | Iterable[str] | None) -> list[str]:
    """A list or comma-separated text of names: empty items dropped, nothing trimmed."""
    if values is None:
        return []
    if isinstance(values, str):
        return [v for v in values.split(",") if v]
    return [v for v in values if v]


def since(df: DataFrame, as_of: int, minutes: int, column: str = "dep_ts") -> DataFrame:
    """Rows with ``column >= as_of - 60 * minutes``; no upper bound, null fails.

    On a table partitioned by ``dep_date`` (the UTC date of ``dep_ts``) the
    matching date predicate is added as well, so old date partitions are not
    listed or read.
    """
    cutoff = int(as_of) - 60 * int(minutes)
    out = df.where(F.col(column) >= F.lit(cutoff))
    if column == "dep_ts" and "dep_date" in df.columns:
        out = out.where(F.col("dep_date") >= F.date_from_unix_date(F.lit(cutoff // 86400)))
    return out


def where_equal(df: DataFrame, **filters: str | None) -> DataFrame:
    """Exact, case-sensitive equality filters; ``None`` or ``""`` means no filter."""
    for col, value in filters.items():
        if value:
            df = df.where(F.col(col) == F.lit(value))
    return df


def where_in(df: DataFrame, **filters: str | Iterable[str] | None) -> DataFrame:
    """IN-list filters, ANDed; an empty list (after splitting text) means no filter."""
    for col, values in filters.items():
        items = as_list(values)
        if items:
            df = df.where(F.col(col).isin(items))
    return df


def latest_row(departures: DataFrame) -> DataFrame:
    """One row: the greatest ``dep_ts``, ties by greatest station then route (nulls lowest).

    Rows with a null ``dep_ts`` are ignored; with none left the row is all nulls.
    The global ``max`` of a struct runs as a partial aggregation, so only one
    row per task reaches the final step.
    """
    key = F.struct("dep_ts", "station_uri", "route_uri")
    best = departures.where(F.col("dep_ts").isNotNull()).agg(F.max(key).alias("_m"))
    return best.select(
        F.col("_m.dep_ts").alias("dep_ts"),
        F.col("_m.station_uri").alias("station_uri"),
        F.col("_m.route_uri").alias("route_uri"),
    )


def pair_counts(departures: DataFrame) -> DataFrame:
    """Rows per (station_uri, route_uri); a null station or route is a group of its own."""
    return departures.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("cnt"))


def top_n(counts: DataFrame, n: int, count_col: str = "cnt", keys: Iterable[str] = PAIR) -> DataFrame:
    """The ``n`` rows with the greatest count, ties by keys ascending with nulls first.

    Planned as a ``TakeOrderedAndProject``: every task keeps its own best ``n``
    and only those reach the final merge.
    """
    keys = list(keys)
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]
    ranked = counts.orderBy(*order).limit(int(n))
    w = Window.orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(w)).select("rank", *keys, count_col)


def restrict_to_pairs(metrics: DataFrame, pairs: DataFrame, exact: bool = False) -> DataFrame:
    """Keep metrics on the given pairs; no pairs means no restriction.

    Independent (default): the station must be among the pairs' stations and
    the route among their routes, which admits pairs outside the list.  Exact:
    the (station, route) pair must be one of the pairs, null equal to null.
    ``pairs`` is a top-n result, so it is small by construction and is
    broadcast.
    """
    keys = F.broadcast(pairs.select(*PAIR))
    unrestricted = metrics.where(~pairs.exists())
    restricted = metrics
    if exact:
        cond = _null_safe(restricted, keys, PAIR)
        kept = restricted.join(keys, cond, "left_semi")
    else:
        st = F.broadcast(keys.select("station_uri").distinct())
        rt = F.broadcast(keys.select("route_uri").distinct())
        kept = restricted.join(st, restricted["station_uri"].eqNullSafe(st["station_uri"]), "left_semi")
        kept = kept.join(rt, kept["route_uri"].eqNullSafe(rt["route_uri"]), "left_semi")
    return kept.unionByName(unrestricted)


def _null_safe(left: DataFrame, right: DataFrame, cols: Iterable[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
