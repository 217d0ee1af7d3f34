"""Municipalities in groups of similar risk patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlake.operators.ranks import with_positions
from enerlake.plans.risk import STANDARDIZED

KEY = ["codigo_municipio", "anio"]
AXES = list(STANDARDIZED)
#: Centres that move less than this have settled.
SETTLED = 0.002

Point = tuple[float, ...]


def _distance(centre: Sequence[float | Column]) -> Column:
    return F.sqrt(sum((F.pow(F.col(axis) - at, F.lit(2.0)) for axis, at in zip(AXES, centre)), F.lit(0.0)))


def _nearest(centres: Sequence[Point]) -> Column:
    """Number (from 0) of the nearest centre; of equally near ones the first."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("at")) for i, c in enumerate(centres)]))["at"]


def _means(points: DataFrame, group: Column, k: int) -> list[Point]:
    """Centres of the groups; points far from theirs stand in for groups that are missing."""
    # Decimal sums don't depend on the order of the rows, so a rerun gives the same centres.
    means = [(F.sum(F.col(axis).cast("decimal(28,15)")).cast("double") / F.count(F.lit(1))).alias(axis) for axis in AXES]
    grouped = points.withColumn("_group", group)
    found = [tuple(r[axis] for axis in AXES) for r in grouped.groupBy("_group").agg(*means).orderBy("_group").collect()]
    while found and len(found) < k:
        apart = F.array_min(F.array(*[_distance(c) for c in found]))
        far = points.agg(F.max(F.struct(apart.alias("apart"), *AXES)).alias("far")).first()["far"]
        if far["apart"] <= SETTLED:
            break
        found.append(tuple(far[axis] for axis in AXES))
    return found


def municipality_risk_groups(profile: DataFrame, k: int = 4) -> DataFrame:
    """``profile`` rows with all three standardized indicators, split into ``k`` groups of similar ones (k-means).

    The groups start as equal shares by income. Every row then goes to the
    nearest centre and the centres to the mean of their rows until they
    settle, so only ``k`` rows at a time leave the executors. Groups count from
    1, the poorest; ``distance`` is that to the centre. There are fewer groups
    only if there are fewer different rows, and none without rows.
    """
    known = profile.select(*KEY, *AXES).dropna(subset=AXES)
    # Negative zero would tell equal points apart.
    known = known.withColumns({axis: F.col(axis) + F.lit(0.0) for axis in AXES})
    points = with_positions(known, [], [AXES[0], *KEY]).checkpoint()
    centres = _means(points, F.floor(F.col("position") * k / F.col("group_rows")), k)
    moved = bool(centres)
    while moved:
        new = _means(points, _nearest(centres), k)
        moved = len(new) != len(centres) or any(abs(a - b) > SETTLED for c, d in zip(centres, new) for a, b in zip(c, d))
        if moved:
            centres = new
    if not centres:
        return points.select(*KEY, *AXES, F.lit(None).cast("int").alias("risk_group"), F.lit(None).cast("double").alias("distance"))
    # ``new`` holds the means of the last split, in the order of its groups.
    order = sorted(range(len(new)), key=lambda i: new[i])
    ranks = F.array(*[F.lit(order.index(i) + 1) for i in range(len(new))])
    means = F.array(*[F.struct(*[F.lit(v).alias(axis) for v, axis in zip(c, AXES)]) for c in new])
    placed = points.withColumn("_group", _nearest(centres)).withColumn("_centre", F.get(means, F.col("_group")))
    return placed.select(*KEY, *AXES, F.get(ranks, F.col("_group")).alias("risk_group"),
                         _distance([F.col(f"_centre.{axis}") for axis in AXES]).alias("distance"))
