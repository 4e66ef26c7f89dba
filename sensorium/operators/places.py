"""The nearest labelled place of a GPS fix, found through ever smaller cells.

Positions become points in space, in metres from the centre of the earth. There, neither the poles nor the 180th meridian are
special, and of two points the one nearer in a straight line is also nearer on the ground. Space is cut into cubes of ``REACH`` metres. A
fix starts with the cubes around it that hold a labelled fix and splits them again and again. Each cube knows one fix inside it,
whose distance is enough to discard every cube that lies wholly further away. So a fix is compared with a few
cubes a step and with the few labelled fixes of the last ones, even where thousands of fixes lie at one address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0
#: How far a label reaches, in metres.
REACH = 250.0
#: Each step cuts the side of a cube by SPLIT; after STEPS steps it is about a quarter of a metre.
SPLIT, STEPS = 4, 5
#: Metres that rounding may hide.
_SLACK = 1e-3
_AXES = ("x", "y", "z")


def _in_space(latitude: Column, longitude: Column) -> list[Column]:
    across = EARTH_METRES * F.cos(F.radians(latitude))
    return [across * F.cos(F.radians(longitude)), across * F.sin(F.radians(longitude)), EARTH_METRES * F.sin(F.radians(latitude))]


def ground_distance(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in metres by the haversine formula, exact for near points too."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(axis: str, side: float) -> Column:
    return F.floor(F.col(axis) / F.lit(side))


def _squares(differences: list[Column]) -> Column:
    return F.sqrt(sum((d * d for d in differences[1:]), differences[0] * differences[0]))


def nearest_labels(fixes: DataFrame, labelled: DataFrame, key: str = "user_id", reach: float = REACH) -> DataFrame:
    """``fix_id``, ``key``, ``place_label`` and ``distance_m`` of every row of ``fixes``: the label of the nearest row of ``labelled`` with the same key.

    Both need ``fix_id``, ``key``, ``latitude`` and ``longitude``, and ``fix_id`` must be unique. Of equally near fixes the one with the smallest id counts.
    Distances that differ by less than a micrometre are equal. Label and distance are null when none lies within ``reach`` metres.
    """
    space = lambda df: [c.alias(a) for a, c in zip(_AXES, _in_space(F.col("latitude"), F.col("longitude")), strict=True)]
    asked = fixes.select("fix_id", key, "latitude", "longitude", *space(fixes))
    # Labelled fixes at one spot are equally near, so the one with the smallest id stands for all.
    spots = labelled.groupBy(key, "latitude", "longitude").agg(F.min(F.struct("fix_id", "place_label")).alias("best"))
    spots = spots.select(key, "latitude", "longitude", "best", *space(spots))

    def cubes(side: float) -> DataFrame:
        """Cubes with a labelled fix: the cube, its parent, and the position of one fix inside."""
        named = [_cube(a, side).alias(f"c{a}") for a in _AXES]
        above = [_cube(a, side * SPLIT).alias(f"p{a}") for a in _AXES]
        known = F.min(F.struct(*(F.col(a).alias(f"k{a}") for a in _AXES))).alias("known")
        return spots.select(key, *named, *above, *_AXES).groupBy(key, *(f"c{a}" for a in _AXES), *(f"p{a}" for a in _AXES)).agg(known)

    def kept(pairs: DataFrame, side: float) -> DataFrame:
        """Pairs of fix and cube where the cube may hold the nearest labelled fix."""
        outside = [F.greatest(F.col(f"c{a}") * side - F.col(a), F.col(a) - (F.col(f"c{a}") + 1) * side, F.lit(0.0)) for a in _AXES]
        ranged = pairs.withColumn("least", _squares(outside)).withColumn("most", _squares([F.col(a) - F.col(f"known.k{a}") for a in _AXES]))
        ranged = ranged.where(F.col("least") <= reach + _SLACK)
        held = [c for c in ranged.columns if c.startswith("c") or c == "least"]
        near = ranged.groupBy("fix_id", key, *_AXES).agg(F.min("most").alias("bound"), F.collect_list(F.struct(*held)).alias("cubes"))
        # A fix meets few cubes at a time, so their list is short.
        left = near.select("fix_id", key, *_AXES, F.explode(F.filter("cubes", lambda c: c["least"] <= F.col("bound") + _SLACK)).alias("cube"))
        return left.select("fix_id", key, *_AXES, *(F.col(f"cube.c{a}").alias(f"p{a}") for a in _AXES))

    around = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    pairs = asked.select("fix_id", key, *_AXES)
    for a in _AXES:
        pairs = pairs.select("*", F.explode(around).alias(f"d{a}")).withColumn(f"c{a}", _cube(a, reach) + F.col(f"d{a}")).drop(f"d{a}")
    first = cubes(reach).drop(*(f"p{a}" for a in _AXES))
    pairs = kept(pairs.join(first, [key, *(f"c{a}" for a in _AXES)]), reach)
    side = reach
    for _ in range(STEPS):
        side /= SPLIT
        pairs = kept(pairs.join(cubes(side), [key, *(f"p{a}" for a in _AXES)]), side)
    last = spots.select(
        key, *(_cube(a, side).alias(f"p{a}") for a in _AXES), F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), "best"
    )
    met = pairs.select("fix_id", key, *(f"p{a}" for a in _AXES)).join(asked.select("fix_id", "latitude", "longitude"), "fix_id")
    distance = ground_distance(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    nearest = (
        met.join(last, [key, *(f"p{a}" for a in _AXES)]).groupBy("fix_id")
        .agg(F.min(F.struct(F.round(distance, 6).alias("order"), F.col("best.fix_id").alias("of"), distance.alias("distance_m"), F.col("best.place_label").alias("place_label"))).alias("near"))
        .where(F.col("near.distance_m") <= reach)
    )
    return fixes.select("fix_id", key).join(nearest, "fix_id", "left").select("fix_id", key, "near.place_label", "near.distance_m")
