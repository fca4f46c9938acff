"""Spatial operators: exact nearest neighbours, points within a distance, points in areas, hexagonal binning.

Positions are compared as points of the unit sphere, so poles and the date
line need no special case.

The nearest-neighbour search adapts to the density of the points.  They are
ordered along a space-filling curve and cut into runs of RUN_POINTS, so that a
dense cluster has many small runs and an empty region shares one.  The closest
point of its own run bounds how far a point must look; it then visits only the
other runs whose bounding box lies within that bound.  No comparison is ever
wider than one run, however close together the points are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import asin, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from civicframe.session import saved

RUN_POINTS = 64
AXES = ("_x", "_y", "_z")
# Cells of level k have sides of 2 / 8^k as chords of the unit sphere: from the whole sphere down to a centimetre.
FINEST_LEVEL = 10
CURVE_BITS = 20


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def _interleaved(numbers: Sequence[Column], bits: int) -> Column:
    """One number that takes the bits of several in turn, so that close points get close numbers."""
    placed = [F.shiftleft(F.shiftright(n, b).bitwiseAND(F.lit(1)), b * len(numbers) + i)
              for b in range(bits) for i, n in enumerate(numbers)]
    return reduce(lambda a, b: a.bitwiseOR(b), placed)


def _side(level: Column) -> Column:
    return F.lit(2.0) / F.pow(F.lit(8.0), level)


def _level_of(width: Column) -> Column:
    """The finest level whose cells are at least ``width`` wide."""
    found = F.floor(F.log2(F.lit(2.0) / F.greatest(width, F.lit(1e-300))) / 3)
    return F.greatest(F.lit(0), F.least(found, F.lit(FINEST_LEVEL))).cast("int")


def _in_cells(rows: DataFrame, ends: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Each row once per cell of its ``_level`` that the box between ``ends`` touches."""
    for axis, (low, high) in ends.items():
        side = _side(F.col("_level"))
        rows = rows.withColumn(f"_cell{axis}", F.explode(F.sequence(F.floor(low / side), F.floor(high / side))))
    return rows


def _runs(points: DataFrame) -> DataFrame:
    """Cut distinct points into runs of neighbours along a space-filling curve: adds ``_run`` and ``_last``.

    ``_last`` marks the last point of a full run.

    The result is written, because ranges are sampled anew whenever they are computed.
    """
    steps = [F.least(F.floor((F.col(a) + 1) * 2 ** (2 * CURVE_BITS - 1)), F.lit(4 ** CURVE_BITS - 1)) for a in AXES]
    coarse = _interleaved([F.shiftright(n, CURVE_BITS) for n in steps], CURVE_BITS)
    fine = _interleaved([n.bitwiseAND(F.lit(2 ** CURVE_BITS - 1)) for n in steps], CURVE_BITS)
    curve = points.select("*", coarse.alias("_coarse"), fine.alias("_fine")).repartitionByRange(
        "_coarse", "_fine").sortWithinPartitions("_coarse", "_fine")
    # Ids count up within a partition, from a multiple of RUN_POINTS.
    numbered = curve.drop("_coarse", "_fine").withColumn("_id", F.monotonically_increasing_id())
    return saved(numbered.select("*", F.floor(F.col("_id") / RUN_POINTS).alias("_run"),
                                 (F.col("_id") % RUN_POINTS == RUN_POINTS - 1).alias("_last")).drop("_id"), "curve-runs")


def _closest(pairs: DataFrame) -> DataFrame:
    """Per point, the distance to the closest of the other points it is paired with."""
    other = (F.col("_lat") != F.col("_blat")) | (F.col("_lon") != F.col("_blon"))
    km = haversine_km(F.col("_lat"), F.col("_lon"), F.col("_blat"), F.col("_blon"))
    return pairs.where(other).groupBy("_lat", "_lon").agg(F.min(km).alias("_km"))


def nearest_neighbour_km(points: DataFrame, pid: str, lat: str, lon: str) -> DataFrame:
    """Great-circle distance from each point to its closest other point (exact).

    Points at identical coordinates get 0; a point with no other point gets
    null.  Returns (pid, nearest_km).  Rows with a null coordinate must be
    removed by the caller.
    """
    pts = points.select(F.col(pid).alias("_id"), F.col(lat).cast("double").alias("_lat"),
                        F.col(lon).cast("double").alias("_lon"))
    # Identical coordinates are one location; such points are at distance 0.
    locs = pts.groupBy("_lat", "_lon").agg(F.count(F.lit(1)).alias("_mult"))
    locs = _runs(locs.select("*", *[v.alias(a) for a, v in zip(AXES, _unit_vector(F.col("_lat"), F.col("_lon")))]))
    members = locs.select("_run", F.col("_lat").alias("_blat"), F.col("_lon").alias("_blon"))
    # The last point of a run is also a guest of the next, which may hold a single point.
    guests = locs.where("_last").select((F.col("_run") + 1).alias("_run"), F.col("_lat").alias("_blat"), F.col("_lon").alias("_blon"))
    own = _closest(locs.join(members.unionByName(guests), "_run"))
    known = saved(locs.join(own, ["_lat", "_lon"], "left"), "closest-in-run")

    boxes = locs.groupBy("_run").agg(*[end(a).alias(f"{name}{a}") for a in AXES
                                       for name, end in (("_min", F.min), ("_max", F.max))])
    extent = F.greatest(*[F.col(f"_max{a}") - F.col(f"_min{a}") for a in AXES])
    # A box stands in the cells of its own size, where larger cells' visitors look past it, and in all larger
    # ones, where a point that must look that far finds it whatever its size.
    boxes = boxes.withColumn("_own", _level_of(extent))
    levels = sorted(row[0] for row in boxes.select("_own").distinct().collect())  # at most FINEST_LEVEL + 1
    boxes = boxes.withColumn("_place", F.explode(F.concat(
        F.transform(F.sequence(F.lit(0), F.col("_own")), lambda k: F.struct(k.alias("level"), F.lit(True).alias("any"))),
        F.array(F.struct(F.col("_own").alias("level"), F.lit(False).alias("any"))))))
    boxes = _in_cells(boxes.select("*", F.col("_place.level").alias("_level"), F.col("_place.any").alias("_any")),
                      {a: (F.col(f"_min{a}"), F.col(f"_max{a}")) for a in AXES})

    # The chord of the distance found so far, widened by more than its rounding error.
    reach = F.coalesce(2 * F.sin(F.col("_km") / (2 * EARTH_RADIUS_KM)) * (1 + 1e-9) + 1e-14, F.lit(2.0))
    asks = known.select("_lat", "_lon", *AXES, F.col("_run").alias("_home"), reach.alias("_reach")).withColumn(
        "_far", _level_of(2 * F.col("_reach")))
    larger = F.filter(F.array(*[F.lit(k) for k in levels]).cast("array<int>"), lambda k: k < F.col("_far"))
    asks = asks.withColumn("_place", F.explode(F.concat(
        F.transform(larger, lambda k: F.struct(k.alias("level"), F.lit(False).alias("any"))),
        F.array(F.struct(F.col("_far").alias("level"), F.lit(True).alias("any"))))))
    asks = _in_cells(asks.select("*", F.col("_place.level").alias("_level"), F.col("_place.any").alias("_any")),
                     {a: (F.col(a) - F.col("_reach"), F.col(a) + F.col("_reach")) for a in AXES})
    gap = reduce(lambda a, b: a + b, [
        F.pow(F.greatest(F.col(f"_min{a}") - F.col(a), F.col(a) - F.col(f"_max{a}"), F.lit(0.0)), 2) for a in AXES])
    visits = asks.drop("_place").join(boxes.select("_run", "_level", "_any", *[f"_cell{a}" for a in AXES], *[
        f"{end}{a}" for a in AXES for end in ("_min", "_max")]), ["_level", "_any", *[f"_cell{a}" for a in AXES]])
    visits = visits.where((F.col("_run") != F.col("_home")) & (gap <= F.pow("_reach", F.lit(2)))).select(
        "_lat", "_lon", "_run").distinct()
    abroad = _closest(visits.join(members, "_run")).withColumnRenamed("_km", "_abroad")
    nearest = F.when(F.col("_mult") > 1, F.lit(0.0)).otherwise(F.least("_km", "_abroad"))
    located = known.join(abroad, ["_lat", "_lon"], "left").select("_lat", "_lon", nearest.alias("_nearest"))
    return pts.join(located, ["_lat", "_lon"]).select(F.col("_id").alias(pid), F.col("_nearest").alias("nearest_km"))


def pairs_within_km(points: DataFrame, pid: str, lat: str, lon: str, km: float) -> DataFrame:
    """Every ordered pair of different points at most ``km`` apart: (pid, neighbour).

    ``pid`` must be unique; points lacking a coordinate are skipped.  A point
    asks the 27 cells around it, whose sides are as long as the distance.
    """
    side = 2 * sin(min(km / (2 * EARTH_RADIUS_KM), asin(1.0))) * (1 + 1e-9) + 1e-12
    placed = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(pid), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
        *[F.floor(v / side).alias(a) for a, v in zip(AXES, _unit_vector(F.col(lat), F.col(lon)))])
    others = placed.select(F.col(pid).alias("neighbour"), F.col("_lat").alias("_blat"), F.col("_lon").alias("_blon"), *AXES)
    for a in AXES:
        placed = placed.withColumn(a, F.explode(F.sequence(F.col(a) - 1, F.col(a) + 1)))
    near = haversine_km(F.col("_lat"), F.col("_lon"), F.col("_blat"), F.col("_blon")) <= km
    return placed.join(others, list(AXES)).where((F.col(pid) != F.col("neighbour")) & near).select(pid, "neighbour")


# Cell sizes of the area index are powers of two of a degree, from about 100 m up to the whole globe; points look
# only in the sizes that some area has.
AREA_LEVELS = (-10, 9)


def points_in_areas(points: DataFrame, pid: str, areas: DataFrame, keys: Sequence[str], boundary: str,
                    lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Which areas each point lies in: (pid, keys), one row per point and area.

    ``boundary`` is an array of (lat, lon) structs, a ring of straight edges in
    degrees whose last point joins its first; points lacking a coordinate are
    skipped.  A point is inside when an odd number of edges pass east of it.

    An area is registered in the cells its bounding box touches, at the level
    whose cells are as large as the box, so at most four; a point asks its cell
    of each level.  Only those pairs are tested.
    """
    ring = F.filter(boundary, lambda p: p["lat"].isNotNull() & p["lon"].isNotNull())
    rings = areas.select(*keys, ring.alias("_ring")).where(F.size("_ring") > 0)
    turned = F.concat(F.slice("_ring", 2, F.size("_ring")), F.slice("_ring", 1, 1))
    edges = F.zip_with("_ring", turned, lambda a, b: F.struct(
        a["lat"].alias("lat1"), a["lon"].alias("lon1"), b["lat"].alias("lat2"), b["lon"].alias("lon2")))
    boxes = rings.select(*keys, edges.alias("_edges"), *[
        end(F.col(f"_ring.{c}")).alias(f"_{c}_{name}")
        for c in ("lat", "lon") for name, end in (("min", F.array_min), ("max", F.array_max))])
    extent = F.greatest(F.col("_lat_max") - F.col("_lat_min"), F.col("_lon_max") - F.col("_lon_min"),
                        F.lit(2.0 ** AREA_LEVELS[0]))
    level = F.least(F.ceil(F.log2(extent)), F.lit(AREA_LEVELS[1])).cast("int")

    def cell(value: Column) -> Column:
        return F.floor(value / F.pow(F.lit(2.0), F.col("_level"))).cast("long")

    homes = boxes.withColumn("_level", level)
    levels = sorted(row[0] for row in homes.select("_level").distinct().collect())  # at most 20
    for c in ("lat", "lon"):
        touched = F.sequence(cell(F.col(f"_{c}_min")), cell(F.col(f"_{c}_max")))
        homes = homes.withColumn(f"_{c}_cell", F.explode(touched))
    asks = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(pid), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
        F.explode(F.array(*[F.lit(k) for k in levels]).cast("array<int>")).alias("_level")).select(
        "*", cell(F.col("_lat")).alias("_lat_cell"), cell(F.col("_lon")).alias("_lon_cell"))

    def passes_east(e: Column) -> Column:
        crosses = (e["lat1"] <= F.col("_lat")) != (e["lat2"] <= F.col("_lat"))
        share = F.try_divide(F.col("_lat") - e["lat1"], e["lat2"] - e["lat1"])
        return crosses & (e["lon1"] + share * (e["lon2"] - e["lon1"]) > F.col("_lon"))

    near = asks.join(homes.select(*keys, "_edges", "_level", "_lat_cell", "_lon_cell"),
                     ["_level", "_lat_cell", "_lon_cell"])
    return near.where(F.size(F.filter("_edges", passes_east)) % 2 == 1).select(pid, *keys)


def hexbin_cells(df: DataFrame, x: str, y: str, gridsize: int = 25) -> DataFrame:
    """Assign each point to a hexagonal cell over the points' extent.

    ``gridsize`` hexagons span x; floor(gridsize / sqrt(3)) span y.  A
    zero-width axis at v is widened to v ± 0.1·|v| (±0.1 at 0), and x is
    padded by 1e-9 of its width.  Adds ``cell_x`` and ``cell_y``, the cell
    centre.  The extent is one small aggregate row joined to every point.
    """
    nx, ny = gridsize, int(gridsize / 3 ** 0.5)
    ext = df.agg(F.min(x).alias("_x0"), F.max(x).alias("_x1"), F.min(y).alias("_y0"), F.max(y).alias("_y1"))

    def widen(lo, hi):
        v = F.col(lo)
        pad = F.when(v == 0, F.lit(0.1)).otherwise(F.abs(v) * 0.1)
        same = F.col(lo) == F.col(hi)
        return (F.when(same, F.col(lo) - pad).otherwise(F.col(lo)),
                F.when(same, F.col(hi) + pad).otherwise(F.col(hi)))

    x0, x1 = widen("_x0", "_x1")
    y0, y1 = widen("_y0", "_y1")
    ext = ext.select(x0.alias("_x0"), x1.alias("_x1"), y0.alias("_y0"), y1.alias("_y1"))
    pad = (F.col("_x1") - F.col("_x0")) * F.lit(1e-9)
    ext = ext.select((F.col("_x0") - pad).alias("_x0"), (F.col("_x1") + pad).alias("_x1"), "_y0", "_y1")
    ext = ext.select("*", ((F.col("_x1") - F.col("_x0")) / nx).alias("_sx"),
                     ((F.col("_y1") - F.col("_y0")) / ny).alias("_sy"), F.lit(0).alias("_one"))
    pts = df.withColumn("_one", F.lit(0)).join(F.broadcast(ext), "_one")
    ix = (F.col(x) - F.col("_x0")) / F.col("_sx")
    iy = (F.col(y) - F.col("_y0")) / F.col("_sy")
    ax, ay = F.bround(ix, 0), F.bround(iy, 0)
    bx, by = F.floor(ix) + 0.5, F.floor(iy) + 0.5
    da = F.pow(ix - ax, 2) + 3 * F.pow(iy - ay, 2)
    db = F.pow(ix - bx, 2) + 3 * F.pow(iy - by, 2)
    use_a = da < db
    i = F.when(use_a, ax).otherwise(bx)
    j = F.when(use_a, ay).otherwise(by)
    return pts.select(*df.columns, (F.col("_x0") + F.col("_sx") * i).alias("cell_x"),
                      (F.col("_y0") + F.col("_sy") * j).alias("cell_y"))
