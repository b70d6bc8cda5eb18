"""The nearest places that have something in common, however far they are.

Places lie on a sphere, so they are put into the cells of a grid in space: no pole and no meridian is special. Every cell
also gets the places up to a radius around it, so a task finds the nearest neighbours of the cell's own places by itself,
and only those leave it. The first round's cells are the largest ones of which none is crowded. A place that has enough
neighbours nearer than the radius is done. What the others have in common with places nearby is rare; they go on with
larger radii, among the places with the same tag alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.session import new_output_dir

EARTH_M = 6_371_000.0
#: A radius in metres that reaches every place, and the smallest one.
WORLD_M = 100.0 * 2**18
LEAST_M = 100.0
#: The most places in a cell of the first round, if cells that small exist.
CROWDED = 1500
#: Pairs of places that a task compares at once.
PAIRS = 100_000
#: Up to so many open places, the cells that they lie in are sent to every task.
FEW_OPEN = 2_000_000

_PLACE = "id string, latitude double, longitude double, tags array<string>"
_FOUND = "array<struct<distance_m: bigint, other: string>>"


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once and read back."""
    path = new_output_dir(df.sparkSession, "nearest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_axes(places: DataFrame) -> DataFrame:
    """Adds the place in space, in metres."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": EARTH_M * F.cos(lat) * F.cos(lon), "y": EARTH_M * F.cos(lat) * F.sin(lon), "z": EARTH_M * F.sin(lat)})


def _cell(radius: float, way: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cell, four radii wide, of a place moved by the radius along each axis."""
    return F.struct(*[F.floor((F.col(a) + w * radius) / (4 * radius)).alias(a) for a, w in zip("xyz", way)])


def _first_radius(places: DataFrame) -> float:
    """The largest radius, by halves, whose cells are not crowded."""
    radius = WORLD_M
    while radius > LEAST_M:
        most = places.groupBy(_cell(radius).alias("cell")).count().agg(F.max("count")).first()[0] or 0
        if most <= CROWDED:
            break
        # the fullest of four parts holds a quarter at least
        radius = max(LEAST_M, radius / 2 ** max(1, int(math.log(most / CROWDED, 4))))
    return radius


def _offers(places: DataFrame, count: int) -> DataFrame:
    """The places that can be among the nearest: of those at one point with one tag, the first few are nearest to everyone."""
    point = ["latitude", "longitude"]
    full = _kept(places.groupBy(*point).count().where(F.col("count") > count + 1).select(*point))
    if full.isEmpty():
        return places
    first = Window.partitionBy("tag", *point).orderBy("id")
    few = (places.join(full, point, "left_semi").select("id", *point, F.explode("tags").alias("tag"))
           .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= count + 1)
           .groupBy("id", *point).agg(F.collect_list("tag").alias("tags")))
    return _kept(places.join(full, point, "left_anti").unionByName(_with_axes(few)))


def _in_space(places: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latitudes and longitudes in radians, and the points in metres."""
    lat, lon = (np.radians(places[c].to_numpy()) for c in ("latitude", "longitude"))
    return lat, lon, EARTH_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _tag_bits(*sides: pa.Table) -> list[np.ndarray]:
    """For each side a row of bits for every place: the tags it has, of all tags on any side."""
    lists = [s["tags"].combine_chunks() for s in sides]
    codes = pa.chunked_array([pc.list_flatten(t) for t in lists]).combine_chunks().dictionary_encode()
    out, start = [], 0
    for tags in lists:
        rows = pc.list_parent_indices(tags).to_numpy()
        code = codes.indices.to_numpy()[start:start + len(rows)].astype(np.uint64)
        bits = np.zeros((len(tags), len(codes.dictionary) // 64 + 1), np.uint64)
        np.bitwise_or.at(bits, (rows, code // 64), np.uint64(1) << code % 64)
        out.append(bits)
        start += len(rows)
    return out


def _search(radius: float, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to the places of a cell their nearest others, up to ``count``, that are nearer than ``radius``."""
    limit = math.inf if radius >= WORLD_M else math.floor(radius)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        sizes, distances, others = np.zeros(len(asked), np.int32), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(asked) and len(offered):
            offered = offered.sort_by("id")
            (lat, lon, at), (lat2, lon2, there) = _in_space(asked), _in_space(offered)
            at, there = at - there[0], there - there[0]
            own = pc.fill_null(pc.index_in(asked["id"], offered["id"].combine_chunks()), -1).to_numpy()
            tags = _tag_bits(asked, offered) if asked["tag"][0].as_py() is None else None
            squares, nth = (there**2).sum(axis=1), min(count, len(offered)) - 1
            step = max(1, PAIRS // len(offered))
            for start in range(0, len(asked), step):
                part = slice(start, start + step)
                gaps = (at[part] ** 2).sum(axis=1)[:, None] + squares - 2 * (at[part] @ there.T)
                itself = np.flatnonzero(own[part] >= 0)
                gaps[itself, own[part][itself]] = np.inf
                # straight lines choose whom to compare; two metres more allow for rounding
                reach = np.full((len(gaps), 1), limit + 2)
                if tags is None:
                    reach = np.minimum(reach, np.sqrt(np.maximum(np.partition(gaps, nth, axis=1)[:, nth:nth + 1], 0)) + 2)
                i, j = np.nonzero((gaps <= reach**2) & (gaps < np.inf))
                if tags is not None:
                    alike = (tags[0][part][i] & tags[1][j]).any(axis=1)
                    i, j = i[alike], j[alike]
                a = i + start
                h = np.sin((lat2[j] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat2[j]) * np.sin((lon2[j] - lon[a]) / 2) ** 2
                metres = np.floor(2 * EARTH_M * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(np.int64)
                order = np.lexsort((j, metres, a))
                a, j, metres = a[order], j[order], metres[order]
                near = (np.arange(len(a)) - np.searchsorted(a, a) < count) & (metres < limit)
                sizes += np.bincount(a[near], minlength=len(asked)).astype(np.int32)
                distances.append(metres[near])
                others.append(j[near])
        names = offered["id"].combine_chunks().take(pa.array(np.concatenate(others)))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(distances)), names], ["distance_m", "other"])
        found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pairs)
        return asked.select(["id", "latitude", "longitude", "tags"]).append_column("found", found)

    return search


def nearest_with_common_tag(places: DataFrame, count: int = 5) -> DataFrame:
    """``(id, rank, other, distance_m)``: for each place the nearest others that share a tag, ties by id.

    ``places`` has ``id`` (unique), ``latitude`` and ``longitude`` in degrees, and ``tags``, a list of different texts.
    """
    open_ = places = _kept(_with_axes(places.where("id is not null and size(tags) > 0").select("id", "latitude", "longitude", "tags")))
    offers, radius, done = _offers(places, count), _first_radius(places), []
    ways = [(u, v, w) for u in (-1, 1) for v in (-1, 1) for w in (-1, 1)]
    while True:
        first, last = not done, radius >= WORLD_M
        tag = F.lit(None).cast("string") if first else F.explode("tags")
        asked = _with_axes(open_).select("id", "latitude", "longitude", "tags", _cell(radius).alias("cell"), tag.alias("tag"))
        offered = (offers.select("id", "latitude", "longitude", "tags", F.explode(F.array_distinct(F.array(*[_cell(radius, w) for w in ways]))).alias("cell"))
                   .select("id", "latitude", "longitude", "cell", *(["tags"] if first else []), tag.alias("tag")))
        if not first:
            cells = asked.select("tag", "cell").distinct()
            offered = offered.join(F.broadcast(cells) if open_.count() <= FEW_OPEN else cells, ["tag", "cell"], "left_semi")
        found = (asked.groupBy("tag", "cell").cogroup(offered.groupBy("tag", "cell"))
                 .applyInArrow(_search(radius, count), f"{_PLACE}, found {_FOUND}"))
        if not first:  # one row for each tag
            nearest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, count)
            found = found.groupBy("id", "latitude", "longitude", "tags").agg(nearest.alias("found"))
        found = _kept(found)
        enough = F.lit(True) if last else F.size("found") == count
        done.append(found.where(enough).select("id", F.posexplode("found").alias("rank", "near"))
                    .select("id", (F.col("rank") + 1).alias("rank"), "near.other", "near.distance_m"))
        open_ = found.where(~enough).drop("found")
        if last or open_.isEmpty():
            return reduce(DataFrame.unionByName, done)
        radius = min(WORLD_M, radius * (8 if first else 64))
