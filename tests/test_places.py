"""Nearest competitors and combined categories against plain Python."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from segmenta.operators import nearest
from segmenta.operators.itemsets import frequent_sets
from segmenta.operators.nearest import nearest_with_common_tag
from segmenta.operators.shortage import fewest_for_population
from segmenta.plans import businesses


def _distance(a, b):
    (la, lo), (lb, lp) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))))


def _nearest(rows, count=5):
    out = []
    for i, lat, lon, tags in rows:
        others = sorted((_distance((lat, lon), (a, b)), j) for j, a, b, t in rows if j != i and set(t) & set(tags))
        out += [(i, k + 1, j, d) for k, (d, j) in enumerate(others[:count])]
    return sorted(out)


def test_nearest_places_anywhere(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(f"city{i}", 48 + rng.random() / 50, 2 + rng.random() / 50, rng.sample("abcdef", rng.randint(0, 3))) for i in range(700)]
    rows += [(f"far{i}", rng.uniform(-90, 90), rng.uniform(-180, 180), rng.sample("abcdefxy", 2)) for i in range(150)]
    rows += [("dateline1", 10.0, 179.999, ["d"]), ("dateline2", 10.0, -179.999, ["d"]), ("pole", 90.0, 0.0, ["a"]), ("alone", 0.0, 0.0, ["nobody"])]
    rows += [(f"tower{i}", 40.0, -74.0, ["t", "a"]) for i in range(30)]
    places_df = spark.createDataFrame(rows, "id string, latitude double, longitude double, tags array<string>")
    assert sorted(tuple(r) for r in nearest_with_common_tag(places_df).collect()) == _nearest(rows)
    assert nearest_with_common_tag(places_df.limit(0)).count() == 0
    monkeypatch.setattr(nearest, "CROWDED", 40)  # small cells and several rounds
    assert sorted(tuple(r) for r in nearest_with_common_tag(places_df).collect()) == _nearest(rows)


def test_only_the_nearest_leave_a_cell():
    rng = random.Random(4)
    rows = [{"id": f"{i:03}", "latitude": rng.random() / 100, "longitude": rng.random() / 100, "tags": ["a"], "tag": None} for i in range(300)]
    cell = pa.Table.from_pylist(rows)
    found = nearest._search(10_000.0, 5)(cell, cell).to_pylist()
    got = [(r["id"], k + 1, n["other"], n["distance_m"]) for r in found for k, n in enumerate(r["found"])]
    assert got == _nearest([(r["id"], r["latitude"], r["longitude"], r["tags"]) for r in rows])


def test_frequent_sets_as_by_full_enumeration(spark):
    rng = random.Random(2)
    rows = [rng.sample("abcdefgh", rng.choice([0, 1, 2, 3, 4, 6])) for _ in range(400)] + [None]
    got = {tuple(r["items"]): tuple(r)[1:] for r in frequent_sets(spark.createDataFrame([(r,) for r in rows], "items array<string>"), 0.03).collect()}
    counts = Counter(s for r in rows if r for k in range(1, len(r) + 1) for s in combinations(sorted(r), k))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= 0.03 * len(rows)}
    assert {s: (r[0], r[1]) for s, r in got.items()} == {s: (len(s), n) for s, n in want.items()} and max(map(len, want)) > 3
    for s, (_, n, share, lift) in got.items():
        assert share == n / len(rows) and math.isclose(lift, share / math.prod(counts[(i,)] / len(rows) for i in s))
    assert frequent_sets(spark.createDataFrame([], "items array<string>"), 0.1).count() == 0


def test_frequent_sets_leave_the_rows_where_they_are(spark, monkeypatch):
    plans, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", seen)
    rows = spark.createDataFrame([(["c", None, "a", "b"],)] * 3 + [(["b", "c"],), ([],), (None,)], "items array<string>")
    got = {tuple(r["items"]): r["n"] for r in frequent_sets(rows, 0.5).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 4, ("a", "b", "c"): 3}
    assert len(plans) == 4 and not any("Exchange hashpartitioning" in p for p in plans)


def test_category_sets_hold_their_subsets(spark, small_tables):
    got = {frozenset(r.categories.split("@")): r.n for r in businesses.category_sets(spark, small_tables).collect()}
    assert got and all(got[frozenset(part)] >= n for s, n in got.items() for k in range(2, len(s)) for part in combinations(s, k))


def test_scarcest_areas_as_by_comparing_all(spark):
    rng = random.Random(3)
    # few sizes, and rare tags among many residents, so that shortages tie at six decimals
    areas = [(f"{i:03}", rng.choice([5, 900, 901, 902, 2_000_000, 2_000_001])) for i in range(80)]
    counts = [(t, z, rng.randint(1, 30)) for t, share in (("rare", 0.02), ("some", 0.3), ("everywhere", 1)) for z, _ in areas if rng.random() < share]
    counts.append(("single", "004", 1))
    people = sum(p for _, p in areas)
    want = []
    for tag in {c[0] for c in counts}:
        own = {z: n for t, z, n in counts if t == tag}
        rows = sorted((-round(p * sum(own.values()) / people - own.get(z, 0), 6), z, p, own.get(z, 0)) for z, p in areas)
        want += [(tag, i + 1, z, p, n) for i, (_, z, p, n) in enumerate(rows[:5])]
    counts_df = spark.createDataFrame(counts, "tag string, zip string, n long")
    areas_df = spark.createDataFrame(areas, "zip string, population int")
    assert sorted(tuple(r)[:5] for r in fewest_for_population(counts_df, areas_df).collect()) == sorted(want)
    assert fewest_for_population(counts_df.limit(0), areas_df).count() == 0
    assert fewest_for_population(counts_df.where("zip = '004'"), areas_df.where("zip = '004'")).count() == len({t for t, z, _ in counts if z == "004"})
