"""Points and rectangles against one large polygon among many tiny ones, made up for the test."""

import math
import random

from terrabrick.operators import zones as zn

GEOM = "zone_id long, geom array<array<array<array<double>>>>"


def star(draw, x, y, size, corners):
    turn = sorted(draw.uniform(0, 2 * math.pi) for _ in range(corners))
    return [[x + size * draw.uniform(0.4, 1) * math.cos(t), y + size * draw.uniform(0.4, 1) * math.sin(t)] for t in turn]


def crossings(ring, x, y):
    return sum((ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax
               for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]))


def polygons():
    draw = random.Random(3)
    mainland = [star(draw, 0, 0, 40, 900), star(draw, 0, 0, 5, 40)]  # with a lake
    islands = [[star(draw, draw.uniform(-60, 60), draw.uniform(-60, 60), 0.05, 7)] for _ in range(150)]
    return draw, {i: part for i, part in enumerate([mainland, *islands])}


def test_points_are_found_in_parts_of_any_size(spark):
    draw, parts = polygons()
    points = [(draw.uniform(-50, 50), draw.uniform(-50, 50)) for _ in range(400)]
    points += [(part[0][0][0] + draw.uniform(-0.05, 0.05), part[0][0][1] - 0.02) for part in parts.values()]
    zones = spark.createDataFrame([(k, [part]) for k, part in parts.items()], GEOM)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, x double, y double")
    want = {(i, k) for i, p in enumerate(points) for k, part in parts.items()
            if sum(crossings(ring, *p) for ring in part) % 2}
    assert {tuple(r) for r in zn.locate_points(df, zones, "id").collect()} == want
    assert len({k for _, k in want}) > 20


def test_rectangles_meet_parts_of_any_size(spark):
    draw, parts = polygons()
    boxes = []
    for i in range(300):
        x, y, size = draw.uniform(-70, 70), draw.uniform(-70, 70), 10 ** draw.uniform(-3, 1.3)
        boxes.append((i, (x, y, x + size, y + size * draw.uniform(0.2, 1))))

    def cut(a, b, box):
        # Part of the edge inside the box, by clipping its parameter range.
        low, high = 0.0, 1.0
        for k in (0, 1):
            d = b[k] - a[k]
            if d == 0:
                if not box[k] <= a[k] <= box[k + 2]:
                    return False
                continue
            t = sorted(((box[k] - a[k]) / d, (box[k + 2] - a[k]) / d))
            low, high = max(low, t[0]), min(high, t[1])
        return low <= high

    want = {i for i, box in boxes for part in parts.values()
            if any(cut(a, b, box) for ring in part for a, b in zip(ring, ring[1:] + ring[:1]))
            or sum(crossings(ring, *box[:2]) for ring in part) % 2}
    zones = spark.createDataFrame([(k, [part]) for k, part in parts.items()], GEOM)
    df = spark.createDataFrame(boxes, "id long, footprint struct<xmin: double, ymin: double, xmax: double, ymax: double>")
    got = {r.id for r in zn.rectangles_meeting_zones(df, "id", zones).collect()}
    assert got == want and 50 < len(want) < 300
