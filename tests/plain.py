"""Plain Python reference implementations used to verify the Spark expressions and search algorithms."""

import math
import re
from collections.abc import Iterable
from datetime import date

import numpy as np


def geohash(lat: float | None, lng: float | None) -> str:
    """Return the five-character geohash, computed with 25 alternating longitude and latitude bisections."""
    if lat is None or lng is None or not (math.isfinite(lat) and math.isfinite(lng)):
        lat = lng = 0.0
    point = [
        float(np.float32(max(-999.0, min(degrees, 999.0)))) for degrees in (lng, lat)
    ]
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(25):
        bounds = ranges[step % 2]
        midpoint = sum(bounds) / 2
        in_upper_half = point[step % 2] >= midpoint
        bounds[0 if in_upper_half else 1] = midpoint
        bits += "1" if in_upper_half else "0"
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)]
        for i in range(0, 25, 5)
    )


def distance_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    lat1, lng1, lat2, lng2 = map(math.radians, (*point_a, *point_b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def parse_strict_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if text and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }


def groups_by_label(node_labels: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    nodes_by_label: dict[int, set[int]] = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))
