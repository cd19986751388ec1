"""Cluster postcode coordinates into compact geographic zones with k-means.

K-means needs several runs to avoid a poor local optimum. All runs share one pass over the points per iteration,
and only their centres are collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from veilflow.functions.hashing import seeded_random_int
from veilflow.functions.json_text import constant_array
from veilflow.operators.latest import latest_per_key
from veilflow.storage.plain import replace_table
from veilflow.storage.workspace import materialize

_AXES = ("latitude", "longitude")
_RANDOM_BOUND = 1 << 52

Centres = list[tuple[float, float]]


def learn_zones(
    locations: DataFrame,
    n_zones: int = 8,
    seed: int = 0,
    tolerance: float = 0.01,
    n_runs: int = 10,
    max_passes: int = 300,
) -> DataFrame:
    """Assign each postcode the ``zone_no`` and coordinates of its nearest centre, by distance in degrees.

    Postcodes are deduplicated to their latest coordinates. A run converges when every centre is within
    ``tolerance`` of its cluster mean. Raises ``RuntimeError`` if any run takes more than ``max_passes``.
    """
    valid_df = locations.select("post_code", "lookup_id", *_AXES).dropna()
    valid_df = valid_df.where(greatest(*map(F.abs, _AXES)) < float("inf"))
    points = materialize(latest_per_key(valid_df, ["post_code"], ["lookup_id"]))

    active_runs = _init_centres(points, n_zones, n_runs, seed)
    converged_runs = []
    for _ in range(max_passes):
        runs, active_runs = active_runs, []
        for centres, (means, inertia) in zip(
            runs, _update_centres(points, runs, n_zones)
        ):
            if all(math.dist(*pair) <= tolerance for pair in zip(centres, means)):
                converged_runs.append((inertia, centres))
            else:
                active_runs.append(means)
        if not active_runs:
            _, best_centres = min(converged_runs)
            centre = col("centres")[col("zone_no")]
            coordinates = (
                centre[index].alias(f"centre_{axis}")
                for index, axis in enumerate(_AXES)
            )
            return _assign_to_centres(points, [best_centres], n_zones).select(
                "post_code", "zone_no", *coordinates
            )
    raise RuntimeError(
        f"The centres of the zones still moved after {max_passes} passes"
    )


def write_zone_mapping(zones: DataFrame, path: str) -> None:
    """Write zones as a mapping table, for a Rollup with ``"source": "PostCode", "table": path``."""
    entries = zones.select(
        monotonically_increasing_id().alias("entry_id"),
        format_string("Zone %d", "zone_no").alias("list_label"),
        col("post_code").alias("list_member"),
    )
    replace_table(entries, path)


def _init_centres(
    points: DataFrame, n_zones: int, n_runs: int, seed: int
) -> list[Centres]:
    """Initialize centres with k-means++, weighting points by squared distance to the nearest existing centre.

    Weighted sampling selects the point with the smallest exponential variate divided by its weight.
    """
    uniform = (
        seeded_random_int(
            _RANDOM_BOUND, seed, "centre", struct("post_code", "run", size("centres"))
        )
        + 0.5
    ) / _RANDOM_BOUND
    sampling_key = ln(-ln(uniform)) - 2 * coalesce(ln("distance"), lit(0))
    runs: list[Centres] = [[] for _ in range(n_runs)]
    for _ in range(n_zones):
        candidates = _assign_to_centres(points, runs, n_zones).where(
            "distance IS DISTINCT FROM 0"
        )
        for run, (_, *point) in (
            candidates.groupBy("run").agg(F.min(struct(sampling_key, *_AXES))).collect()
        ):
            runs[run].append(tuple(point))
    return runs


def _update_centres(
    points: DataFrame, runs: list[Centres], n_zones: int
) -> list[tuple[Centres, float]]:
    """Return the cluster means and inertia (sum of squared distances) for each run."""
    means = [list(centres) for centres in runs]
    inertias = [0.0] * len(runs)
    zones = _assign_to_centres(points, runs, n_zones).groupBy("run", "zone_no")
    for run, zone_no, inertia, *mean in zones.agg(
        F.sum(F.pow("distance", 2)), *map(avg, _AXES)
    ).collect():
        means[run][zone_no] = tuple(mean)
        inertias[run] += inertia
    return list(zip(means, inertias))


def _assign_to_centres(
    points: DataFrame, runs: list[Centres], n_zones: int
) -> DataFrame:
    """Return a row per point and ``run``, with its ``centres`` and the nearest one's ``zone_no`` and ``distance``."""
    distances_sql = ", ".join(
        f"hypot(latitude - get(centres, {zone_no})[0], longitude - get(centres, {zone_no})[1])"
        for zone_no in range(n_zones)
    )
    return (
        points.select(
            "*",
            posexplode(constant_array(runs, "array<array<double>>")).alias(
                "run", "centres"
            ),
        )
        .selectExpr("*", f"array({distances_sql}) AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "int(array_position(distances, distance) - 1) AS zone_no",
        )
    )
