"""Cluster trucks by their hourly sales profile using deterministic k-means.

MLlib's k-means seeds per partition and sums in arrival order, so its clusters can change with
input partitioning. This implementation always gives the same segments for the same sales.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    least,
    lit,
    log1p,
    map_from_entries,
    min_by,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from saleslake.functions.columns import computed_once, double_array
from saleslake.sources.scratch import materialize

SEGMENTS = 4
MAX_ITERATIONS = 20

_HOURS = 24
_CANDIDATES_PER_CENTROID = 16
_MAX_SQUARED_DISTANCE = 2.0
_CONVERGENCE_TOLERANCE = 1e-3
# Shares are summed in fixed point at this resolution, so the result does not depend on row order.
_SHARE_STEP = 2.0**-24


def trading_segments(sales: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each truck's `peak_hour` and zero-based `segment`.

    A truck's profile is the share of its sales in each hour of the day. No segment is empty, and
    there are fewer than `num_segments` only if there are fewer distinct profiles.
    """
    profiles = materialize(hourly_profiles(sales))
    centroids = _refine_centroids(profiles, _init_centroids(profiles, num_segments))
    return profiles.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "profile"
    )


def hourly_profiles(sales: DataFrame) -> DataFrame:
    """Return each truck's transaction count, peak hour (earliest on a tie) and 24 hourly shares."""
    by_hour = sales.groupBy("truck_id", F.hour("sold_at").alias("hour")).count()
    trucks = by_hour.groupBy("truck_id").agg(
        F.sum("count").alias("transactions"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    hours = sequence(lit(0), lit(_HOURS - 1))
    counts = transform(hours, lambda hour: zeroifnull(col("by_hour")[hour]))
    shares = transform(counts, lambda count: count / col("transactions"))
    peak_hour = (array_position("profile", array_max("profile")) - 1).cast("int")
    return (
        trucks.withColumn("profile", shares)
        .withColumn("peak_hour", peak_hour)
        .drop("by_hour")
    )


def _init_centroids(profiles: DataFrame, num_segments: int) -> np.ndarray:
    """Select distinct profiles as initial centroids using greedy k-means++ over all trucks.

    Each centroid is the best of several candidates, sampled in proportion to their squared
    distance from the nearest existing centroid. Sampling takes the minimum of hash-derived
    exponential keys, so it needs one aggregation and does not depend on partitioning.
    """
    centroids: list[list[float]] = []
    while len(centroids) < num_segments:
        distance = (
            _nearest_centroid(np.array(centroids))["distance"]
            if centroids
            else lit(_MAX_SQUARED_DISTANCE)
        )
        eligible = profiles.select(
            "truck_id", "profile", computed_once(distance).alias("gap")
        ).where("gap > 0")
        uniform = xxhash64("truck_id", "draw", lit(len(centroids))) / 2.0**64 + 0.5
        sample_key = struct(-log1p(-uniform) / col("gap"), "truck_id")
        draws = eligible.withColumn(
            "draw", explode(sequence(lit(1), lit(_CANDIDATES_PER_CENTROID)))
        )
        samples = draws.groupBy("draw").agg(min_by("profile", sample_key)).collect()
        candidates = [profile for _, profile in sorted(samples)]
        if not candidates:
            break
        costs = (
            _exact_sum(least("gap", _squared_distance(profile)))
            for profile in candidates
        )
        centroids.append(candidates[np.argmin(eligible.agg(*costs).first())])
    return np.array(centroids).reshape(-1, _HOURS)


def _refine_centroids(profiles: DataFrame, initial_centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm over all trucks, stopping before any update that empties a segment."""
    centroids = proposed = initial_centroids
    for _ in range(MAX_ITERATIONS):
        means = _segment_means(profiles, proposed)
        if len(means) < len(proposed):
            break
        centroids, proposed = proposed, means
        if np.allclose(centroids, proposed, rtol=0, atol=_CONVERGENCE_TOLERANCE):
            break
    return centroids


def _segment_means(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    shares = profiles.withColumn(
        "segment", _nearest_centroid(centroids)["segment"]
    ).select("segment", posexplode("profile").alias("hour", "share"))
    means = shares.groupBy("segment", "hour").agg(
        _exact_sum(col("share")) / F.count("*")
    )
    return np.array([mean for _, _, mean in sorted(means.collect())]).reshape(
        -1, _HOURS
    )


def _exact_sum(values: Column) -> Column:
    return F.sum(rint(values / _SHARE_STEP).cast("bigint")) * _SHARE_STEP


def _squared_distance(centroid: Iterable[float]) -> Column:
    diffs = zip_with("profile", double_array(centroid), lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""
    distances = [
        struct(_squared_distance(centroid), lit(i))
        for i, centroid in enumerate(centroids)
    ]
    return array_min(
        array(*distances).cast("array<struct<distance: double, segment: int>>")
    )
