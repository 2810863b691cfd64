"""Exact k-nearest-neighbour search in two to five dimensions, without a cross join.

Adjacent points on a Z-order curve tend to be close in space, which gives each point a search radius
(``reach``) guaranteed to contain enough neighbours. Each point then searches only that radius, on a
grid with a matching cell size, so dense regions use small cells and outliers use large ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import euclidean_distance
from standpipe.operators.joins import join_on, filter_by_keys
from standpipe.operators.ordering import (
    SLICE_COLUMN,
    partition_into_slices,
    top_per_key,
)
from standpipe.operators.reshape import replicate, expand_by_dimension
from standpipe.workspace import materialize, stash

# A Z-order curve has discontinuities. Shifting it by these fractions of the extent relocates them.
CURVE_SHIFTS = (0.0, 0.2, 0.4)
WORD_BITS = 60

# Added to each search radius so that floating-point error cannot exclude a boundary neighbour.
DISTANCE_MARGIN = 1e-9

# An outlier searches a coarse cell that may hold most points, so cells are salted to avoid skew.
PEERS_PER_PART = 64


def find_nearest_neighbours(
    points_df: DataFrame,
    keys: Sequence[str],
    count: int,
    dimensions: int,
    extent: float,
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours among other points with the same keys.

    Each point has a ``name`` that is unique within its keys, and a ``position``: an array of
    ``dimensions`` numbers in [0, ``extent``]. Returns each neighbour's rank (``place``), name
    (``peer``) and ``distance``. Ties are broken by ascending name.
    """
    # Search for `count` + 1 neighbours because each point matches itself. At most that many points
    # sharing a position can be neighbours, and each distinct position is queried only once.
    k = count + 1
    position_keys = [*keys, "position"]
    points_df = materialize(points_df)
    peers_df = materialize(
        top_per_key(points_df, position_keys, ["name"], k, "_place").drop("_place")
    )

    queries_df = _compute_search_radii(peers_df, keys, k, dimensions, extent)
    queries_df = materialize(
        queries_df.withColumn("level", F.ceil(F.log2(2 * F.col("reach"))))
    )
    candidates_df = _find_peers_within_radius(queries_df, peers_df, keys, dimensions)
    nearest_df = top_per_key(
        candidates_df, position_keys, ["distance", "peer"], k, "_place"
    ).drop("_place")

    neighbours_df = join_on(points_df, nearest_df, position_keys).filter(
        F.col("peer") != F.col("name")
    )
    ranked_df = top_per_key(
        neighbours_df, [*keys, "name"], ["distance", "peer"], count, "place"
    )
    return ranked_df.select(*keys, "name", "place", "peer", "distance")


def _compute_search_radii(
    peers_df: DataFrame, keys: Sequence[str], k: int, dimensions: int, extent: float
) -> DataFrame:
    """Compute a radius per position that contains at least ``k`` peers, or all if fewer exist."""
    scaled_coords = [
        (F.col("position")[axis] / extent + F.col("shift")) / 2
        for axis in range(dimensions)
    ]
    curves_df = replicate(peers_df.drop("name"), "shift", CURVE_SHIFTS).withColumn(
        "z", _encode_z_order(scaled_coords)
    )

    curve_window = (
        Window.partitionBy(*keys, "shift", SLICE_COLUMN)
        .orderBy("z", "position")
        .rowsBetween(-2 * k, 2 * k)
    )
    distances = F.transform(
        "nearby", lambda other: euclidean_distance(F.col("position"), other, dimensions)
    )
    kth_distance = F.get(F.sort_array(distances), k - 1)
    max_distance = F.lit(extent * math.sqrt(dimensions))
    return (
        partition_into_slices(curves_df, [*keys, "shift", "z", "position"])
        .withColumn("nearby", F.collect_list("position").over(curve_window))
        .groupBy(*keys, "position")
        .agg(
            (F.coalesce(F.min(kth_distance), max_distance) + DISTANCE_MARGIN).alias(
                "reach"
            )
        )
    )


def _encode_z_order(coords: Sequence[Column]) -> Column:
    """Encode coordinates between 0 and 1 as a Z-order (Morton) code in an array of two words.

    Interleaves the coordinates' bits, spreading them out by parsing binary digits in a larger base.
    """
    dimensions = len(coords)
    buckets_per_axis = 2 ** (WORD_BITS // dimensions)

    def encode_word(depth: int) -> Column:
        chunks = [
            F.bin(F.floor(coord * float(buckets_per_axis**depth)) % buckets_per_axis)
            for coord in coords
        ]
        spread_bits = [
            F.conv(chunk, 2**dimensions, 10).cast("bigint") for chunk in chunks
        ]
        return sum(F.shiftleft(bits, axis) for axis, bits in enumerate(spread_bits))

    return F.array(encode_word(1), encode_word(2))


def _find_peers_within_radius(
    queries_df: DataFrame, peers_df: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Find the peers within each query's search radius.

    A search spans at most two cells per axis at its grid level.
    """
    position = F.col("position")
    radius = F.col("reach")
    cell_size = F.pow(2.0, "level")
    cell_cols = [f"cell_{axis}" for axis in range(dimensions)]

    grid_df = expand_by_dimension(peers_df, queries_df.select("level")).select(
        *keys,
        "level",
        *[
            F.floor(position[axis] / cell_size).alias(cell_col)
            for axis, cell_col in enumerate(cell_cols)
        ],
        F.col("name").alias("peer"),
        position.alias("peer_position"),
    )
    for axis, cell_col in enumerate(cell_cols):
        cell_bounds = [
            F.floor((position[axis] + sign * radius) / cell_size) for sign in (-1, 1)
        ]
        queries_df = queries_df.withColumn(
            cell_col, F.explode(F.sequence(*cell_bounds))
        )

    cell_keys = [*keys, "level", *cell_cols]
    salt_counts_df = grid_df.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / PEERS_PER_PART).alias("parts")
    )
    queried_cells_df = stash(filter_by_keys(salt_counts_df, queries_df, cell_keys))
    peer_salt = F.pmod(F.xxhash64("peer"), "parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    grid_df = (
        join_on(grid_df, queried_cells_df, cell_keys)
        .withColumn("part", peer_salt)
        .drop("parts")
    )
    queries_df = join_on(queries_df, queried_cells_df, cell_keys).withColumn(
        "part", all_salts
    )

    distance = euclidean_distance(position, F.col("peer_position"), dimensions)
    return (
        join_on(queries_df, grid_df, [*cell_keys, "part"])
        .filter(distance <= radius)
        .select(*keys, "position", "peer", distance.alias("distance"))
    )
