"""k-nearest-neighbour search over low-dimensional vectors, as a spatially partitioned self-join.

Space is partitioned into regions (the ``district`` column) with roughly equal vector counts, and
each region's task splits it into cells whose size is independent of the table size. The first pass
finds, for each vector, a radius that contains enough neighbours from its own cell. The second
probes every cell, in any region, that is close enough to improve on that radius. No other pruning
is applied, so the stated accuracy holds for every row on any data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.vectors import from_matrix, to_matrix
from civiclake.session import create_small_dataframe

# Regions are fitted on a bounded sample, with several sampled vectors per region.
_MAX_SAMPLE_SIZE = 2**18
_SAMPLE_PER_REGION = 32
_MIN_CELLS_PER_REGION = 4
_MIN_SAMPLE_PER_CELL = 8
_DISTANCE_BATCH_SIZE = 2**17

# ``cell`` is -1 when a vector probes a region other than its own.
_PROBE_SCHEMA = "district bigint, cell bigint, id bigint, vector array<double>, radius double, reach double"
_CANDIDATE_SCHEMA = "id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class _Cut:
    """An axis-aligned k-d tree split. Each child is another split or a leaf's range of cell ids."""

    axis: int
    position: float
    below: "_Cut | range"
    above: "_Cut | range"


@dataclass(frozen=True)
class _Cells:
    """A k-d tree that partitions space along the sample's principal axes.

    A leaf that cannot be split further, for example because of duplicate vectors, has several
    cells, and its vectors are distributed among them by salt.
    """

    axes: np.ndarray
    root: _Cut | range

    @classmethod
    def fit(cls, sample: np.ndarray, sample_per_cell: float) -> "_Cells":
        centred = sample - sample.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors
        root, _ = _build_kd_tree(sample @ axes, sample_per_cell, first_cell=0)
        return cls(axes, root)

    def homes(self, vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, using its salt to choose among the cells of a leaf."""
        cell_ids = np.zeros(len(vectors), np.int64)
        for leaf, indices in self.within(vectors, reach=np.zeros(len(vectors))):
            cell_ids[indices] = leaf.start + salts[indices] % len(leaf)
        return cell_ids

    def within(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[range, np.ndarray]]:
        """Yield each leaf's cell ids and the indices of vectors within distance ``reach`` of it."""
        points = vectors @ self.axes
        query_indices = np.flatnonzero(reach >= 0)
        stack = [(self.root, query_indices, np.zeros_like(points[query_indices]))]
        while stack:
            node, indices, gaps = stack.pop()
            if isinstance(node, range):
                yield node, indices
                continue
            offsets = points[indices, node.axis] - node.position
            for child, signed_distance in (
                (node.below, offsets),
                (node.above, -offsets),
            ):
                child_gaps = gaps.copy()
                child_gaps[:, node.axis] = np.maximum(
                    gaps[:, node.axis], signed_distance
                )
                in_range = np.linalg.norm(child_gaps, axis=1) <= reach[indices]
                if in_range.any():
                    stack.append((child, indices[in_range], child_gaps[in_range]))


def _build_kd_tree(
    points: np.ndarray, sample_per_cell: float, first_cell: int
) -> tuple[_Cut | range, int]:
    """Recursively bisect on the highest-variance axis; return the tree and the next cell id."""
    axis = int(points.var(axis=0).argmax())
    points = points[points[:, axis].argsort()]
    splits = np.flatnonzero(np.diff(points[:, axis]) > 1e-6) + 1
    splits = splits[np.minimum(splits, len(points) - splits) >= _MIN_SAMPLE_PER_CELL]
    if len(points) <= sample_per_cell or not splits.size:
        next_cell = first_cell + math.ceil(len(points) / sample_per_cell)
        return range(first_cell, next_cell), next_cell
    middle = splits[np.abs(splits - len(points) / 2).argmin()]
    below, next_cell = _build_kd_tree(points[:middle], sample_per_cell, first_cell)
    above, next_cell = _build_kd_tree(points[middle:], sample_per_cell, next_cell)
    return (
        _Cut(axis, float(points[middle - 1 : middle + 1, axis].mean()), below, above),
        next_cell,
    )


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    ratio: float = 1.0,
    margin: float = 0.0,
    cell_size: int = 1024,
) -> DataFrame:
    """Return the ``k`` nearest other ids for each (``id``, ``vector``), by Euclidean ``distance``.

    The distance at each ``neighbour_rank`` is at most ``ratio`` times the true distance plus
    ``margin``; the defaults are exact. The input is scanned three times, so materialize it first.
    """
    n_vectors = vectors.count()
    if n_vectors == 0:
        return _top_k_per_id(
            create_small_dataframe(vectors.sparkSession, [], _CANDIDATE_SCHEMA), k
        )
    n_regions = min(
        math.ceil(n_vectors / (_MIN_CELLS_PER_REGION * cell_size)),
        _MAX_SAMPLE_SIZE // _SAMPLE_PER_REGION,
    )
    sample_fraction = _SAMPLE_PER_REGION * (n_regions + 4) / n_vectors
    # Sampling by a hash of the id makes the regions independent of the input partitioning.
    sample_df = vectors.filter(f"xxhash64(id) / {2.0**64} + 0.5 <= {sample_fraction}")
    sample = to_matrix(
        sample_df.select("id", "vector").toArrow().sort_by("id")["vector"]
    )
    regions = _Cells.fit(sample, sample_per_cell=len(sample) / n_regions)

    @F.arrow_udf("bigint")
    def assign_region(vector: pa.Array, salt: pa.Array) -> pa.Array:
        return pa.array(regions.homes(to_matrix(vector), salt.to_numpy()))

    def plan_region_probes(region_table: pa.Table) -> pa.Table:
        return _plan_probes(
            region_table.sort_by("id"), regions, cell_size, k, ratio, margin
        )

    def search_region(probes: pa.Table) -> pa.Table:
        return _search_cells(probes.sort_by("id"), regions.axes, k)

    assigned_df = vectors.select(
        assign_region("vector", F.expr("xxhash64(id, 'district')")).alias("district"),
        "id",
        "vector",
    )
    probes_df = assigned_df.groupBy("district").applyInArrow(
        plan_region_probes, _PROBE_SCHEMA
    )
    return _top_k_per_id(
        probes_df.groupBy("district").applyInArrow(search_region, _CANDIDATE_SCHEMA), k
    )


def _plan_probes(
    region_table: pa.Table,
    regions: _Cells,
    cell_size: int,
    k: int,
    ratio: float,
    margin: float,
) -> pa.Table:
    """Return one probe per vector for its own cell, plus one for each other region to search."""
    own_region = region_table["district"][0].as_py()
    vectors = to_matrix(region_table["vector"])
    all_indices = np.arange(len(vectors))
    cell_ids = _Cells.fit(vectors, cell_size).homes(vectors, all_indices)
    radii = np.full(len(vectors), np.inf)
    for members in _members_by_cell(cell_ids):
        if len(members) > k:
            for indices, sq_dists in _squared_distances(
                vectors[members], vectors[members]
            ):
                radii[members[indices]] = np.sqrt(
                    np.partition(sq_dists, k, axis=1)[:, k].clip(0)
                )
    reach = (radii - margin) / ratio - 1e-6
    probes = [(own_region, all_indices)]
    for leaf, indices in regions.within(vectors, reach):
        probes += [(region, indices) for region in leaf if region != own_region]
    probe_regions = np.concatenate(
        [np.full(len(indices), region) for region, indices in probes]
    )
    probe_indices = np.concatenate([indices for _, indices in probes])
    return pa.table(
        {
            "district": probe_regions,
            "cell": np.where(probe_regions == own_region, cell_ids[probe_indices], -1),
            "id": region_table["id"].take(probe_indices),
            "vector": from_matrix(vectors[probe_indices]),
            "radius": radii[probe_indices],
            "reach": reach[probe_indices],
        }
    )


def _search_cells(probes: pa.Table, axes: np.ndarray, k: int) -> pa.Table:
    """Return each vector's ``k`` nearest candidates within its radius from every cell in range."""
    ids = probes["id"].to_numpy()
    vectors = to_matrix(probes["vector"])
    points = vectors @ axes
    reach = probes["reach"].to_numpy()
    sq_radii = probes["radius"].to_numpy() ** 2 + 1e-6
    pair_batches = []
    for members in _members_by_cell(probes["cell"].to_numpy()):
        nearest_in_box = points.clip(
            points[members].min(axis=0), points[members].max(axis=0)
        )
        is_query = np.linalg.norm(points - nearest_in_box, axis=1) <= reach
        is_query[members] = True
        queries = np.flatnonzero(is_query)
        # Keep k + 1 candidates, since each cell member also matches itself.
        n_candidates = min(k + 1, len(members))
        for indices, sq_dists in _squared_distances(vectors[queries], vectors[members]):
            has_candidate = sq_dists.min(axis=1) <= sq_radii[queries[indices]]
            indices = queries[indices[has_candidate]]
            sq_dists = sq_dists[has_candidate]
            nearest = np.argpartition(sq_dists, n_candidates - 1, axis=1)[
                :, :n_candidates
            ]
            in_radius = (
                np.take_along_axis(sq_dists, nearest, 1) <= sq_radii[indices, None]
            )
            rows, cols = np.nonzero(in_radius)
            pair_batches.append(np.stack([indices[rows], members[nearest[rows, cols]]]))
    pairs = np.hstack(pair_batches)
    query_idx, neighbour_idx = pairs[:, pairs[0] != pairs[1]]
    distances = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
    return pa.table(
        {
            "id": ids[query_idx],
            "neighbour_id": ids[neighbour_idx],
            "distance": distances,
        }
    )


def _members_by_cell(cell_ids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        np.flatnonzero(cell_ids == cell_id)
        for cell_id in np.unique(cell_ids[cell_ids >= 0])
    )


def _squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and values of the squared distance matrix in cache-sized batches."""
    # With two extra coordinates on each side, one matrix product gives |x|^2 - 2xy + |y|^2.
    left = np.column_stack([queries, (queries**2).sum(axis=1), np.ones(len(queries))])
    right = np.vstack(
        [-2 * candidates.T, np.ones(len(candidates)), (candidates**2).sum(axis=1)]
    )
    batch_rows = max(1, _DISTANCE_BATCH_SIZE // len(candidates))
    for start in range(0, len(queries), batch_rows):
        sq_dists = left[start : start + batch_rows] @ right
        yield np.arange(start, start + len(sq_dists)), sq_dists


def _top_k_per_id(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)"
    ranked_df = candidates.selectExpr(
        "id", f"{rank_expr} AS neighbour_rank", "neighbour_id", "distance"
    )
    return ranked_df.filter(f"neighbour_rank <= {k}")
