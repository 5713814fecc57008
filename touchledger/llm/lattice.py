"""Near-duplicate embedding detection using multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table randomly projects a unit vector onto a few eight-dimensional blocks and quantizes each block to its
nearest E8 point (Jégou et al., "Query-adaptative locality sensitive hashing", 2008). These points define the vector's
home cell. Each vector probes its home cell and the neighbouring cells with the nearest boundaries (walls). Exact cosine
similarity is computed between the vectors that probe a cell (visitors) and those that hash to it (residents).

Large cells are split into tiles of bounded size. Each tile emits link counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from touchledger.llm.arrays import (
    counts_to_offsets,
    flatten_list_array,
    to_list_array,
    mix64,
    run_offsets,
)
from touchledger.llm.components import connected_components, relabel_nodes
from touchledger.llm.frames import join_results, checkpoint_to_parquet, workspace

_CHUNK_VECTORS = 256
_TILE_SIDE = 512
_TILE_KEY = ("cell", "visitor_part", "resident_part")


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point (all integers or all half-integers, with an even sum) to each 8-dimensional row."""

    def round_to_even_sum(values: np.ndarray) -> np.ndarray:
        rounded = np.rint(values)
        error = values - rounded
        is_max_error = np.arange(8) == np.abs(error).argmax(-1, keepdims=True)
        return rounded + np.copysign(
            is_max_error & (rounded.sum(-1, keepdims=True) % 2 == 1), error
        )

    integer_points = round_to_even_sum(points)
    half_integer_points = round_to_even_sum(points - 0.5) + 0.5
    is_integer_nearer = ((points - integer_points) ** 2).sum(-1, keepdims=True) <= (
        (points - half_integer_points) ** 2
    ).sum(-1, keepdims=True)
    return np.where(is_integer_nearer, integer_points, half_integer_points)


@cache
def e8_roots() -> np.ndarray:
    """Return the 240 E8 root vectors, the offsets from a lattice point to the centres of adjacent Voronoi cells."""
    integer_roots = [
        a * e_i + b * e_j
        for e_i, e_j in combinations(np.eye(8), 2)
        for a, b in product((-1, 1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((-0.5, 0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


@dataclass(frozen=True)
class LatticeIndex:
    """E8 lattice LSH configuration. The defaults miss fewer than 1 in 10,000 pairs at the similarity threshold.

    Each of the ``tables`` concatenates ``blocks`` E8 lattices; more blocks mean fewer vectors per cell. ``probes`` is
    the number of cells searched per table in addition to the home cell. ``spread`` is the standard deviation, in
    lattice units, of the coordinate differences between two vectors at the threshold.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 5
    spread: float = 0.11
    seed: int = 0

    def _weights(self) -> np.ndarray:
        """Return the hash weights. Unmixed keys are linear in cell coordinates, so each probe costs one addition."""
        return np.random.default_rng([self.seed, 1]).integers(
            -(1 << 63), 1 << 63, (self.tables, self.blocks, 8)
        )

    def locate(
        self, unit_vectors: np.ndarray, group_hashes: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the home cell key and the indices of its nearest walls for each unit vector and table.

        Keys are not shared between groups. The two arrays take about a third of the space of the expanded ``cells``.
        """
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        scale = self.spread / np.sqrt(max(2 - 2 * min_cosine, 1e-8))
        points = (
            unit_vectors @ rng.normal(0, scale, (unit_vectors.shape[1], np.prod(shape)))
        ).reshape(-1, *shape)
        points += rng.uniform(0, 2, shape)
        lattice_points = nearest_e8(points)
        roots = e8_roots()
        keys = (
            ((2 * lattice_points).astype(np.int64) * self._weights()).sum((2, 3))
            + group_hashes[:, None]
            + np.arange(self.tables)
        )

        probe_scores = ((points - lattice_points).reshape(-1, 8) @ roots.T).reshape(
            len(unit_vectors), self.tables, -1
        )
        walls = np.empty((*keys.shape, self.probes), np.int16)
        for probe in range(self.probes):
            walls[..., probe] = probe_scores.argmax(-1)
            np.put_along_axis(probe_scores, walls[..., probe, None], -np.inf, -1)
        return keys, walls

    def cells(self, homes: np.ndarray, walls: np.ndarray) -> np.ndarray:
        """Expand the output of ``locate`` into the cell keys to probe for each vector and table, home cell first."""
        homes = homes.reshape(-1, self.tables, 1)
        key_deltas = (self._weights() @ (2 * e8_roots().T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        neighbour_keys = homes + np.take_along_axis(
            key_deltas, walls.reshape(len(homes), self.tables, self.probes), -1
        )
        return mix64(np.concatenate([homes, neighbour_keys], -1).view(np.uint64)).view(
            np.int64
        )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to roughly unit length by powers of two, preserving cosines and avoiding overflow when squared."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _rows_to_list_array(values: np.ndarray) -> pa.ListArray:
    return to_list_array(
        values.ravel(), np.full(len(values), np.prod(values.shape[1:]))
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], index: LatticeIndex, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            same_dim_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(same_dim_batch), _CHUNK_VECTORS):
                chunk = same_dim_batch.slice(start, _CHUNK_VECTORS)
                vectors = _rescale_vectors(
                    flatten_list_array(chunk["vector"])[0]
                    .reshape(-1, dimension)
                    .astype(np.float64)
                )
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                homes, walls = index.locate(
                    unit_vectors, chunk["group_hash"].to_numpy(), min_cosine
                )
                yield chunk.append_column(
                    "homes", _rows_to_list_array(homes)
                ).append_column("walls", _rows_to_list_array(walls))


def _assign_tiles(points: DataFrame, index: LatticeIndex) -> DataFrame:
    """Replicate colliding vectors across tiles so that each visitor-resident pair of a cell is in exactly one tile."""

    @arrow_udf("array<long>")
    def compute_cell_keys(homes: pa.Array, walls: pa.Array) -> pa.Array:
        return _rows_to_list_array(
            index.cells(flatten_list_array(homes)[0], flatten_list_array(walls)[0])
        )

    probes = points.select(
        "node", posexplode(compute_cell_keys("homes", "walls")).alias("visit", "cell")
    ).select(
        "node",
        "cell",
        expr(f"visit div {index.probes + 1} AS table_no"),
        expr(f"visit % {index.probes + 1} = 0 AS resides"),
    )
    cell_sizes = probes.groupBy("cell").agg(
        count("*").alias("visitors"), count_if("resides").alias("residents")
    )
    cell_sizes = cell_sizes.where("visitors > 1 AND residents > 0").selectExpr(
        "cell",
        f"ceil(visitors / {_TILE_SIDE}) AS n_rows",
        f"ceil(residents / {_TILE_SIDE}) AS n_columns",
    )
    payload_cols = ("node", "copies", "vector", "homes", "walls")
    probes = checkpoint_to_parquet(
        probes.join(checkpoint_to_parquet(cell_sizes, "crowds"), "cell"), "visits"
    ).join(points.select(*payload_cols), "node")
    probes = probes.withColumns(
        {
            "row": expr("pmod(xxhash64(node), n_rows)"),
            "column": expr("pmod(xxhash64(node), n_columns)"),
        }
    )
    row_tiles = "transform(sequence(0, n_columns - 1), c -> struct(row AS visitor_part, c AS resident_part))"
    column_tiles = "transform(sequence(0, n_rows - 1), r -> struct(r AS visitor_part, column AS resident_part))"
    tiled = probes.selectExpr(
        "*",
        f"inline(if(resides, array_union({row_tiles}, {column_tiles}), {row_tiles}))",
    )
    return tiled.selectExpr(
        *_TILE_KEY,
        "table_no",
        "visitor_part = row AS is_visitor",
        "resides AND resident_part = column AS is_resident",
        *payload_cols,
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by tile so that no tile is split, yielding each batch with its complete tiles' offsets."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in _TILE_KEY))
        carryover = [batch[offsets[-2] :]]
        yield batch, offsets[:-1]
    for batch in carryover:
        yield batch, np.array([0, len(batch)])


def _is_first_collision(
    cells: np.ndarray, visitors: np.ndarray, residents: np.ndarray, current_table: int
) -> np.ndarray:
    """Return the indices of a tile's pairs that collide for the first time, so that each pair is counted once.

    The tile's rows must be sorted by node. If two vectors probe each other's home cells in the same table, the pair is
    counted where the smaller node id is the visitor.
    """

    def probes_home_cell(
        one: np.ndarray, other: np.ndarray, table_no: int
    ) -> np.ndarray:
        return (cells[one, table_no] == cells[other, table_no, :1]).any(1)

    pair_indices = np.arange(len(visitors))
    for earlier_table in range(current_table):
        one, other = visitors[pair_indices], residents[pair_indices]
        pair_indices = pair_indices[
            ~(
                probes_home_cell(one, other, earlier_table)
                | probes_home_cell(other, one, earlier_table)
            )
        ]
        if not len(pair_indices):
            return pair_indices
    one, other = visitors[pair_indices], residents[pair_indices]
    return pair_indices[(one < other) | ~probes_home_cell(other, one, current_table)]


def _find_component_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the minimum row index in the connected component of each of a tile's ``size`` rows."""
    roots = np.arange(size)
    while (roots[one] != roots[other]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[one], roots[other]),
            np.minimum(roots[one], roots[other]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_tile_links(
    batches: Iterator[pa.RecordBatch], index: LatticeIndex, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the number of newly linked rows and the local component ``root`` per tile and vector with new links."""
    for batch, tile_offsets in _rebatch_by_tile(batches):
        nodes, copies, tables, is_visitor, is_resident = (
            np.asarray(batch[name])
            for name in ("node", "copies", "table_no", "is_visitor", "is_resident")
        )
        cells = index.cells(
            flatten_list_array(batch["homes"])[0], flatten_list_array(batch["walls"])[0]
        )
        values, dimensions = flatten_list_array(batch["vector"])
        value_offsets = counts_to_offsets(dimensions)
        results = []
        for start, end in pairwise(tile_offsets.tolist()):
            vectors = _rescale_vectors(
                values[value_offsets[start] : value_offsets[end]]
                .reshape(end - start, -1)
                .astype(np.float64)
            )
            norms = np.linalg.norm(vectors, axis=1)
            one = np.flatnonzero(is_visitor[start:end])
            other = np.flatnonzero(is_resident[start:end])
            matches = np.nonzero(
                vectors[one] @ vectors[other].T / np.outer(norms[one], norms[other])
                >= min_cosine
            )
            one, other = one[matches[0]], other[matches[1]]
            new_pairs = _is_first_collision(cells[start:end], one, other, tables[start])
            if len(new_pairs):
                one, other = one[new_pairs], other[new_pairs]
                n_links = np.bincount(
                    np.append(one, other),
                    copies[start + np.append(other, one)],
                    end - start,
                )
                roots = nodes[start + _find_component_roots(end - start, one, other)]
                results.append(
                    np.stack([nodes[start:end], n_links.astype(np.int64), roots])[
                        :, n_links > 0
                    ]
                )
        if results:
            yield pa.record_batch(
                list(np.ascontiguousarray(np.hstack(results))),
                ["node", "n_links", "root"],
            )


def group_near_embeddings(
    rows: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    index: LatticeIndex | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components, linking ``index`` candidates with a cosine of at least ``min_cosine``.

    Vectors are compared only if they have the same dimension and, if ``within`` is set, the same value in that column.
    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the row's
    component) and ``kept`` (whether the row's id equals ``component_id``).

    Null, empty and zero vectors match nothing, nor do vectors with a null or non-finite element or a null ``within``
    value. Otherwise, identical vectors, including duplicate rows, are always linked. Null ids are ignored when taking
    the minimum, so a component with only null ids has a null ``component_id`` and is kept. Empty input returns an empty
    DataFrame. Result columns overwrite input columns of the same name; all other columns are preserved.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    index = index or LatticeIndex()
    vec_id = col(id_col)
    vector = col(vector_col)
    group = col(within) if within else lit(0)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = group.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    join_key = when(
        is_valid,
        struct(
            *(
                xxhash64(lit(half), group, vector).alias(half)
                for half in ("high", "low")
            )
        ),
    )

    with workspace(rows.sparkSession, "neighbours") as persist_result:
        valid_rows = rows.where(is_valid).select(
            join_key, xxhash64(group, F.size(vector)), vector, vec_id
        )
        valid_rows = valid_rows.toDF("key", "group_hash", "vector", "id")
        deduplicated = valid_rows.groupBy("key", "group_hash").agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
        deduplicated = deduplicated.withColumn("node", monotonically_increasing_id())
        schema = f"{deduplicated.schema.toNullable().toDDL()}, homes array<long>, walls array<short>"
        points = checkpoint_to_parquet(
            deduplicated.mapInArrow(
                partial(_hash_vectors, index=index, min_cosine=min_cosine), schema
            ),
            "points",
        )

        tiles = (
            _assign_tiles(points, index)
            .repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "node")
        )
        compute_links = partial(_compute_tile_links, index=index, min_cosine=min_cosine)
        links = checkpoint_to_parquet(
            tiles.mapInArrow(compute_links, "node long, n_links long, root long"),
            "tile_links",
        )
        components = connected_components(
            links.selectExpr("node AS one", "root AS other")
        )

        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        members = points.join(degrees, "node", "left").selectExpr(
            "key",
            "first_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "node AS component",
        )
        members = checkpoint_to_parquet(
            relabel_nodes(members, components, "component"), "members"
        )
        representatives = checkpoint_to_parquet(
            members.groupBy("component").agg(F.min("first_id").alias("component_id")),
            "leaders",
        )
        groups = persist_result(
            members.join(representatives, "component").select(
                "key", "n_links", "component_id"
            )
        )

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = when(result.n_links.isNull(), vec_id).otherwise(
            result.component_id
        )
        return {
            "n_links": coalesce(result.n_links, lit(0)),
            "component_id": component_id,
            "kept": vec_id.eqNullSafe(component_id),
        }

    return join_results(rows, join_key, groups, build_result_columns)
