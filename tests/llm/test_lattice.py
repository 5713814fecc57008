"""Tests that E8 decoding is exact and the lattice join matches a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import reference_components
from tests.support import collect_sorted
from touchledger.llm import lattice
from touchledger.llm.lattice import (
    LatticeIndex,
    e8_roots,
    group_near_embeddings,
    nearest_e8,
)
from touchledger.sources.tables import create_local_df

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    nearest, roots = nearest_e8(points), e8_roots()
    assert len(np.unique(roots, axis=0)) == 240 and ((roots**2).sum(1) == 2).all()
    assert (nearest.sum(1) % 2 == 0).all() and (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ roots.T <= 1 + 1e-12).all()


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1000, 48)))
    noise = rng.normal(size=(1000, 48))
    perturbed = 0.98 * base + np.sqrt(1 - 0.98**2) * l2_normalize(
        noise - (noise * base).sum(1, keepdims=True) * base
    )
    index = LatticeIndex()
    groups = np.zeros(1000, np.int64)
    base_cells, perturbed_cells = (
        index.cells(*index.locate(vectors, groups, 0.98))
        for vectors in (base, perturbed)
    )

    def collision_rate(a, b):
        return ((a == b[:, :, :1]) | (b == a[:, :, :1])).any((1, 2)).mean()

    assert collision_rate(base_cells, perturbed_cells) >= 0.999
    assert collision_rate(base_cells, perturbed_cells[::-1]) <= 0.002


@pytest.mark.parametrize("probes", [0, 5])
def test_cells_are_unique_across_tables_probes_and_groups(probes):
    index = LatticeIndex(probes=probes)
    identical_vectors = l2_normalize(np.ones((2, 16)))
    cells = index.cells(*index.locate(identical_vectors, np.array([0, 1 << 40]), 0.98))
    assert (
        cells.shape == (2, index.tables, probes + 1)
        and len(np.unique(cells)) == cells.size
    )


@pytest.mark.parametrize("tile_side", [512, 16])
def test_similarity_graph_matches_brute_force(spark, monkeypatch, tile_side):
    monkeypatch.setattr(lattice, "_TILE_SIDE", tile_side)
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.normal(size=(40, 32)))[
        np.append(rng.integers(0, 40, 200), np.zeros(100, int))
    ]
    vectors = (
        centroids
        + rng.normal(size=centroids.shape)
        * rng.choice([0, 0.01, 0.025, 0.04], (300, 1))
    ).astype("f4")
    labels = rng.integers(0, 2, 300)
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(300, dtype=bool)
    )
    expected = reference_components(range(300), np.argwhere(adjacency).tolist())

    embeddings_df = create_local_df(
        spark, zip(range(300), vectors.tolist(), labels.tolist(), strict=True), SCHEMA
    )
    assert collect_sorted(
        group_near_embeddings(embeddings_df, within="label"),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == [(n, adjacency[n].sum(), expected[n], expected[n] == n) for n in range(300)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [
        (14, [1.0, 2.0, 0.0], 1),
        *[(20, [1.0, 2.0], 1)] * 2,
        (21, [1e38, 2e38], 1),
        (None, [1e-40, 2e-40], 1),
    ]
    embeddings_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "'old' AS kept", "'mine' AS node"
    )
    result_df = group_near_embeddings(embeddings_df, within="label")
    assert collect_sorted(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(15)],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
    ]
    assert set(collect_sorted(result_df, "node")) == {("mine",)}


def test_empty_input_returns_empty_output(spark):
    assert group_near_embeddings(create_local_df(spark, [], SCHEMA)).collect() == []
