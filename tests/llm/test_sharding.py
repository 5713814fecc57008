"""Test that histogram packing matches per-item packing, and that shards keep groups intact in contiguous slots."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_documents_df, random_text
from tests.support import collect_sorted, settings
from touchledger.llm import sharding
from touchledger.llm.packing import pack_evenly, pack_to_capacity
from touchledger.llm.sharding import assign_shards, write_shards
from touchledger.session import HEAVY_KEY_ROWS


def get_bin_loads(placements, sizes):
    loads, ends = Counter(), Counter(sizes)
    for size, start, bin_id in sorted(placements, reverse=True):
        loads[bin_id] += size * (ends[size] - start)
        ends[size] = start
    return [loads[bin_id] for bin_id in sorted(loads)]


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


@pytest.mark.parametrize("largest", [3, 40, 130])
def test_histogram_packing_matches_best_fit_decreasing(largest):
    sizes = Random(largest).choices(range(1, largest), k=1500)
    assert get_bin_loads(
        pack_to_capacity(Counter(sizes), 100), sizes
    ) == reference_best_fit(sizes, 100)


@pytest.mark.parametrize(
    "sizes", [[7] * 25, [7] * 1000, Random(0).choices(range(1, 500), k=300)]
)
def test_bin_loads_differ_by_at_most_largest_item(sizes):
    loads = get_bin_loads(pack_evenly(Counter(sizes), 24), sizes)
    assert len(loads) == 24 and sum(loads) == sum(sizes)
    assert max(loads) - min(loads) <= max(sizes)


def test_oversized_item_leaves_other_bins_balanced():
    sizes = [10_000] + [10] * 300
    assert sorted(get_bin_loads(pack_evenly(Counter(sizes), 4), sizes)) == [
        1000,
        1000,
        1000,
        10_000,
    ]


def test_billions_of_items_need_few_placements():
    assert len(pack_to_capacity({1000: 10**10}, 10**9)) == 10_000


def test_shards_are_balanced_with_intact_groups_and_contiguous_slots(spark):
    rng = Random(1)
    rows = [(n, random_text(rng, rng.randrange(12))) for n in range(900)] + [
        (None, None),
        (5, "é"),
    ] * 3
    actual = collect_sorted(
        assign_shards(create_documents_df(spark, rows), n_shards=6),
        "shard",
        "slot",
        "size",
        "doc_id",
        "text",
    )
    slots = defaultdict(list)
    loads = Counter()
    shards_by_text = defaultdict(set)
    for shard, slot, size, _, text in actual:
        assert size == len((text or "").encode()) + 8
        slots[shard].append(slot)
        loads[shard] += size
        shards_by_text[text or ""].add(shard)
    assert Counter(row[3:] for row in actual) == Counter(rows)
    assert all(slots[shard] == list(range(len(slots[shard]))) for shard in range(6))
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert len(loads) == 6 and max(loads.values()) - min(loads.values()) < 30
    reordered_df = assign_shards(create_documents_df(spark, rows[::-1]), n_shards=6)
    assert (
        collect_sorted(reordered_df, "shard", "slot", "size", "doc_id", "text")
        == actual
    )


def test_heavily_duplicated_rows_are_numbered_in_small_partitions(spark, monkeypatch):
    original_part_offsets = sharding._part_offsets
    part_sizes = []

    def spy_part_offsets(df, key):
        offsets_df = original_part_offsets(df, key)
        part_sizes.extend(row["count"] for row in offsets_df.collect())
        return offsets_df

    monkeypatch.setattr(sharding, "_part_offsets", spy_part_offsets)
    rng = Random(3)
    rows = (
        [(n, random_text(rng, 9)) for n in range(200)]
        + [(None, "same")] * 300
        + [(7, None)] * 60
        + [(8, "same")]
    )
    rng.shuffle(rows)
    with settings(spark, {HEAVY_KEY_ROWS: "40"}):
        actual = collect_sorted(
            assign_shards(create_documents_df(spark, rows), n_shards=4),
            "shard",
            "slot",
            "doc_id",
            "text",
        )
    counts = Counter(shard for shard, *_ in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(4) for slot in range(counts[shard])
    ]
    assert Counter(row[2:] for row in actual) == Counter(rows)
    assert len({shard for shard, *_, text in actual if text == "same"}) == 1
    assert max(part_sizes) <= 40


def test_written_shards_respect_capacity(spark, tmp_path):
    rng = Random(2)
    rows = [(n, random_text(rng, rng.randrange(30))) for n in range(200)]
    docs_df = create_documents_df(spark, rows).selectExpr("*", "doc_id div 4 AS book")
    write_shards(
        assign_shards(docs_df, capacity=1500, group_col="book"),
        str(tmp_path / "shards"),
    )
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    book_sizes = [
        sum(len(text.encode()) + 8 for _, text in rows[start : start + 4])
        for start in range(0, 200, 4)
    ]
    assert sorted(sum(shard["size"]) for shard in shards) == sorted(
        reference_best_fit(book_sizes, 1500)
    )
    assert all(set(Counter(shard["book"]).values()) == {4} for shard in shards)
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
