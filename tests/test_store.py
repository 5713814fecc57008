"""Table updates are atomic, and scratch scopes use shared storage and clean up only their own files."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted, settings, stopping_at_commit
from touchledger.sources.scratch import materialize, scratch_scope
from touchledger.sources.store import Store
from touchledger.sources.tables import create_local_df


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "it's a store"))


def upsert(store: Store, *rows: tuple, deleting: tuple = ()) -> None:
    with store.transaction():
        delete_keys = (
            store.write(
                "keys", create_local_df(store.spark, zip(deleting), "key string")
            )
            if deleting
            else None
        )
        store.upsert(
            "things",
            create_local_df(store.spark, rows, "key string, value int"),
            ["key"],
            replacing=delete_keys,
        )


def read_stored_rows(store: Store) -> list[tuple]:
    return collect_sorted(Store(store.spark, store.path).read("things"), "key", "value")


@pytest.mark.usefixtures("either_size")
def test_upsert_updates_inserts_and_deletes_by_key(store):
    upsert(store, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5))
    snapshot_df = store.read("things")
    upsert(store, ("a", 6), (None, 7), ("d", 8))
    upsert(store, deleting=("b", "unknown"))
    assert read_stored_rows(store) == [(None, 7), ("a", 6), ("c", 4), ("d", 8)]
    assert snapshot_df.count() == 5


def test_interrupted_transaction_rolls_back(store):
    upsert(store, ("a", 1))
    with stopping_at_commit(2), store.transaction():
        store.append("things", store.read("things"))
        store.append("others", store.read("things"))
        store.notes["progress"] = 1
    for reader in (store, Store(store.spark, store.path)):
        assert (reader.read("things").count(), "others" in reader, reader.notes) == (
            1,
            False,
            {},
        )
    assert len(store.unused_folders()) == 2


def test_rejects_conflicting_concurrent_write(store):
    concurrent_writer = Store(store.spark, store.path)
    upsert(store, ("a", 1))
    with pytest.raises(FileExistsError):
        upsert(concurrent_writer, ("a", 2))
    assert read_stored_rows(store) == [("a", 1)]


def test_append_rejects_schema_mismatch(store):
    upsert(store, ("a", 1))
    with pytest.raises(ValueError, match="other columns"), store.transaction():
        store.append("things", store.spark.range(1))


def test_compaction_merges_small_parts_before_rewriting_large_part(store):
    upsert(store, *[(f"{number:x}", number) for number in range(3000)])
    upsert(store, ("a", -1), ("new", -2))
    upsert(store, deleting=("b", "new"))
    upsert(store, ("a", -3))
    expected = read_stored_rows(store)
    large_part = store.parts("things")[0]
    for max_parts in (3, 2, 1):
        store.compact(max_parts)
        assert len(store.parts("things")) <= max_parts
        assert (large_part in store.parts("things")) == (max_parts > 1)
        assert read_stored_rows(store) == expected


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "not ours").write_text("")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope(
            spark
        ):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        tmp_path in Path(urlparse(file).path).parents for file in files
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["not ours"]
