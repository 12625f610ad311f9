"""Tests for shared scratch storage of intermediate results and isolation of concurrent actions."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dewline.concurrency import run_concurrently
from dewline.sources import scratch


def make_fake_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(**{scratch.CHECKPOINT_DIR: "hdfs:///shared"})
    assert scratch.new_folder(session, "rows").startswith("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.new_folder(make_fake_cluster_session(), "rows")


def test_cleanup_deletes_only_files_materialized_inside_context(spark):
    def materialize_file() -> Path:
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    before = materialize_file()
    with scratch.discarding_materialized(spark):
        inside = [
            materialize_file(),
            *run_concurrently(spark, materialize_file, materialize_file),
        ]
        assert all(path.exists() for path in inside)
    after = materialize_file()
    assert [path for path in (before, *inside, after) if path.exists()] == [
        before,
        after,
    ]


def test_actions_inherit_local_properties_without_sharing_them(spark):
    context = spark.sparkContext

    def swap_owner(value: str) -> str:
        previous = context.getLocalProperty("owner")
        context.setLocalProperty("owner", value)
        return previous

    context.setLocalProperty("owner", "caller")
    assert (
        run_concurrently(spark, *(partial(swap_owner, str(n)) for n in range(4)))
        == ["caller"] * 4
    )
    assert swap_owner(None) == "caller"
