"""Test the physical plan properties required to scale to large corpora."""

import re

import pytest

from dewline.llm import staging
from dewline.llm.blocks import Blocks
from dewline.llm.counting import count_duplicate_keys
from dewline.llm.decontamination import find_leaks
from dewline.llm.kernels.hashing import split_words
from dewline.llm.licenses import scan_licenses
from dewline.llm.line_dedup import remove_repeated_lines
from dewline.llm.queries import read_table
from dewline.sources.scratch import materialize
from tests.llm.corpora import documents


def get_query_plan(df) -> str:
    """Return the current physical plan, which is the final AQE plan once ``df`` has executed."""
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture
def steps(monkeypatch):
    """Capture the physical plan of each intermediate DataFrame materialized during a test."""
    plans = []

    def materialize_spy(df, **options):
        plans.append(get_query_plan(df))
        return materialize(df, **options)

    monkeypatch.setattr(staging, "materialize", materialize_spy)
    return plans


def test_scans_avoid_python_udfs_and_expensive_joins(spark, sample_fleet, steps):
    docs_df, items_df = (
        read_table(spark, sample_fleet(), name) for name in ("documents", "benchmark")
    )
    plans = [
        get_query_plan(scan_licenses(docs_df)),
        get_query_plan(find_leaks(docs_df, items_df)),
    ]
    assert len(steps) >= 2
    for plan in [*steps, *plans]:
        assert not re.search(
            "Python|Pandas|Arrow|SortMergeJoin|NestedLoop|Cartesian", plan
        )


def test_line_dedup_with_small_index_avoids_shuffle(spark, sample_fleet):
    plan = get_query_plan(
        remove_repeated_lines(read_table(spark, sample_fleet(), "documents"))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_duplicate_key_count_preaggregates_per_block_and_reuses_shuffle(spark):
    blocks = Blocks.of(documents(spark, [(n, "hot " * 1000) for n in range(30)]))
    joined_df = count_duplicate_keys(
        blocks, lambda block: split_words(block["text"]).hashes
    )
    counts = [int.from_bytes(row.counts, "little") for row in joined_df.collect()]
    assert counts == [30_000] * blocks.count
    assert get_query_plan(joined_df).count("MapInArrow") == 1
