"""Every query with an exact result returns the same rows as its reference SQL statement."""

import pytest

from dewline.plans.catalog import all_queries
from dewline.plans.statements import has_statement
from tests.comparison import assert_same_rows, run_statement

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}


@pytest.fixture(scope="module")
def on_sample(side_by_side, spark, sample_fleet):
    return side_by_side(
        test_on_the_sample_fleet,
        lambda name: QUERIES[name](spark, sample_fleet()).toArrow(),
    )


@pytest.fixture(scope="module")
def on_odd_rows(side_by_side, crowded, odd_extract):
    return side_by_side(
        test_on_odd_rows_without_broadcasts,
        lambda name: QUERIES[name](crowded, odd_extract).toArrow(),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_the_sample_fleet(on_sample, sample_fleet, name):
    assert_same_rows(on_sample[name].result(), run_statement(sample_fleet(), name))


@pytest.mark.parametrize("name", QUERIES)
def test_on_odd_rows_without_broadcasts(on_odd_rows, odd_extract, name):
    expected = run_statement(odd_extract, name)
    assert expected.num_rows > 0
    assert_same_rows(on_odd_rows[name].result(), expected)
