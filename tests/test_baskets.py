"""Orders and the products in them: right for copies and missing ids, and dealt to tasks once."""

import re

import pytest

from ledgerline.plans import audits, merchandising
from ledgerline.sources import tables

LINES = "source_company string, order_id string, product_name string, ingest_seq long"


@pytest.fixture(scope="module")
def lines(spark):
    # Made up for the test; the second line was delivered twice.
    return spark.createDataFrame([
        ("A", "1", "tea", 1), ("A", "1", "rice", 2), ("A", "1", "rice", 2), ("A", "1", "Tea", 3), ("A", "1", "tea", 4), ("A", "2", "rice", 5),
        ("A", None, "tea", 6), ("A", None, "rice", 7), ("B", "1", "rice", 1), ("B", "", "tea", 2), ("B", "", "rice", 3), ("B", "", "rice", 3),
        ("B", "NA", "rice", 4), ("B", "2", None, 5), ("B", "2", "rice", 6)], LINES)


def shuffles_of_rows(df, column):
    """The shuffles in the plan of ``df`` that deal rows by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(rf"Exchange hashpartitioning\([^)]*{column}#", plan))


@pytest.mark.parametrize("tasks", [1, 5])
def test_orders_by_number_of_lines(lines, tasks):
    sizes = audits.basket_size_distribution(lines, tasks)
    assert {tuple(r) for r in sizes.collect()} == {("A", 4, 1), ("A", 1, 1), ("B", 1, 2), ("B", 2, 2)}
    assert dict(sizes.dtypes) == {"source_company": "string", "lines": "int", "orders": "bigint"}


@pytest.mark.parametrize("tasks", [1, 5])
def test_every_pair_of_products_in_an_order(lines, tasks):
    baskets = merchandising.order_products(lines, tasks)
    pairs = {tuple(r) for r in merchandising.products_bought_together(baskets).collect()}
    assert pairs == {("A", "Tea", "rice", 1, 1, 2, 1.0), ("A", "Tea", "tea", 1, 1, 1, 2.0), ("A", "rice", "tea", 1, 2, 1, 1.0)}


def test_lines_are_dealt_once_to_tasks_of_bounded_size(spark, data_root, lines, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    sources = tables.load_sources(spark, f"{data_root}/sf0.001")
    assert sources.tasks() >= (sources.feed_a.count() + sources.feed_b.count()) / 100
    baskets = merchandising.order_products(lines, 7)
    assert baskets.rdd.getNumPartitions() == 7 and shuffles_of_rows(baskets, "order_id") == 1
    assert shuffles_of_rows(audits.basket_size_distribution(lines, 7), "ingest_seq") == 0
    assert shuffles_of_rows(audits.basket_size_distribution(lines, 7), "spread") == 1
