"""Offers on customers with many different sets of products."""

import os

from payscope.functions.expressions import is_success
from payscope.plans.campaigns import product_offers
from payscope.sources.tables import read_tables


def test_sets_of_products_are_not_broadcast(spark, data_root, capsys):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    product_offers(tables.period(2018).where(is_success()), tables.products).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
