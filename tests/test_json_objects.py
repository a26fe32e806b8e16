"""Payloads that look like JSON objects but aren't one."""

import pytest
from ticketlens.operators.components import connected_components


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 120)}
