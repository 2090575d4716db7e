"""Connected components over long chains and odd links."""

from __future__ import annotations

import random

from rollcall.operators import common
from rollcall.operators.fraud import connected_components


def test_long_chain_is_one_group_in_few_rounds(spark, monkeypatch):
    rounds = []
    checkpoint = common.reliable_checkpoint
    monkeypatch.setattr(common, "reliable_checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    ids = random.Random(1).sample(range(10_000), 1000)
    chain = spark.createDataFrame([(g, t) for g in range(999) for t in (ids[g], ids[g + 1])], "grp long, node long")
    labels = connected_components(chain, "grp", "node").collect()
    assert len(labels) == 1000 and {r.label for r in labels} == {min(ids)}
    assert len(rounds) <= 20


def test_single_nodes_and_repeated_links(spark):
    links = spark.createDataFrame([(5, 5), (3, 2), (2, 3), (3, 2), (9, 8), (8, 3)], "a long, b long")
    assert sorted(map(tuple, common.linked_components(links).collect())) == [(2, 2), (3, 2), (5, 5), (8, 2), (9, 2)]
    assert common.linked_components(links.limit(0)).collect() == []
