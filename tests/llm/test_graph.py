"""Labelling of forests and edge lists."""

from stratalog.llm.graph import components, tree_roots


def test_tree_roots_follow_long_paths(spark):
    links = [(n, n - 1) for n in range(1, 12)] + [(21, 20), (22, 20)]
    found = {tuple(r) for r in tree_roots(spark.createDataFrame(links, "node long, parent long")).collect()}
    assert found == {(n, 0) for n in range(1, 12)} | {(21, 20), (22, 20)}


def test_no_links(spark):
    assert tree_roots(spark.createDataFrame([], "node long, parent long")).isEmpty()
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
