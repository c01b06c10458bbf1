"""Connected components over chains, stars and odd links."""

from marketframe.operators.graph import connected_components


def test_long_chains_and_stars_stay_whole(spark):
    chain = list(zip(range(300, 0, -1), range(299, -1, -1)))
    star = [(1000 + k, 5000) for k in range(200)]
    odd = [(7000, 7000), (None, 3), (8000, 8001), (8001, 8000), (8000, 8001)]
    rows = connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert len(rows) == len(found) == 301 + 201 + 2
    assert {found[k] for k in range(301)} == {0}
    assert {found[k] for k in [*range(1000, 1200), 5000]} == {1000}
    assert found[8000] == found[8001] == 8000


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
