import random

import pytest
from routepulse.operators.corridors import find_shared_corridors
from tests.helpers import collect_sorted_tuples


def test_tiled_self_join_on_skewed_link_returns_each_route_pair_once(spark):
    route_links = spark.range(40).selectExpr(
        "'town' AS feed_id",
        "STRING(id) AS route_id",
        "'hub' AS start_stop_id",
        "explode(array('hub', 'next', 'next', STRING(id))) AS end_stop_id",
    )
    route_pairs = find_shared_corridors(route_links, tile_routes=6)
    assert collect_sorted_tuples(route_pairs, "links_a", "shared_links", "overlap") == [
        (2, 1, 1 / 3)
    ] * (40 * 39 // 2)
