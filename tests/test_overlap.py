"""Products with the same fans, against a plain count over all pairs."""

import random
from collections import defaultdict

import pytest

from changeflow.operators import changes as ch
from changeflow.operators.overlap import most_alike
from changeflow.plans import warehouse
from changeflow.plans.cdc_feed import current_favourites
from changeflow.sources.changefeed import read_binlog


def plain(follows, k):
    fans = defaultdict(set)
    for follower, item in follows:
        if follower is not None and item is not None:
            fans[item].add(follower)
    rows = set()
    for a in fans:
        scored = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b])
        rows |= {(a, n + 1, b, len(fans[a] & fans[b]), -score) for n, (score, b) in enumerate(scored[:k])}
    return rows


@pytest.mark.parametrize("tile", [1, 4, 1000])
def test_busy_followers_in_tiles_lose_no_pair(spark, tile):
    draw = random.Random(5)
    follows = [(draw.randrange(30), draw.randrange(25)) for _ in range(150)] + [(99, i) for i in range(25)]
    follows += follows[:20] + [(None, 3), (4, None), (77, 1000)]
    got = most_alike(spark.createDataFrame(follows, "follower long, item long"), 4, tile).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(follows, 4)


def test_nothing_followed_gives_no_rows(spark):
    assert most_alike(spark.createDataFrame([], "follower long, item long"), 3).count() == 0


def test_products_of_the_shop(spark, sf0001):
    liked = current_favourites(ch.with_images(read_binlog(spark, sf0001))).select("user_id", "sku_id").collect()
    got = warehouse.products_also_favoured(spark, sf0001).collect()
    assert got and {tuple(r) for r in got} == plain([tuple(r) for r in liked], 10)
