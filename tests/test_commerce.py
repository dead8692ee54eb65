"""Recommendations, search attribution and event times over rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.functions.eventtime import parse_event_ts
from clicktide.operators import commerce, propensity, recommend
from clicktide.plans import behaviour

PURCHASE = "user_id string, prop_product_id string, event_type string"


def _served(rows) -> dict[str, list[tuple[str, float]]]:
    served = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        served[row.user_id].append((row.product_id, row.score))
        assert row["rank"] == len(served[row.user_id])
    return served


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_buyer_gets_new_products(spark, data_root, folder):
    events = spark.read.parquet(f"{data_root}/{folder}/normalized_events.parquet")
    bought = defaultdict(set)
    for row in events.where("event_type = 'purchase' and prop_product_id is not null").select("user_id", "prop_product_id").collect():
        bought[row.user_id].add(row.prop_product_id)
    products = set().union(*bought.values())
    served = _served(behaviour.recommend_products(spark, f"{data_root}/{folder}").collect())
    for user, own in bought.items():
        found = served.get(user, [])
        assert len(found) == min(10, len(products - own)) == len({p for p, _ in found})
        assert not own & {p for p, _ in found} and {p for p, _ in found} <= products
        assert all(a >= b for (_, a), (_, b) in zip(found, found[1:]))


@pytest.mark.parametrize("circle", [2, 100])
def test_products_of_the_own_group_come_first(spark, circle):
    # Ten products a group; each buyer has six or more of them. One buyer has everything, one a single product.
    rows = [(f"u{g}-{i}", f"p{g}-{(i + j * 3) % 10}", "purchase") for g in range(4) for i in range(12) for j in range(6 + i % 3)]
    rows += [("single", "lone", "purchase"), ("u0-0", None, "purchase"), ("u0-0", "p1-0", "click")] + rows[:9]
    served = _served(recommend.recommend_products(spark.createDataFrame(rows, PURCHASE), circle=circle).collect())
    for user, found in served.items():
        own = {p for u, p, kind in rows if u == user and kind == "purchase"}
        left = 10 - len(own - {None}) if user != "single" else 0
        assert len(found) == 10
        if circle == 100:
            assert all(p.startswith(f"p{user[1]}-") for p, _ in found[:left])
    everything = [("all", p, "purchase") for p in {p for _, p, kind in rows if p and kind == "purchase"}]
    assert "all" not in _served(recommend.recommend_products(spark.createDataFrame(rows + everything, PURCHASE)).collect())


def test_similarity_counts_every_common_buyer(spark):
    rows = [(f"u{i}", f"p{p}") for i in range(9) for p in range(i % 5 + 1)]
    sizes, buyers, expected = defaultdict(int), defaultdict(int), defaultdict(float)
    for user, product in rows:
        sizes[user] += 1
        buyers[product] += 1
    for user, one in rows:
        for other in [p for u, p in rows if u == user and p != one]:
            expected[one, other] += 1 / (buyers[one] * buyers[other]) ** 0.5 / math.log2(sizes[user] + 1)
    found = recommend.similar_products(spark.createDataFrame(rows, "user_id string, product_id string")).collect()
    assert {(r.product_id, r.similar_id): pytest.approx(r.similarity) for r in found} == dict(expected)


def test_purchases_go_to_the_last_earlier_search(spark):
    def at(minutes: float) -> dt.datetime:
        return dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)

    rows = [
        ("1", "u", "s", at(0), "search", None, "Red  "),
        ("2", "u", "s", at(1), "search", None, "a"),
        ("3", "u", "s", at(1), "search", None, "b"),
        ("4", "u", "s", at(1), "purchase", 5, None),  # at the same moment as a and b, so red sells it
        ("5", "u", "s", at(200), "purchase", 7, None),  # b, hours earlier
        ("6", "u", "s", at(201), "search", None, " \t"),  # no search
        ("7", "u", "s", at(202), "purchase", None, None),
        ("8", "v", "s", at(203), "purchase", 1, None),
        ("9", "u", None, at(204), "purchase", 2, None),
    ]
    schema = "event_id string, user_id string, session_id string, event_ts_ts timestamp, event_type string, prop_amount int, prop_search_query string"
    found = {r["query"]: tuple(r)[1:] for r in commerce.search_revenue_attribution(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"red": (1, 1, 1, 5), "a": (1, 0, 0, None), "b": (1, 2, 1, 7), None: (0, 2, 2, 3)}


def test_times_without_seconds(spark):
    texts = {"2026-03-05T10:00": 10, "2026-03-05T10:00Z": 10, "2026-03-05 10:00+05:30": 4, "2026-03-05T10:00:30+0530": 4, "2026-03-05T1000": None, "2026": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.hour(parse_event_ts("t")).alias("hour"))
    assert {r.t: r.hour for r in rows.collect()} == texts


def test_propensity_of_an_empty_table(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/normalized_events.parquet").limit(0)
    assert propensity.score_sessions(events, str(tmp_path / "model")).scores.count() == 0


def test_similar_products_are_joined_in_all_tasks(spark):
    # Made up for the test: few enough purchases to fit in one task.
    bought = spark.createDataFrame([(f"u{i}", f"p{(i + j) % 7}", "purchase") for i in range(40) for j in range(3)], PURCHASE)
    bought = recommend.baskets(bought).checkpoint()
    joined = recommend.beside_bought(bought, recommend.similar_products(bought))
    assert joined.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and joined.count() == 40 * 3 * 4
