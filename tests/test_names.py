"""Suggested usernames, published tokens and frequent attribute sets, against plain loops. Names are made up for the tests."""

import hashlib
import hmac
import itertools
import random
from collections import Counter, defaultdict

import pytest
from helpers import bag, plan_text

from nestflow.operators.fuzzy import near_pairs
from nestflow.plans import access_log, orders, profiles, publishing, suggestions
from nestflow.session import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("k", [1, 2])
def test_near_pairs_are_all_found(spark, monkeypatch, k):
    rng = random.Random(k)
    names = {"", "a", "é\U0001f600"} | {"".join(rng.choice("abé\U0001f600") for _ in range(rng.choice([1, 2, 3, 5, 30, 31, 33, 60]))) for _ in range(60)}
    changed = set()
    for name in names:
        for _ in range(3):
            text = list(name)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randrange(2)] = rng.choice(["", "b", "é"])
            changed.add("".join(text))
    found = near_pairs(spark.createDataFrame([(n,) for n in changed], "name string"), spark.createDataFrame([(n,) for n in names], "near string"), k)
    want = {(a, b, d) for a in changed for b in names if abs(len(a) - len(b)) <= k and (d := edits(a, b)) <= k}
    assert bag(found.collect()) == bag(want) and any(len(a) > 35 and d for a, _, d in want)


def test_keys_of_names_are_never_copied_to_all_executors(spark, tmp_path):
    # stored tables have a size that Spark knows, and it is small
    for column in ("name", "near"):
        spark.createDataFrame([("ann",), ("bob",)], f"{column} string").write.parquet(f"{tmp_path}/{column}")
    pairs = near_pairs(spark.read.parquet(f"{tmp_path}/name"), spark.read.parquet(f"{tmp_path}/near"))
    assert "Broadcast" not in plan_text(pairs) and bag(pairs.collect()) == bag([("ann", "ann", 0), ("bob", "bob", 0)])


def test_suggestions_are_the_nearest_names(spark, tables_dir):
    flat = profiles.flatten_profiles(read_table(spark, tables_dir, "profile_responses"))
    known = {r.username for r in flat.select("username").collect()} - {None}
    want = []
    for username, log_rows in access_log.unmatched_log_usernames(read_table(spark, tables_dir, "access_log"), flat).collect():
        if username is not None:
            near = sorted((d, name) for name in known if (d := edits(username, name)) <= 2)
            want.append((username, log_rows, near[0][1], near[0][0], sum(d == near[0][0] for d, _ in near)) if near else (username, log_rows, None, None, 0))
    found = suggestions.run_suggest_username_matches(spark, tables_dir).collect()
    assert bag(found) == bag(want) and any(r.suggestion for r in found)


def test_tokens_link_rows_only_with_the_secret(spark, tables_dir):
    secret = b"a secret made up for this test"
    token = lambda text: None if text is None else hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
    flat = profiles.flatten_profiles(read_table(spark, tables_dir, "profile_responses"))
    joined = access_log.lookup_join_profiles(read_table(spark, tables_dir, "access_log"), flat)
    want = bag((r.id, token(r.username), token(r.ip), r.createdt, r.method, r.key and r.key.split("?")[0], r["count"], r.statuscode, r.nationality, r.gender, r.state) for r in joined.collect())
    assert bag(publishing.run_publish_log(spark, tables_dir, secret).collect()) == want
    assert bag(publishing.run_publish_log(spark, tables_dir).collect()) != want
    with pytest.raises(ValueError):
        publishing.keyed_token("ip", b"short")


def test_frequent_sets_equal_counting_all_sets(spark, tables_dir, odd_dir):
    for folder, least in ((tables_dir, 3), (odd_dir, 10)):
        table = read_table(spark, folder, "order_attributes")
        baskets = defaultdict(set)
        for r in table.collect():
            baskets[r.order_no] |= set((r.Attribute_name or "").split(",")) - {""}
        counts = Counter(s for basket in baskets.values() for size in range(2, len(basket) + 1) for s in itertools.combinations(sorted(basket), size))
        want = {(",".join(s), len(s), n) for s, n in counts.items() if n >= least}
        assert want and bag(orders.frequent_attribute_sets(table, least).collect()) == bag(want)
    assert orders.frequent_attribute_sets(table.where("order_no = 'none'")).collect() == []


def test_sets_grow_only_from_frequent_pairs(spark, monkeypatch):
    # made-up orders: "a" and "b" are often ordered, but only 12 times together
    rows = [(f"both{i}", f"b,a,rare{i}") for i in range(12)] + [(f"one{i}", f"{'ab'[i % 2]},other{i}") for i in range(40)]
    grown = []

    class Recorded(orders.FPGrowth):
        def fit(self, baskets):
            grown.extend(sorted(r["items"]) for r in baskets.collect())
            return super().fit(baskets)

    monkeypatch.setattr(orders, "FPGrowth", Recorded)
    found = orders.frequent_attribute_sets(spark.createDataFrame(rows, "order_no string, Attribute_name string"))
    assert bag(found.collect()) == bag([("a,b", 2, 12)]) and grown == [["a", "b"]] * 12
