from __future__ import annotations

import pytest
from helpers import assert_same_rows, bag, plan_text

from nestflow.plans import orders
from nestflow.sources.files import read_delimited

# made-up order and attribute rows for the test
ORDERS = [("1", "red,blue"), ("2", "green,teal"), ("3", "red, blue"), ("4", "grey,red"), ("5", "pink"), ("6", ""),
          ("10", "red,red"), ("7", None)]
THEMES = [("red", "2", "warm"), ("blue", "10", "cool"), ("green", "1", "forest"), ("teal", "1", "sea"),
          ("grey", None, "plain")]


@pytest.fixture
def small(spark):
    return (spark.createDataFrame(ORDERS, "order_no string, Attribute_name string"),
            spark.createDataFrame(THEMES, "Attribute_name string, priority string, theme string"))


def test_theme_pick_keeps_text_order_ties_repeats_and_null_first(small):
    rows = [tuple(r) for r in orders.order_theme(*small).collect()]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert sorted(rows) == sorted([("1", "cool"), ("10", "warm"), ("10", "warm"), ("2", "forest"), ("2", "sea"),
                                   ("3", "warm"), ("4", "plain")])


def test_numeric_priority_compares_values(spark):
    o = spark.createDataFrame([("1", "a,b,c")], "order_no string, Attribute_name string")
    t = spark.createDataFrame([("a", "10", "ten"), ("b", "2", "two"), ("c", "x7", "junk")],
                              "Attribute_name string, priority string, theme string")
    assert [r.theme for r in orders.order_theme(o, t, numeric=True).collect()] == ["junk"]
    t2 = t.where("theme != 'junk'")
    assert [r.theme for r in orders.order_theme(o, t2, numeric=True).collect()] == ["two"]
    assert [r.theme for r in orders.order_theme(o, t2).collect()] == ["ten"]


def test_tokens_keep_blanks_and_empties(small):
    tokens = orders.attribute_tokens(small[0]).collect()
    by_order = {}
    for r in tokens:
        by_order.setdefault(r.order_no, []).append(r.Attribute_name)
    assert by_order["3"] == ["red", " blue"]
    assert by_order["6"] == [""]
    assert "7" not in by_order
    for order_no, text in ORDERS:
        if text is not None:
            assert len(by_order[order_no]) == text.count(",") + 1


def test_orders_without_theme_include_null_and_empty_lists(small):
    assert sorted(r.order_no for r in orders.orders_without_theme(*small).collect()) == ["5", "6", "7"]


def test_unknown_attributes(small):
    got = {r.token: r.occurrences for r in orders.unknown_attributes(*small).collect()}
    assert got == {" blue": 1, "pink": 1, "": 1}


@pytest.mark.parametrize(
    "fn, sql",
    [
        (orders.run_order_theme, orders.ORDER_THEME_SQL),
        (orders.run_order_theme_numeric_priority, orders.ORDER_THEME_NUMERIC_SQL),
        (orders.run_order_attribute_tokens, orders.ORDER_ATTRIBUTE_TOKENS_SQL),
        (orders.run_rank_order_attributes, orders.RANK_ORDER_ATTRIBUTES_SQL),
        (orders.run_top_themes_per_order, orders.TOP_THEMES_PER_ORDER_SQL),
        (orders.run_orders_without_theme, orders.ORDERS_WITHOUT_THEME_SQL),
        (orders.run_unknown_attributes, orders.UNKNOWN_ATTRIBUTES_SQL),
        (orders.run_attribute_theme_conflicts, orders.ATTRIBUTE_THEME_CONFLICTS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), folder, sql)


def test_top_one_equals_theme_pick(spark, tables_dir):
    top = orders.run_top_themes_per_order(spark, tables_dir, k=1).select("order_no", "theme")
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, orders.run_order_theme(spark, tables_dir).collect()))


def test_plan_broadcasts_dimension_and_ranks_without_a_window(spark, tables_dir):
    plan = plan_text(orders.run_top_themes_per_order(spark, tables_dir))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan
    assert "partial_collect_set" in plan
    assert "Python" not in plan


def test_hot_order_ranks_like_a_window(spark):
    from pyspark.sql import functions as F

    from nestflow.operators.ranking import with_dense_rank

    rows = [("hot", f"a{i % 7}") for i in range(3000)] + [("cold", "a1,a2")]
    o = spark.createDataFrame(rows, "order_no string, Attribute_name string").repartition(8)
    t = spark.createDataFrame([(f"a{i}", None if i == 3 else str(10 - i), f"t{i}") for i in range(7)],
                              "Attribute_name string, priority string, theme string")
    pairs = orders.matched_attributes(o, t)
    by_window = with_dense_rank(pairs, ["order_no"], [F.col("priority").asc_nulls_first()])
    assert bag(orders.rank_order_attributes(o, t).collect()) == bag(by_window.collect())


def test_delimited_file_keeps_blanks_and_reads_empty_as_null(spark, tmp_path):
    path = tmp_path / "orders.txt"
    path.write_text("order_no~Attribute_name\n1~red, blue\n2~\n3~ a,,b \n", encoding="utf-8")
    rows = [tuple(r) for r in read_delimited(spark, str(path)).collect()]
    assert rows == [("1", "red, blue"), ("2", None), ("3", " a,,b ")]
