"""Order themes: pick each order's theme from its best-priority attribute.

Inputs are two tables of text. ``order_attributes`` holds an order number and a
comma-separated list of attribute names; ``attribute_themes`` holds, per attribute, a
priority and a theme. Each token of an order's list is matched exactly (case and blanks
count) to the attribute table, the matched pairs are ranked by priority within the order
(gapless rank, ties share a rank, NULL first), and the best ranks are kept.

Plan shape: the attribute table is a dimension, measured and broadcast when it fits, so
the token join does not shuffle the orders. The rank is not a window over each order's
rows: every order is reduced to its sorted set of distinct priorities (an aggregate that
combines on the map side) and each pair looks its rank up in that set. An order holding a
large share of all rows therefore never lands whole in one task, and priorities come from
a small dimension, so the sets stay small.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.enrich import broadcast_if_small, measure_for_broadcast
from nestflow.operators.nested import split_tokens
from nestflow.operators.ranking import dense_rank_by_values
from nestflow.session import read_table
from nestflow.sources.files import read_delimited

ORDER = "order_no"
ATTRIBUTE = "Attribute_name"

#: About how many attributes a task of FP-growth holds in its tree, if no orders are alike.
PREFIXES_PER_TASK = 250_000


def text_priority() -> Column:
    """Priority compared as text, character by character ('10' before '2'); NULL ranks first."""
    return F.col("priority")


def numeric_priority() -> Column:
    """Priority compared as a whole number: decimal digits (leading zeros allowed) count by
    their value; NULL and any other text count as NULL, which ranks first.

    The number is written as text that sorts alike, its length before its digits, so it may
    have any length.
    """
    digits = F.ltrim(F.col("priority"), F.lit("0"))
    return F.when(F.col("priority").rlike(r"^[0-9]+\z"), F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits))


def attribute_tokens(order_attributes: DataFrame) -> DataFrame:
    """One row per comma-separated token of each order's list: ``order_no, Attribute_name``.

    Tokens keep blanks and case; empty tokens are kept; a NULL list gives no rows.
    """
    return order_attributes.select(ORDER, F.explode(split_tokens(ATTRIBUTE, ",")).alias(ATTRIBUTE))


def _themes(attribute_themes: DataFrame) -> DataFrame:
    return broadcast_if_small(attribute_themes.select(ATTRIBUTE, "priority", "theme"))


def matched_attributes(order_attributes: DataFrame, attribute_themes: DataFrame) -> DataFrame:
    """Every (token, attribute row) pair whose names are equal: order_no, Attribute_name, priority, theme."""
    return attribute_tokens(order_attributes).join(_themes(attribute_themes), ATTRIBUTE, "inner").select(
        ORDER, ATTRIBUTE, "priority", "theme"
    )


def rank_order_attributes(order_attributes: DataFrame, attribute_themes: DataFrame, numeric: bool = False) -> DataFrame:
    """Matched pairs with ``ranked``, the dense rank of priority within the order
    (ascending, NULL first, ties share a rank, no gaps)."""
    order = numeric_priority() if numeric else text_priority()
    return dense_rank_by_values(matched_attributes(order_attributes, attribute_themes), [ORDER], order, "ranked")


def top_themes_per_order(order_attributes: DataFrame, attribute_themes: DataFrame, k: int = 3,
                         numeric: bool = False) -> DataFrame:
    """Matched pairs in each order's ``k`` best priority ranks, ties included."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = numeric_priority() if numeric else text_priority()
    return dense_rank_by_values(matched_attributes(order_attributes, attribute_themes), [ORDER], order, "ranked", k)


def order_theme(order_attributes: DataFrame, attribute_themes: DataFrame, numeric: bool = False) -> DataFrame:
    """Each order's themes from its best-priority attributes, ties kept, sorted by order_no as text.

    Orders with no known attribute give no rows; repeated tokens repeat rows.
    """
    best = top_themes_per_order(order_attributes, attribute_themes, 1, numeric)
    # the theme as second key lets the range partitioner split an order with many themes
    return best.select(ORDER, "theme").orderBy(F.col(ORDER).asc_nulls_first(), F.col("theme").asc_nulls_first())


def known_attribute_names(attribute_themes: DataFrame) -> DataFrame:
    """Distinct attribute names, broadcast when the attribute table's names fit (measured
    on the names themselves, which bound the distinct names from above, so the distinct
    step is not computed once just to be measured)."""
    names = attribute_themes.select(ATTRIBUTE)
    distinct = names.distinct()
    return F.broadcast(distinct) if measure_for_broadcast(names).broadcast else distinct


def orders_without_theme(order_attributes: DataFrame, attribute_themes: DataFrame) -> DataFrame:
    """Distinct orders none of whose tokens names a known attribute (NULL and empty lists included).

    One aggregation on order_no decides it; tokens are flagged against the broadcast set of
    known names on the map side.
    """
    known = known_attribute_names(attribute_themes).withColumn("known", F.lit(True))
    tokens = order_attributes.select(ORDER, F.explode_outer(split_tokens(ATTRIBUTE, ",")).alias(ATTRIBUTE))
    flagged = tokens.join(known, ATTRIBUTE, "left")
    per_order = flagged.groupBy(ORDER).agg(F.max(F.coalesce(F.col("known"), F.lit(False))).alias("any_known"))
    return per_order.where(~F.col("any_known")).select(ORDER)


def unknown_attributes(order_attributes: DataFrame, attribute_themes: DataFrame) -> DataFrame:
    """Distinct tokens that name no known attribute, with their number of token rows."""
    tokens = attribute_tokens(order_attributes)
    unknown = tokens.join(known_attribute_names(attribute_themes), ATTRIBUTE, "left_anti")
    return unknown.groupBy(F.col(ATTRIBUTE).alias("token")).agg(F.count(F.lit(1)).alias("occurrences"))


def attribute_theme_conflicts(attribute_themes: DataFrame) -> DataFrame:
    """Attributes listed more than once: rows, distinct non-NULL priorities and themes."""
    grouped = attribute_themes.groupBy(ATTRIBUTE).agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("priority").alias("priorities"),
        F.countDistinct("theme").alias("themes"),
    )
    return grouped.where(F.col("entries") > 1)


def suggest_attribute_themes(order_attributes: DataFrame, attribute_themes: DataFrame) -> DataFrame:
    """A theme for every token that names no known attribute: the one it shares most orders with.

    Output: ``token``, ``theme`` (of equal ones the first as text; NULL if none shares an
    order), ``shared_orders`` with that theme, and ``token_orders``. Empty tokens get none.
    """
    tokens = attribute_tokens(order_attributes).distinct()
    unknown = tokens.where(F.col(ATTRIBUTE) != "").join(known_attribute_names(attribute_themes), ATTRIBUTE, "left_anti")
    themes = tokens.join(_themes(attribute_themes), ATTRIBUTE).where("theme IS NOT NULL").select(ORDER, "theme").distinct()
    shared = unknown.join(themes, ORDER).groupBy(ATTRIBUTE, "theme").agg(F.count("*").alias("orders"))
    best = shared.groupBy(ATTRIBUTE).agg(F.min(F.struct((-F.col("orders")).alias("rank"), "theme")).alias("best"))
    totals = unknown.groupBy(ATTRIBUTE).agg(F.count("*").alias("token_orders"))
    return totals.join(best, ATTRIBUTE, "left").select(
        F.col(ATTRIBUTE).alias("token"), "best.theme", F.coalesce(-F.col("best.rank"), F.lit(0)).alias("shared_orders"), "token_orders")


def read_order_files(spark: SparkSession, orders_path: str, themes_path: str, sep: str = "~") -> tuple[DataFrame, DataFrame]:
    """Read the two delimited order files (header line, all text, empty fields NULL)."""
    return read_delimited(spark, orders_path, sep=sep), read_delimited(spark, themes_path, sep=sep)


def order_theme_from_files(spark: SparkSession, orders_path: str, themes_path: str, sep: str = "~",
                           numeric: bool = False) -> DataFrame:
    """The order-theme job on its delimited input files."""
    orders, themes = read_order_files(spark, orders_path, themes_path, sep)
    return order_theme(orders, themes, numeric)


def frequent_attribute_sets(orders: DataFrame, least_orders: int = 10, least_share: float = 1 / 50_000) -> DataFrame:
    """Sets of two or more attributes that many orders have: ``attributes``, ``size`` and ``orders``.

    A set is frequent if at least ``least_orders`` orders and ``least_share`` of all orders
    have all its attributes. An order's attributes are the different tokens of all its
    rows, without empty ones. ``attributes`` are in the order of their characters, joined
    by commas.

    All pairs within a frequent set are frequent too. So pairs are counted first, and of
    each order only the attributes in its frequent pairs are kept. Sets then grow from
    their rarest attribute in separate tasks (FP-growth), so many that each holds little.
    """
    tokens = attribute_tokens(orders).where(F.col(ATTRIBUTE) != "").distinct()
    baskets = tokens.groupBy(ORDER).agg(F.array_sort(F.collect_list(ATTRIBUTE)).alias("items")).where(F.size("items") > 1).checkpoint(eager=True)
    least = max(least_orders, least_share * orders.select(ORDER).distinct().count())
    baskets = _in_frequent_pairs(baskets, least).checkpoint(eager=True)
    count, prefixes = baskets.agg(F.count("*"), F.sum(F.size("items") * (F.size("items") + F.lit(1).cast("long")) / 2)).first()
    if count < least:
        return orders.sparkSession.createDataFrame([], "attributes string, size int, orders long")
    tasks = math.ceil(prefixes / PREFIXES_PER_TASK)
    # half an order less keeps rounding from asking for one more
    growth = FPGrowth(minSupport=max(0.0, math.ceil(least) - 0.5) / count, numPartitions=tasks)
    found = growth.fit(baskets.select("items").repartition(tasks)).freqItemsets
    return found.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), ",").alias("attributes"), F.size("items").alias("size"), F.col("freq").alias("orders"))


def _in_frequent_pairs(baskets: DataFrame, least: float) -> DataFrame:
    """Each order's ``items`` without those that are in no pair which at least ``least`` orders have.

    Pairs are counted by their hash. Two with the same hash could only keep too many items.
    """
    firsts = baskets.select(ORDER, "items", F.posexplode("items").alias("place", "one"))
    pairs = firsts.select(ORDER, "one", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("other"))
    pairs = pairs.withColumn("pair", F.xxhash64("one", "other"))
    frequent = pairs.groupBy("pair").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("pair").checkpoint(eager=True)
    kept = pairs.join(broadcast_if_small(frequent), "pair", "left_semi").select(ORDER, F.explode(F.array("one", "other")).alias("item"))
    return kept.groupBy(ORDER).agg(F.collect_set("item").alias("items"))


# The same results in SQL, for tests (DuckDB; tables registered as views by name) ----

#: Token rows of every order's attribute list.
ORDER_ATTRIBUTE_TOKENS_SQL = """
SELECT order_no, unnest(string_split(Attribute_name, ',')) AS Attribute_name
FROM order_attributes
"""

_PAIRS_SQL = """
WITH tokens AS (
  SELECT order_no, unnest(string_split(Attribute_name, ',')) AS token FROM order_attributes
), pairs AS (
  SELECT t.order_no, t.token AS Attribute_name, a.priority, a.theme
  FROM tokens t JOIN attribute_themes a ON t.token = a.Attribute_name
)
"""

#: Matched pairs with the dense rank of their text priority within the order.
RANK_ORDER_ATTRIBUTES_SQL = _PAIRS_SQL + """
SELECT order_no, Attribute_name, priority, theme,
       CAST(dense_rank() OVER (PARTITION BY order_no ORDER BY priority ASC NULLS FIRST) AS INTEGER) AS ranked
FROM pairs
"""

#: Matched pairs in each order's three best ranks.
TOP_THEMES_PER_ORDER_SQL = "SELECT * FROM (" + RANK_ORDER_ATTRIBUTES_SQL + ") WHERE ranked <= 3"

#: Each order's best-priority themes (text order), sorted by order number.
ORDER_THEME_SQL = "SELECT order_no, theme FROM (" + RANK_ORDER_ATTRIBUTES_SQL + ") WHERE ranked = 1 ORDER BY order_no"

#: As ORDER_THEME_SQL with priority compared as a whole number.
ORDER_THEME_NUMERIC_SQL = _PAIRS_SQL + """
SELECT order_no, theme FROM (
  SELECT order_no, theme, dense_rank() OVER (
    PARTITION BY order_no
    ORDER BY CASE WHEN regexp_full_match(priority, '[0-9]+') THEN length(ltrim(priority, '0')) END ASC NULLS FIRST,
             CASE WHEN regexp_full_match(priority, '[0-9]+') THEN ltrim(priority, '0') END ASC NULLS FIRST
  ) AS ranked
  FROM pairs
) WHERE ranked = 1 ORDER BY order_no
"""

#: Orders none of whose tokens names a known attribute.
ORDERS_WITHOUT_THEME_SQL = _PAIRS_SQL + """
SELECT order_no FROM order_attributes
EXCEPT
SELECT order_no FROM pairs
"""

#: Tokens naming no known attribute, with their number of token rows.
UNKNOWN_ATTRIBUTES_SQL = """
WITH tokens AS (
  SELECT unnest(string_split(Attribute_name, ',')) AS token FROM order_attributes
)
SELECT token, count(*) AS occurrences FROM tokens t
WHERE NOT EXISTS (SELECT 1 FROM attribute_themes a WHERE a.Attribute_name = t.token)
GROUP BY token
"""

#: For every unknown token, the theme that it shares most orders with.
SUGGEST_ATTRIBUTE_THEMES_SQL = _PAIRS_SQL + """
, unknown AS (
  SELECT DISTINCT order_no, token FROM tokens t
  WHERE token <> '' AND NOT EXISTS (SELECT 1 FROM attribute_themes a WHERE a.Attribute_name = t.token)
), shared AS (
  SELECT u.token, p.theme, count(DISTINCT u.order_no) AS n
  FROM unknown u JOIN pairs p ON u.order_no = p.order_no WHERE p.theme IS NOT NULL GROUP BY ALL
), best AS (
  SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY token ORDER BY n DESC, theme) = 1
)
SELECT u.token, any_value(b.theme) AS theme, coalesce(any_value(b.n), 0) AS shared_orders, count(*) AS token_orders
FROM unknown u LEFT JOIN best b ON u.token = b.token GROUP BY u.token
"""

#: Attributes listed more than once in the theme table.
ATTRIBUTE_THEME_CONFLICTS_SQL = """
SELECT Attribute_name, count(*) AS entries, count(DISTINCT priority) AS priorities, count(DISTINCT theme) AS themes
FROM attribute_themes GROUP BY Attribute_name HAVING count(*) > 1
"""


# Jobs over a folder of Parquet tables -------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "order_attributes"), read_table(spark, tables_dir, "attribute_themes")


def run_order_attribute_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every order's attribute list."""
    return attribute_tokens(read_table(spark, tables_dir, "order_attributes"))


def run_rank_order_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched (order, attribute) pair with its dense priority rank within the order."""
    return rank_order_attributes(*_tables(spark, tables_dir))


def run_top_themes_per_order(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Matched pairs in each order's ``k`` best priority ranks, ties included."""
    return top_themes_per_order(*_tables(spark, tables_dir), k=k)


def run_order_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's best-priority themes, sorted by order number (Parquet inputs)."""
    return order_theme(*_tables(spark, tables_dir))


def run_order_theme_numeric_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`run_order_theme`, with priority compared as a whole number."""
    return order_theme(*_tables(spark, tables_dir), numeric=True)


def run_orders_without_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders none of whose attributes is known."""
    return orders_without_theme(*_tables(spark, tables_dir))


def run_unknown_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute tokens that name no known attribute, with their number of occurrences."""
    return unknown_attributes(*_tables(spark, tables_dir))


def run_suggest_attribute_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A theme for every unknown attribute, from the attributes ordered together with it."""
    return suggest_attribute_themes(*_tables(spark, tables_dir))


def run_attribute_theme_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes listed more than once in the theme table."""
    return attribute_theme_conflicts(read_table(spark, tables_dir, "attribute_themes"))


def run_frequent_attribute_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of attributes that are often ordered together."""
    return frequent_attribute_sets(read_table(spark, tables_dir, "order_attributes"))
