"""URL filters: explicit rules first, then path templates learnt from labelled URLs.

The labels come from the pages: a URL counts as unwanted if words of a short list stand in
its page's text. A template's verdict then also covers pages that are empty or were never fetched.

The paths of each host form a tree of templates. Segments that vary from page to page, like
numbers, become wildcards. So do branches whose share of unwanted URLs is like that of
all branches together; only a branch that clearly differs keeps its name. A template is
rejected if the share of unwanted URLs among its labelled ones is high. Shares of few
URLs lean towards the share of the host, and that towards the share of all hosts.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import stored
from nestflow.operators.enrich import broadcast_if_small
from nestflow.session import read_table

#: Rules as host, path and verdict. A rule holds for its host and all subdomains, for paths that begin with its path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A page with one of these words in its text is labelled as unwanted.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "gambling", "lottery", "pills", "poker", "porn", "sex", "spam", "xxx")
#: Labelled URLs that a share leans on from the level above.
SMOOTHING = 5.0
#: Standard errors by which a branch must differ from all branches together to keep its name.
DIFFERENCE = 3.0
#: A template with at least this share of unwanted URLs is rejected.
MAX_UNWANTED = 0.5

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for text that is no URL."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def has_unwanted_word(page: Column | str) -> Column:
    """Whether one of :data:`UNWANTED_WORDS` stands in the text of an HTML page; null for a page without letters."""
    page = F.col(page) if isinstance(page, str) else page
    text = F.regexp_replace(page, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.when(text.rlike(r"\p{L}"), text.rlike(rf"(?i)(?<!\p{{L}})({'|'.join(UNWANTED_WORDS)})(?!\p{{L}})"))


def path_shape(path: Column) -> Column:
    """The path's segments, with a wildcard for those that hold a digit or are very long."""
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(segments, lambda x: F.when(x.rlike("[0-9]") | (F.length(x) > 40), "*").otherwise(x))


def path_templates(urls: DataFrame) -> DataFrame:
    """Template and share of unwanted URLs for every ``host`` and ``shape``.

    ``urls`` has ``host``, ``shape`` and ``unwanted`` (true, false, or null for a URL without
    a label). URLs are counted by shape once; the tree grows from the counts, one branching at a
    time, until no template has branches left that could differ. What then remains of a path is
    wildcards, and so are segments that all paths of a template share.
    """
    counts = [F.count("unwanted").alias("labelled"), F.coalesce(F.sum(F.col("unwanted").cast("long")), F.lit(0)).alias("bad")]
    shapes = stored(urls.groupBy("host", "shape").agg(*counts), "url-shapes")
    shapes = shapes.withColumns({"template": F.lit(""), "depth": F.lit(0)})
    sums = lambda rows, suffix, *keys: rows.groupBy(*keys).agg(F.sum("labelled").alias(f"labelled{suffix}"), F.sum("bad").alias(f"bad{suffix}"))
    settled = []
    while True:
        rest = F.slice("shape", F.col("depth") + 1, F.greatest(F.size("shape"), F.lit(1)))
        # the first and the last path in order part where any two of them part
        parting = F.array_position(F.zip_with(F.min(rest), F.max(rest), lambda x, y: x.eqNullSafe(y)), False).cast("int")
        every = shapes.groupBy("host", "template").agg(F.sum("labelled").alias("labelled_all"), F.sum("bad").alias("bad_all"), parting.alias("parting"))
        every = every.withColumn("varied", F.col("parting") > 0)
        fork = F.col("depth") + F.greatest(F.col("parting") - 1, F.lit(0))
        branches = stored(shapes.join(every, ["host", "template"]).withColumn("fork", fork).withColumn("branch", F.get("shape", F.col("fork"))), "url-branches")
        # where all labelled URLs are alike, or all paths, no branch differs from the others at any depth
        can_differ = F.col("varied") & (F.col("bad_all") > 0) & (F.col("bad_all") < F.col("labelled_all"))
        wildcards = F.repeat(F.lit("/*"), F.greatest(F.size("shape") - F.col("depth"), F.lit(0)))
        settled.append(branches.where(~can_differ).select("host", "shape", "labelled", "bad", F.concat("template", wildcards).alias("template")))
        branches = branches.where(can_differ)
        if branches.isEmpty():
            break
        own = sums(branches, "_own", "host", "template", "branch", "labelled_all", "bad_all")
        judged = own.where("branch IS NOT NULL AND labelled_own > 0")
        share = F.col("bad_all") / F.col("labelled_all")
        error = F.sqrt(share * (1 - share) / F.col("labelled_own"))
        apart = F.abs(F.col("bad_own") / F.col("labelled_own") - share) > DIFFERENCE * error
        named = judged.where(apart).select("host", "template", "branch", F.lit(True).alias("named"))
        segment = F.when(F.col("branch").isNull(), "").when(F.col("named"), F.concat(F.lit("/"), "branch")).otherwise("/*")
        shared = F.repeat(F.lit("/*"), F.col("fork") - F.col("depth"))
        shapes = stored(branches.join(named, ["host", "template", "branch"], "left").select(
            "host", "shape", "labelled", "bad", F.concat("template", shared, segment).alias("template"), (F.col("fork") + 1).alias("depth")), "url-templates")
    shapes = stored(reduce(DataFrame.union, settled), "url-templates")
    total = shapes.agg(F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    hosts, templates = sums(shapes, "_host", "host"), sums(shapes, "_template", "host", "template")
    smoothed = lambda part, prior: (F.col(f"bad{part}") + SMOOTHING * prior) / (F.col(f"labelled{part}") + SMOOTHING)
    templates = templates.join(hosts, "host").select("host", "template", smoothed("_template", smoothed("_host", F.lit(total))).alias("unwanted_share"))
    return shapes.select("host", "shape", "template").join(templates, ["host", "template"])


def judge_urls(urls: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``unwanted_share`` to rows with ``url`` and ``unwanted``.

    The longest rule decides, else the template's share. A URL that is null or has no
    ``://`` has an empty host and path, and is judged with the others of that kind.
    """
    parts = urls.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    parts = parts.withColumn("shape", path_shape(F.col("path")))
    templates = broadcast_if_small(stored(path_templates(parts), "judged-templates"))
    found = parts.join(templates, ["host", "shape"]).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    by_template = F.when(F.col("unwanted_share") >= MAX_UNWANTED, "block").otherwise("allow")
    return found.withColumn("rule", F.col("found.rule")).withColumn("verdict", F.coalesce("found.verdict", by_template)).drop("found", "shape")


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, with the rule or template that decided."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", has_unwanted_word("html").alias("unwanted"))
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "unwanted_share")
