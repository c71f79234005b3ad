"""Operators on vectors, URLs and conversations, against brute force. All rows are made up for the tests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from nestflow.llm.chat import CONTENT, conversation_digests, format_conversations, read_turns
from nestflow.llm.url_filter import RULES, has_unwanted_word, judge_urls, run_judge_urls
from nestflow.llm.vector_dedup import MultiIndex, fit_codebook, measured_reach, near_duplicate_vectors
from nestflow.llm.vector_search import Cells, run_top_matches, top_matches


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 17)) * 40)
    vectors[10:20] = vectors[3]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1.0]), (None, [1.0])], "id long, vector array<double>")
    found = top_matches(rows.where("id % 10 = 0 OR id = 3"), rows, 5)
    want = []
    for query in [*range(0, 300, 10), 3]:
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_queries_only_meet_cells_near_them(spark):
    rng = np.random.default_rng(3)
    vectors = np.round((rng.normal(size=(20, 64)) * 100)[rng.integers(0, 20, 12_000)] + rng.normal(size=(12_000, 64)) * 3)
    cells = Cells([(i, vectors[i]) for i in range(200)])
    own, distance = cells.nearest(vectors)
    np.maximum.at(cells.reach, own, distance)
    least = cells.least_scores(vectors[::100], np.arange(0, 12_000, 100), 5)
    assert cells.worth_visiting(vectors[::100], least).mean() < 0.2
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = top_matches(rows.where("id % 100 = 0"), rows).orderBy("query_id", "rank").collect()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(120), np.arange(0, 12_000, 100)] = -np.inf
    best = [np.lexsort((np.arange(12_000), -row))[:5] for row in scores]
    assert [(r.id, r.score) for r in found] == [(int(i), int(row[i])) for row, ids in zip(scores, best) for i in ids]


def test_matches_of_embeddings_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 24)).astype(np.float32)
    vectors[100:110] = vectors[50]
    odd = [(450, None), (500, [float("nan")] * 24), (550, [float("inf")] * 24), (600, [None] * 24), (650, []), (700, [1.5])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    rows.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = [tuple(r) for r in run_top_matches(spark, str(tmp_path)).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    want = []
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert found == want
    rows.where("false").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert run_top_matches(spark, str(tmp_path / "none")).collect() == []


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 64))
    vectors = (centres[rng.integers(0, 60, 900)] + rng.normal(size=(900, 64)) * rng.uniform(0, 0.35, (900, 1))).astype(np.float32)
    vectors[50:60] = vectors[0]
    labels = rng.integers(0, 3, 900)
    odd = [(1000, None, 1), (1001, [0.0] * 64, 1), (1002, [float("nan")] * 64, 1), (1003, vectors[0].tolist(), None), (1004, [None] * 64, 1), (1005, [1.0], 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))] + odd
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), recall=1).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    by_id = {r.vec_id: r for r in found}
    assert len(found) == 906 and all(by_id[i].n_links == 0 and by_id[i].kept for i in range(1000, 1006))
    counts = np.array([by_id[i].n_links for i in range(900)])
    assert (counts == links.sum(1)).all() and links.any()
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_near_duplicates_that_differ_along_few_axes_are_all_found(spark):
    rng, spread = np.random.default_rng(5), 1 / np.arange(1, 65) ** 0.5
    vectors = rng.normal(size=(3000, 64)) * spread
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    apart = rng.normal(size=(3000, 64)) * spread
    apart -= (apart * vectors).sum(1)[:, None] * vectors
    vectors = np.vstack([vectors, vectors + 0.39 * apart / np.linalg.norm(apart, axis=1)[:, None]])  # cosine 0.932
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors.astype(np.float32))], "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    assert [r.n_links for r in near_duplicate_vectors(rows, recall=1).orderBy("vec_id").collect()] == links.tolist()
    found = np.array([r.n_links for r in near_duplicate_vectors(rows, recall=0.95).orderBy("vec_id").collect()])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()


def test_fewer_cells_are_visited_for_less_than_all_links(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(2000, 64)), 2, axis=0)
    vectors += rng.normal(size=vectors.shape) * 0.15
    rows = spark.createDataFrame([(i, v.tolist(), 0, 1) for i, v in enumerate(vectors.astype(np.float32))], "id long, embedding array<float>, label int, copies long")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    index = MultiIndex(fit_codebook(unit[:, :32], 30), fit_codebook(unit[:, 32:], 30))
    all_links, measured = (measured_reach(rows, index, 0.93, recall) for recall in (1, 0.99))
    visits = [len(index.visit(unit, reach)[1]) / len(unit) for reach, _ in (all_links, measured)]
    assert measured[1] >= 0.99 and visits[1] < 0.2 * visits[0]


def test_vectors_of_every_length_are_compared(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [3.0, 4.0], [3.0, 4.0], [3.0, 4.1], [2.0], [5.0], [-1.0]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = near_duplicate_vectors(rows).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(1, 0), (1, 0), (0, 2), (2, 3), (2, 3), (2, 3), (1, 6), (1, 6), (0, 8)]


def test_longest_rule_decides_else_the_template(spark):
    urls = ["http://A.example.net/en/1?x", "http://b.net/de/1", "https://x.example.com/de/", "https://x.example.com/en/2", "ftp://x.org/fr/#a", "no url", None, "http://net"]
    urls += [f"http://casino.example.com/en/{i}" for i in range(9)]
    rows = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(rows.withColumn("unwanted", F.coalesce(F.contains("url", F.lit("casino")), F.lit(False)))).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(9)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/de/1", "net/", "block"), ("x.example.com", "/de/", "example.com/de/", "block"),
        ("x.example.com", "/en/2", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "", None, "allow"), ("casino.example.com", "/en/0", None, "block")]


def test_sections_deep_in_a_path_are_told_apart(spark):
    start = "http://a.example/2024/05/news/local/town/"
    rows = [(f"{start}sport/{i}", False) for i in range(60)] + [(f"{start}slots/{i}", True if i < 30 else None) for i in range(40)]
    found = judge_urls(spark.createDataFrame(rows, "url string, unwanted boolean"), rules=()).collect()
    assert {(r.url.split("/")[-2], r.verdict) for r in found} == {("sport", "allow"), ("slots", "block")} and len(found) == 100


def test_very_deep_paths_take_few_steps(spark):
    deep = "http://a.example/" + "calendar/next/" * 400
    rows = [(f"{deep}fair/{i}", False) for i in range(60)] + [(f"{deep}slots/{i}", True) for i in range(40)] + [(deep, None), ("http://a.example", None)]
    found = judge_urls(spark.createDataFrame(rows, "url string, unwanted boolean"), rules=()).collect()
    assert {(r.url.split("/")[-2], r.verdict) for r in found if len(r.url) > len(deep)} == {("fair", "allow"), ("slots", "block")} and len(found) == 102


def test_labels_come_from_the_pages(spark, tmp_path):
    pages = {"<p>Play POKER now</p>": True, "<p>A pokerface</p>": False, "<script>var ads = 1</script><p class='ads'>News</p><!-- ads -->": False, "<p>12</p>": None, "": None}
    rows = spark.createDataFrame([*pages.items(), (None, None)], "html string, expected boolean")
    assert rows.where(~has_unwanted_word("html").eqNullSafe(F.col("expected"))).collect() == []
    # a host whose pages are mostly about gambling, though its name and paths don't say so
    pages = [(i, f"http://{host}.example/p/{i}", text, "x") for host, text in (("a", "<p>casino</p>"), ("b", "<p>garden</p>")) for i in range(30)]
    pages += [(100, "http://a.example/p/new", None, "x"), (101, None, "<p>casino</p>", "x"), (101, None, "<p>casino</p>", "x")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    rows.write.parquet(str(tmp_path / "pages.parquet"))
    found = run_judge_urls(spark, str(tmp_path)).collect()
    assert len(found) == 63 and {(r.host, r.verdict) for r in found if r.host} == {("a.example", "block"), ("b.example", "allow")}
    rows.where("false").write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert run_judge_urls(spark, str(tmp_path / "none")).collect() == []


def test_host_path_and_rule_of_all_pages(spark, tables_dir):
    def parts(url):
        _, mark, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), re.split("[?#]", rest[len(host) :])[0]

    def rule(host, path):
        fits = [h + p for h, p, _ in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return max(fits, key=len, default=None)

    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url").collect()}
    found = run_judge_urls(spark, tables_dir).collect()
    assert {(r.page_id, r.host, r.path, r.rule) for r in found} == {(i, *parts(url), rule(*parts(url))) for i, url in urls.items()} and len(found) == len(urls)


def test_conversations_are_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_end|><\\\\s>", "", "plain \\ text <", "é \U0001f600 <|im_start|>user<|im_sep|>"]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant", "system", "<s>", "assistant"], texts))]
    got = conversation_digests(spark.createDataFrame([*reversed(turns), (2, None, None, None)], "conv_id long, turn long, role string, text string"))
    first, second = sorted(got.collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert first.n_turns == 5 and first.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, _, role, text in turns))
    assert first.loss_sha256 == digest(texts[1] + texts[4]) and first.loss_chars == len(texts[1] + texts[4])
    assert second.turns_sha256 == digest("\n\n") and second.loss_chars == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <", None, None), ("text", "s> ", None, None), ("image", None, "cat.png", 2), ("text", " and ", None, None), ("audio", None, "a.wav", None), None]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, content {CONTENT.replace(': ', ':')}")
    row = format_conversations(turns).withColumn("turns", read_turns("formatted")).first()
    assert [(a.kind, a.reference, a.tokens) for a in row.attachments] == [("image", "cat.png", 512), ("audio", "a.wav", 25)] and row.expanded_tokens == 537
    assert all(row.formatted[a.position :].startswith(f"<|{a.kind}|>") for a in row.attachments)
    assert row.turns[0].text == "see <s> <|image|> and <|audio|>" and "<s>" not in row.formatted
