"""Operators on texts, against brute force, exact round trips and held-out accuracy. All short texts are made up."""

import random

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from nestflow.llm.html_text import block_vectors, extract_main_text, main_texts, text_blocks, trained_labeller
from nestflow.llm.language import fit_languages, keep_identified, predict_language, run_identify_languages
from nestflow.llm.licenses import LONG_NOTICE, NOTICES, SHINGLE_WORDS, find_licenses
from nestflow.llm.mixing import LONG, mix_copies, run_mix_sources, source_targets, take_mix
from nestflow.llm.page_layouts import training_page
from nestflow.llm.pieces import checked_tokenizer, decode_ids, encode_documents, read_model
from nestflow.llm.simhash import drop_near_duplicates, fingerprint, posting_positions, run_simhash_groups, spanning_links

DOCUMENTS = "doc_id long, text string, lang string, source string"


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns whose names clash."""
    rows = [(1, None, "en", "a"), (2, "", None, "a"), (3, " \t\n", "en", None), (None, "no id here", "en", "b"), (4, "same text as another", "en", "b"),
            (4, "same text as another", "en", "b"), (5, "word " * 200_000, "en", None), (6, "12 34 !?", "de", "c")]
    return spark.createDataFrame(rows, DOCUMENTS).withColumns({name: F.lit(name) for name in ("size", "copies", "rank", "fingerprint", "key", "row")})


def test_stages_take_odd_and_empty_tables(spark):
    documents = odd_documents(spark)
    kept = keep_identified(documents, fit_languages(documents))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} <= {None, 4, 5}
    unique = drop_near_duplicates(documents)
    assert unique.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in unique.collect()) == [0, 1, 4, 5, 6]  # the texts without words are one group
    mixed = take_mix(documents)
    assert mixed.columns == documents.columns and mixed.where("text IS NULL OR trim(text) = ''").count() == 0
    encoded = {r.doc_id: r for r in encode_documents(documents).collect()}
    assert encoded[1].input_ids is None and encoded[2].input_ids == [] and encoded[5].round_trip
    empty = documents.limit(0)
    for result in (keep_identified(empty, fit_languages(empty)), drop_near_duplicates(empty), take_mix(empty), encode_documents(empty), find_licenses(empty)):
        assert result.count() == 0


def test_languages_of_held_out_documents(spark, tables_dir):
    known = spark.read.parquet(f"{tables_dir}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = run_identify_languages(spark, tables_dir).join(known, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("NOT accepted").count() < 0.02 * found.count()


def test_fingerprint_by_definition():
    def plain(text, size=4):
        words = text.lower().split()
        shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for text in ("", " \n", "One", "a b c d", "A b\tc  d e a b c d", "x y " * 50):
        assert fingerprint(text.encode()) == plain(text)


def test_every_pair_with_enough_shared_bytes_meets():
    from itertools import combinations

    for shared in range(2, 9):
        for width in range(1, shared + 1):
            chosen = [set(x) for x in posting_positions(shared, width)]
            assert all(any(c <= set(x) for c in chosen) for x in combinations(range(8), shared))


def test_simhash_groups_equal_brute_force(spark, tables_dir):
    rows = run_simhash_groups(spark, tables_dir).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    ids, label = np.array([r.doc_id for r in rows]), np.array([r.doc_id for r in rows])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    while True:
        lower = np.where(near, label, ids.max() + 1).min(1)
        if (lower == label).all():
            break
        label = lower
    assert [r.component_id for r in rows] == label.tolist()


def test_dense_groups_need_few_links():
    values = np.array([1 << i for i in range(60)], np.uint64)  # all within two bits of each other
    assert sum(len(a) for a, _ in spanning_links(values, 4)) == 59


def test_pieces_equal_the_original_library(spark, tables_dir):
    model = read_model()
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = encode_documents(documents, model).withColumn("decoded", decode_ids("input_ids", model))
    for row in encoded.join(documents.select("doc_id", "text"), "doc_id").collect():
        assert row.input_ids == original.encode(row.text) and row.round_trip and row.decoded == row.text and row.n_pieces == len(row.input_ids)


def test_targets_are_shared_by_weight_and_capped(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 300), (None, 190)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # weights 5, 2, 1, 5: a stops at 3 * 10 and the source without a name at 3 * 190; b and c share the rest
    assert {source: round(target, 6) for source, target in targets.items()} == {"a": 30, "b": 266.666667, "c": 133.333333, None: 570}


def test_mix_reaches_its_targets(spark, tables_dir):
    rows = run_mix_sources(spark, tables_dir)
    assert rows.where("taken > 3 * size").count() == 0
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    by_source = rows.join(documents, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("largest"))
    assert by_source.where("abs(taken - target) > largest").count() == 0
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, run_mix_sources(spark, tables_dir).collect()))


def test_documents_enter_the_sample_by_their_own_odds(spark):
    # made-up documents: in either source a third of them is long, and the sources are resampled in opposite ways
    sizes = {"a": [20, 60, 4000], "b": [10, 700, 1500]}
    rows = [(i, source, sizes[source][i % 3]) for source in sizes for i in range(30_000)]
    documents = spark.createDataFrame(rows, "id int, source string, words long")
    mixed = mix_copies(documents, F.xxhash64("id", "source"), F.col("words"), weights=(3.0, 1.0))
    found = mixed.groupBy("source", "words").agg(F.avg("copies").alias("copies"), F.first("target").alias("target"), F.first("source_size").alias("all")).collect()
    for source, some in sizes.items():
        rate = next(r.target / r["all"] for r in found if r.source == source)
        more, short = rate % 1, {size: LONG / (LONG + size) for size in some}
        mean = sum(size * short[size] for size in some) / sum(some)
        copies = {r.words: r.copies for r in found if r.source == source}
        for size in some:
            chance = more + 0.9 * min(more, 1 - more) * (short[size] - mean)
            assert abs(copies[size] - (rate // 1 + chance)) < 0.02
        assert copies[min(some)] > copies[max(some)] + 0.05


def test_texts_without_letters_have_no_language_and_rare_labels_are_ignored(spark):
    # made-up texts in two made-up languages
    rows = [(i, text * 20, language) for i, (text, language) in enumerate([("una casa bella ", "x"), ("the old house ", "y")] * 800)] + [(9999, "the old house", "wrong")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(model.samples) == ["x", "y"]
    texts = spark.createDataFrame([("½ ² ٣ 12 _", 1), (None, 2), ("the house", 3)], "text string, judged int")
    found = [r[0] for r in texts.select(predict_language("text", model)["language"]).collect()]
    assert found == ["und", "und", "y"] and keep_identified(texts, model).collect() == [("the house", 3)]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_models_encode_like_the_original_library(byte_fallback):
    # a small model made up for the test: single letters and random pieces with random scores
    model, rng, seen = sentencepiece_model_pb2.ModelProto(), random.Random(0), set()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback, model.trainer_spec.unk_id = model.trainer_spec.UNIGRAM, byte_fallback, 0
    model.normalizer_spec.name = "identity"

    def add(piece, score, kind):
        if piece not in seen:
            model.pieces.add(piece=piece, score=score, type=kind)
            seen.add(piece)

    for name, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{i:02X}>", 6) for i in range(256 * byte_fallback))):
        add(name, 0, kind)
    for letter in "▁abcdefgh<>/s0x41unk.":
        add(letter, -6 - 4 * rng.random(), 1)
    for _ in range(200):
        add("▁" * rng.randrange(2) + "".join(rng.sample("abcdefgh", rng.randint(2, 4))), -3 - 6 * rng.random(), 1)
    original, tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), checked_tokenizer(model.SerializeToString())
    texts = [" ".join("".join(rng.choices("abcdefghéZ", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 8))) for _ in range(1000)]
    texts += ["<unk> <s>a</s>", "<0x41>é<0x42>", "Z<s>Z", " a  b "]
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [original.encode(text) for text in texts]


def test_license_notices_are_found_in_long_texts(spark):
    filler = " ".join(f"word{i}" for i in range(997))
    rows = [(i, f"{filler} {text.upper()} {filler}") for i, text in enumerate(NOTICES.values())] + [(99, filler + " license"), (100, None), (101, "")]
    edited = NOTICES["MIT"].replace("furnished", "given")
    found = find_licenses(spark.createDataFrame([*rows, (50, f"{filler} {edited}")], "doc_id long, text string")).collect()
    exact = {(r.doc_id, r.license) for r in found if r.containment == 1}
    assert {(i, name) for i, name in enumerate(NOTICES)} <= exact and {r.doc_id for r in found} == {*range(len(NOTICES)), 50}
    assert all(r.first_word == 997 for r in found if r.containment == 1 and r.doc_id < len(NOTICES) and r.license == list(NOTICES)[r.doc_id])


def test_long_notices_with_a_changed_word_are_found(spark):
    rows, wanted = [], {}
    for name, notice in NOTICES.items():
        words = notice.split()
        if len(words) < LONG_NOTICE + SHINGLE_WORDS:
            continue
        wanted[name] = range(len(rows), len(rows) + len(words))
        rows += [(len(rows) + i, " ".join(["some words before", *words[:i], "changed", *words[i + 1 :], "and after"])) for i in range(len(words))]
    found = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    recall = {name: sum((i, name) in found for i in ids) / len(ids) for name, ids in wanted.items()}
    assert recall and min(recall.values()) >= 0.9, recall
    alike = {"GPL", "LGPL", "AGPL"}
    others = sum((i, other) in found for name in alike for i in wanted[name] for other in alike - {name})
    assert others <= 0.1 * sum(len(wanted[name]) for name in alike)


def test_other_wordings_and_versions_of_licenses(spark):
    # sentences made up for the test
    texts = {
        "This project is licensed under the MIT License, see LICENSE.": {"MIT"}, "Text and pictures: licensed under CC BY-SA 4.0.": {"CC-BY-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": {"CC-BY-SA-3.0"},
        "You may use it under the terms of the Mozilla Public License, v. 2.0.": {"MPL", "MPL-2.0"}, "Distributed under the ISC license": {"ISC"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"BSD-3-Clause", "BSD"}, "It is released under MIT.": {"MIT"}, "Photos by Ann (CC BY 2.0)": {"CC-BY-2.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL", "GPL-2.0"}, "Licensed under the Apache License, Version 1.1.": set(),
        NOTICES["AGPL"] + ", either version 3": {"AGPL"}, NOTICES["LGPL"]: {"LGPL"}, NOTICES["GPL"].replace("program", "game"): {"GPL"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.": {"ISC"}, "The ministry released a license under new terms.": set(),
    }
    found = find_licenses(spark.createDataFrame([(i, f"Some words before. {x} More words.") for i, x in enumerate(texts)], "doc_id long, text string")).collect()
    assert [{r.license.split(",")[0] for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_main_text_of_unseen_layouts(spark):
    rng, wrong, total = np.random.default_rng(99), 0, 0
    for page, labels in (training_page(rng) for _ in range(100)):
        found = trained_labeller().label([block_vectors(text_blocks(page))])[0]
        wrong, total = wrong + (found != np.array(labels)).sum(), total + len(labels)
    assert wrong < 0.01 * total
    page = ("<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  line<br>goes on<p>Second &lt;one&gt;</article>"
            "<div class='comments'><p>Nice!</p></div><script>var x = '<p>no</p>'</script><footer>&copy; me</footer>")
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<nav>menu</nav>",)], "html string")
    assert [r[0] for r in pages.select(extract_main_text("html")).collect()] == ["A & B\n\nFirst line goes on\n\nSecond <one>", "", "", ""]


#: Pages made up for the tests, each with its main text.
LAYOUTS = {
    "title before the text's own element, and a table of facts": (
        "<body><div id='mw-head'><ul><li><a href='/'>Read</a></li><li><a href='/e'>Edit</a></li></ul></div><div id='content'>"
        "<h1 id='firstHeading'>Common kestrel</h1><div id='bodyContent'><table class='infobox'><tr><th>Family</th><td>Falconidae</td></tr>"
        "<tr><th>Wingspan</th><td>65 to 82 cm</td></tr></table><p>The common kestrel is a bird of prey that hovers above open fields.</p>"
        "<h2>Food</h2><p>It lives on voles, mice and large insects.</p></div></div><footer><p>Privacy</p><p>Terms</p></footer></body>",
        ["Common kestrel", "Family", "Falconidae", "Wingspan", "65 to 82 cm", "The common kestrel is a bird of prey that hovers above open fields.", "Food",
         "It lives on voles, mice and large insects."]),
    "page laid out as a table": (
        "<body><table width='100%'><tr><td width='150'><div><a href='/'>Start</a></div><div><a href='/a'>Trips</a></div><div><a href='/b'>Guest book</a></div></td>"
        "<td><h2>Our trip to the lake</h2><p>We left early in the morning and reached the shore at noon.</p><p>The water was cold, but everybody went in.</p></td>"
        "</tr></table></body>",
        ["Our trip to the lake", "We left early in the morning and reached the shore at noon.", "The water was cold, but everybody went in."]),
    "title in the article's header": (
        "<body><header><nav><a href='/'>Home</a></nav></header><article><header><h1>Bridge closed</h1></header><p>The old bridge stays closed until spring, "
        "the town said on Monday.</p><aside><p>Advertisement</p></aside><p>Buses take the northern road.</p></article><div class='comments'><p>Finally!</p></div></body>",
        ["Bridge closed", "The old bridge stays closed until spring, the town said on Monday.", "Buses take the northern road."]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_titles_and_tables_belong_to_the_text(layout):
    page, blocks = LAYOUTS[layout]
    assert main_texts([page], trained_labeller()) == ["\n\n".join(blocks)]


def test_very_long_repeated_and_missing_pages(spark):
    long = "<article>" + "<p>A sentence of the long article.</p>" * 30_000 + "</article>"
    pages = spark.createDataFrame([(1, long, 5), (1, long, 5), (2, None, None)], "page_id long, html string, text long")
    found = [r[0] for r in pages.select(extract_main_text("html")).collect()]
    assert found == ["\n\n".join(["A sentence of the long article."] * 30_000)] * 2 + [""]
    assert pages.where("false").select(extract_main_text("html")).collect() == []


def test_text_after_closed_and_custom_elements_is_kept():
    page = ("<p>One <svg class='a>b' width=\"1\" /> two<svg/> three</p><title-bar>Four</title-bar><template-card x='1'><p>Five</p></template-card>"
            "<svg viewBox='0'><path d='M0'/><text>no</text></svg><style>no</style ><p>Six</p>")
    assert [text for _, text, _ in text_blocks(page)] == ["One two three", "Four", "Five", "Six"]
