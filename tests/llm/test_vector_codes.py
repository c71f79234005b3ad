"""Vector codes against a plain search through all entries. All rows are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from nestflow.llm.vector_codes import compress_vectors, nearest_entries, sequency_transform


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes by comparing every part with every entry in whole numbers of any size."""
    kept = sorted((i, label, [int(np.floor(float(x) * 256)) for x in v]) for i, v, label in rows)
    width = len(kept[0][2]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else entry for i, entry in enumerate(book)]
    found = [[nearest(v[p], book) for p, book in enumerate(books)] for v in cut]
    errors = defaultdict(int)
    for (_, label, _), near in zip(kept, found):
        errors[label] += sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), errors[label], digest) for (i, label, _), near in zip(kept, found)]


@pytest.mark.parametrize("length, count", [(64, 400), (48, 300), (16, 20), (112, 150)])
def test_codes_equal_a_plain_search(spark, length, count):
    rng = np.random.default_rng(length)
    vectors = np.round(rng.normal(size=(count, length)), 2).astype(np.float32)
    vectors[5:12] = vectors[3]  # repeated rows and ties
    vectors[13] = 0
    rows = [(i * 7 - 30, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(-1000, None, 1), (-1001, [float("nan")] * length, 1), (-1002, [None] * length, 1), (-1003, [float("inf")] + [0.0] * (length - 1), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS code", "2 AS row").repartition(5)
    key = lambda row: row[0]
    assert sorted(map(tuple, compress_vectors(table).collect()), key=key) == sorted(plain_codes([(i, v, label if label is not None else "none") for i, v, label in rows]), key=key)


def test_lengths_have_their_own_codebooks_and_no_vectors_give_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0] * 16, 0), (2, [1.0] * 16, 0), (3, [2.0, 3.0], 0), (4, [], None), (None, [9.0, 3.0], 0)], "vec_id long, embedding array<float>, label int")
    found = compress_vectors(rows).collect()
    assert {(r.vec_id, r.error) for r in found} == {(1, 0), (2, 0), (3, 0), (4, 0), (None, 0)}
    assert compress_vectors(rows.where("vec_id > 4")).collect() == []


def test_components_too_large_for_exact_sums_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e20] * 16, 0)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="too large"):
        compress_vectors(rows).collect()


def test_transform_keeps_distances_in_order_of_sign_changes():
    turn = sequency_transform(8)
    assert (turn @ turn.T == 8 * np.eye(8)).all() and (np.diff(turn, axis=1) != 0).sum(axis=1).tolist() == list(range(8))
    parts, entries = np.array([[5, 5, 5]]), np.array([[6, 5, 5], [5, 5, 4], [9, 9, 9]])
    entry, distance = nearest_entries(parts, entries)
    assert (entry.tolist(), distance.tolist()) == ([0], [1])
