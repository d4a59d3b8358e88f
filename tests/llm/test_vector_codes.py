"""Vector codes against a plain version on Python integers."""

import hashlib
from math import floor, inf, nan

import numpy as np

from basketry.llm.vector_codes import CellMemo, compress_vectors, encode_vectors, fit_codebooks, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """The definition, one vector and one entry at a time."""
    kept = sorted((i, [floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and abs(x) < inf for x in v))
    width = len(kept[0][1]) // 8
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(8)] for _, v, _ in kept]
    books = [[parts[p] for parts in cut[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for parts in cut:
                members[nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [tuple(sum(xs) // len(own) for xs in zip(*own, strict=True)) if own else entry
                        for own, entry in zip(members, book, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for (i, _, label), parts in zip(kept, cut, strict=True):
        found = [nearest(parts[p], books[p]) for p in range(8)]
        coded.append((i, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found), label))
    return sorted((i, code, error, sum(e for _, _, e, other in coded if other == label), digest) for i, code, error, label in coded)


def test_codes_equal_the_plain_version(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(5, 24))
    rows = [(int(i), [float(np.float32(x)) for x in centres[i % 5] + random.normal(size=24) * random.choice([0, 0.3])], int(i % 3) or None)
            for i in random.permutation(300)]
    rows += [(900, None, 1), (901, [None] + [1.0] * 23, 1), (902, [nan] * 24, 1), (903, [inf] * 24, 2), (904, [0.0] * 24, 2)]
    got = compress_vectors(spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).repartition(5))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


def test_few_repeated_and_unequal_vectors(spark):
    same = [(1, [0.5] * 8, 1, ""), (1, [0.5] * 8, 1, ""), (None, [1.0] * 8, None, "")]
    odd = [(2, [1.0, 2.0, 3.0], 1, ""), (3, [], 1, ""), (4, [3e38] * 8, 2, ""), (5, [-3e38] * 8, 2, "")]
    got = compress_vectors(spark.createDataFrame(same + odd, SCHEMA)).collect()
    assert len(got) == 7
    assert len({row.codebooks_sha256 for row in got}) == 3
    assert [row.error for row in got if row.vec_id == 1] == [0, 0]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_remembered_cells_never_lose_the_nearest_entry():
    random = np.random.default_rng(0)
    entries = random.integers(-2000, 2000, (16, 3))
    memo = CellMemo(entries)
    for _ in range(5):
        points = random.integers(-3000, 3000, (2000, 3))
        distances = ((points[:, None] - entries) ** 2).sum(2)
        nearest, distance = memo.nearest(points)
        assert (nearest == distances.argmin(1)).all()
        assert (distance == distances.min(1)).all()
    assert memo.measured < 0.6 * 16 * memo.points


def test_codebooks_are_reusable_for_new_vectors(spark):
    whole = whole_vectors(spark.createDataFrame([(i, [float(i % 4)] * 16, None, "") for i in range(40)], SCHEMA))
    books = fit_codebooks(whole, entries=4, rounds=2)
    assert [row.error for row in encode_vectors(whole, books).collect()] == [0] * 40
