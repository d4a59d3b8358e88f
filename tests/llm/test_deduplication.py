"""Exact and near copies against brute force on rows built here."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from basketry.llm.components import connected_components
from basketry.llm.exact_dedup import QuotientFilter, find_exact_copies
from basketry.llm.simhash import BitPlanes, find_near_copies, fingerprint, link_bucket, link_fingerprints

SCHEMA = "doc_id long, text string, copies string, fingerprint string, component long"


def texts():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(50)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    near = [t.replace(t.split()[0], "changed", 1) for t in base]
    odd = [None, "", "  \n", "ÉCOLE a", "école a", "École A", " x", "x" * 200_000, "a b", "A  B", "a b"]
    return base + [t.upper() for t in base[:20]] + near + odd + [base[0]] * 50


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", None, k % 3) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_match_grouping_by_text(docs):
    groups = {}
    for k, text in enumerate(texts()):
        groups.setdefault(lower_ascii(text), []).append(k)
    expected = {(k, max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for k in ids}
    assert {tuple(row) for row in find_exact_copies(docs).collect()} == expected


def test_exact_copies_of_null_ids_and_repeated_rows(spark):
    rows = [(None, "a"), (None, "A"), (1, "b"), (1, "b"), (2, "B"), (3, None), (None, "c")]
    found = sorted(map(str, (tuple(r)[:4] for r in find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())))
    assert found == sorted(map(str, [(None, None, 2, True), (None, None, 2, True), (1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True),
                                     (3, 3, 1, True), (None, None, 1, True)]))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_exact_copies(empty).collect() == []
    assert find_near_copies(empty).collect() == []


@pytest.mark.parametrize("shared_bits", [0, 3, 9])
def test_quotient_filters_merge_without_loss(shared_bits):
    rng = np.random.default_rng(2)
    parts = [rng.choice(rng.integers(0, 2 ** 64, 300, np.uint64), 500) for _ in range(4)]
    # Crowded quotients, at both ends of the range.
    parts += [np.arange(700, dtype=np.uint64), np.uint64(2 ** 64 - 1) - np.arange(700, dtype=np.uint64) // np.uint64(3), parts[0]]
    slices = {}
    for piece in (piece for part in parts for piece in QuotientFilter.build(part, shared_bits)):
        slices.setdefault(piece.shared, []).append(piece)
    merged = [QuotientFilter.merge(slices[k]) for k in sorted(slices)]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (np.concatenate([v for v, _ in merged]) == values).all() and (np.concatenate([c for _, c in merged]) == counts).all()


def test_quotient_filter_counts_of_any_size():
    values = np.array([0, 5, 6, 2 ** 63, 2 ** 64 - 1], np.uint64)
    counts = np.array([1, 2, 2 ** 62, 3, 2 ** 61 + 1])
    found = QuotientFilter.from_sorted(values, counts).entries()
    assert (found[0] == values).all() and (found[1] == counts).all()


def test_quotient_filter_is_smaller_than_a_sorted_list_with_counts():
    values = np.random.default_rng(3).integers(0, 2 ** 64, 40_000, np.uint64)
    [whole] = QuotientFilter.build(values)
    assert sum(map(len, (whole.occupied, whole.run_ends, whole.counters, whole.slots))) < 16 * 40_000


def slow_fingerprint(text, size):
    words = lower_ascii(text).replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(values, radius):
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {v: top(v) for v in values}


def test_near_copies_match_all_pairs(docs):
    prints = {k: slow_fingerprint(t, 3) for k, t in enumerate(texts())}
    groups = slow_groups(set(prints.values()), 2)
    smallest = {}
    for k, value in prints.items():
        smallest[groups[value]] = min(k, smallest.get(groups[value], k))
    expected = {(k, f"{value:016x}", smallest[groups[value]]) for k, value in prints.items()}
    assert {tuple(row) for row in find_near_copies(docs).collect()} == expected


def test_long_text_is_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(1000))
    whole = fingerprint(text.encode(), 3)
    monkeypatch.setattr("basketry.llm.simhash.HASH_BLOCK", 64)
    assert fingerprint(text.encode(), 3) == whole == slow_fingerprint(text, 3)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_compare_like_counting_bits(radius):
    rng = np.random.default_rng(radius)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 16, rng.integers(0, 6))) for _ in range(700)], np.uint64)
    values = np.unique(np.uint64(0xABCDEF0123450000) ^ flips)
    planes = BitPlanes(values)
    for k in (0, len(values) // 2, len(values) - 1):
        assert (planes.within(np.array([k]), radius) == (np.bitwise_count(values ^ values[k]) <= radius)).all()
    links = link_bucket(values, radius)
    assert len(links) < len(values)
    assert len(slow_groups(values.tolist(), radius)) - len(links) == len(set(slow_groups(values.tolist(), radius).values()))


def test_links_reach_every_near_pair(spark):
    rng = random.Random(9)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds for _ in range(8)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    found = {signed[r.node]: signed[r.component] for r in connected_components(links).collect()}
    expected = slow_groups(values, 2)
    sets = [{frozenset(v for v in values if labels.get(v, v) == label) for label in {labels.get(v, v) for v in values}}
            for labels in (found, expected)]
    assert sets[0] == sets[1]


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(0, 60)] + [(1000, 1000 + k) for k in range(1, 300)] + [(5, 5), (-3, 2000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{k: 1000 for k in range(1000, 1300)}, -3: -3, 2000: -3}
