"""Mixing and packing: quotas, targets, whole documents and exact round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.llm.mixing import MixRecipe, apportion, mix_sources, source_targets, word_count, write_out
from basketry.llm.packing import pack, pack_documents, plan_sequences
from basketry.llm.tokenizing import load_encoder, tokenize


def test_targets_stop_at_twice_the_source():
    assert source_targets([100, 100, 100], MixRecipe()) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_targets([], MixRecipe()) == []
    assert source_targets([0, 10], MixRecipe()) == pytest.approx([0, 15])


def test_apportion_equals_seat_by_seat_quotients():
    rng = random.Random(1)
    for _ in range(300):
        claims = [rng.choice([0, rng.randint(1, 50)]) for _ in range(rng.randint(1, 6))]
        limits = [rng.randint(0, 12) for _ in claims]
        seats = rng.randint(0, 30)
        held = [0] * len(claims)
        for _ in range(min(seats, sum(limits))):
            best = max((k for k in range(len(claims)) if held[k] < limits[k]), key=lambda k: (claims[k] / (2 * held[k] + 1), -k))
            held[best] += 1
        found = apportion(claims, seats, limits)
        assert sum(found) == sum(held) and all(f <= limit for f, limit in zip(found, limits, strict=True))
        quotients = lambda seats_held: sorted(c / (2 * s - 1) for c, n in zip(claims, seats_held, strict=True) for s in range(1, n + 1))
        assert quotients(found) == pytest.approx(quotients(held))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(f"{k}.{n}" for n in range(rng.choice([0, 1, 40, 300, 3000]))), rng.choice(["b", "a", "é", None, "a", "a"]), "x", 7)
            for k in range(400)]
    rows += [(400, None, "a", "x", 7), (401, " \n lead\tand  trail \r\n", "tiny", "x", 7), (401, " \n lead\tand  trail \r\n", "tiny", "x", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string, size int").repartition(6).cache()


def test_mix_meets_targets_and_repeats(documents):
    def run(parts):
        mixed = mix_sources(documents.repartition(parts), word_count(F.col("text")))
        return sorted((tuple(r) for r in mixed.select("document.doc_id", "document.source", "size", "source_size", "target", "taken").collect()), key=str)

    rows = run(3)
    assert rows == run(7)
    assert len(rows) == documents.count()
    taken, targets, sizes = Counter(), {}, Counter()
    for _, source, size, source_size, target, used in rows:
        assert 0 <= used <= 2 * size
        taken[source] += used
        sizes[source] += size
        targets[source] = (target, source_size)
    for source, (target, source_size) in targets.items():
        assert source_size == sizes[source]
        assert taken[source] == pytest.approx(target, rel=0.01, abs=4)


def test_written_mix_has_the_taken_words(documents):
    mixed = mix_sources(documents, word_count(F.col("text")))
    taken = {r.doc_id: r.taken for r in mixed.groupBy("document.doc_id").agg(F.sum("taken").alias("taken")).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    written = write_out(mixed)
    assert written.columns == documents.columns
    words = Counter()
    for row in written.collect():
        assert row.text in texts[row.doc_id]
        words[row.doc_id] += len(row.text.split())
    assert all(words[k] == n for k, n in taken.items())


def test_mix_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty, word_count(F.col("text"))).collect() == []


def best_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k in range(len(free)) if free[k] >= length]
        if fitting:
            free[min(fitting, key=lambda k: free[k])] -= length
        else:
            free.append(capacity - length)
    return len(free)


def test_plan_needs_no_more_sequences_than_best_fit_over_documents():
    rng = random.Random(8)
    for _ in range(60):
        lengths = [min(100, int(rng.paretovariate(0.7))) for _ in range(rng.randint(1, 300))]
        plan = plan_sequences(Counter(lengths), 100)
        assert 1 + max(s.first_sequence + s.last_rank - s.first_rank - 1 for s in plan) == best_fit_decreasing(lengths, 100)
        assert Counter({n: sum(s.last_rank - s.first_rank for s in plan if s.length == n) for n in set(lengths)}) == Counter(lengths)
    with pytest.raises(ValueError):
        plan_sequences({101: 1}, 100)


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_repeated_rows(spark):
    rows = [(k % 5, 0, 1 + k % 37) for k in range(3000)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 40).collect()
    assert len(packed) == 3000
    assert assert_gapless(packed, 40) == best_fit_decreasing([r[2] for r in rows], 40)


def test_packed_documents_restore_the_token_ids(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    encode = load_encoder(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [(1000, "<|endoftext|> a<|endoftext|>"), (1001, "   x\r\n\n  y " * 50), (1002, "😀é́" * 300), (1003, None), (1004, "1 " * 5000)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = pack_documents(docs, capacity=512).collect()
    assert_gapless(rows, 512)
    found = defaultdict(set)
    for row in rows:
        found[row.doc_id].add((row.piece, row.start, row.length, row.ids_crc32))
    for doc_id, text in docs.collect():
        ids = [*encode(text or ""), 0]
        first = len(ids) % 512 or 512
        cuts = [0, *range(first, len(ids), 512), len(ids)]
        assert found[doc_id] == {(k, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b])))
                                 for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert tokenize(empty, vocabulary, 8, 0).collect() == []
    assert pack_documents(empty).collect() == []
