"""Removal of repeated text against a plain version, and suffix arrays against sorting."""

import hashlib
import random

import numpy as np
import pytest

from basketry.llm import repeated_text
from basketry.llm.repeated_text import remove_repeated_text
from basketry.llm.suffix_array import suffix_array


def plain_result(rows):
    """Every string of fifty bytes looked up among those of all smaller ids."""
    first = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in texts:
        for at in range(len(text) - 49):
            string = text[at:at + 50]
            first[string] = min(first.get(string, doc_id), doc_id)
    results = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < doc_id:
                gone[at:at + 50] = b"\1" * 50
        runs = sum(gone[at] and not (at and gone[at - 1]) for at in range(len(text)))
        kept = bytes(byte for byte, flag in zip(text, gone, strict=True) if not flag)
        results.append((doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(results)


def made_up_rows(seed, documents):
    """Random words with passages copied between documents, in part or with a change."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 6))) for _ in range(400)]
    passages = [" ".join(chance.choices(words, k=chance.randint(8, 60))) for _ in range(12)] + ["ab" * 60, "x" * 130, "-" * 49, "=" * 50]
    rows = []
    for doc_id in range(documents):
        parts = []
        for _ in range(chance.randint(0, 6)):
            passage = chance.choice(passages)
            cut = chance.randrange(len(passage))
            parts.append(chance.choice([passage, passage[cut:], passage[:cut], passage[:cut] + "#" + passage[cut:],
                                        " ".join(chance.choices(words, k=12))]))
        rows.append((doc_id, chance.choice([" ", "", "\n"]).join(parts)))
    return rows + [(documents, rows[3][1]), (documents + 1, None), (documents + 2, ""), (documents + 3, "\0" * 120), (documents + 4, "\0" * 70)]


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED_ANCHOR, 3])
def test_removed_text_equals_the_plain_version(spark, monkeypatch, crowded):
    rows = made_up_rows(crowded, 60)
    monkeypatch.setattr(repeated_text, "CROWDED_ANCHOR", crowded)
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*row, "own", 1) for row in rows], "doc_id long, text string, piece string, anchor int").repartition(5)
    assert sorted(map(tuple, remove_repeated_text(docs).collect())) == plain_result(rows)


def test_anchors_do_not_depend_on_stretches(monkeypatch):
    import pyarrow as pa

    rows = [(doc_id, (text or "").encode()) for doc_id, text in made_up_rows(7, 30)]
    columns = {"owner": [row[0] for row in rows], "text_key": [0] * len(rows), "text": [row[1] for row in rows]}
    batch = pa.record_batch(columns)
    whole = pa.concat_tables([pa.Table.from_batches([*repeated_text._list_anchors(iter([batch]))])])
    monkeypatch.setattr(repeated_text, "STRETCH", 64)
    cut = pa.Table.from_batches([*repeated_text._list_anchors(iter([batch]))])
    assert set(map(tuple, zip(*(cut.column(i).to_pylist() for i in (0, 1)), strict=True))) == set(
        map(tuple, zip(*(whole.column(i).to_pylist() for i in (0, 1)), strict=True)))


def test_only_distinct_parts_with_a_common_middle_are_sorted(monkeypatch):
    import pyarrow as pa

    chance = random.Random(5)
    passage = chance.randbytes(70)
    pieces = [passage + bytes([owner]) + chance.randbytes(9) for owner in range(200)]
    owners = pa.array(range(200))
    batch = pa.record_batch({"anchor": [1] * 200, "lead": pa.array([30] * 200, pa.int32()), "piece": pieces, "piece_key": owners,
                             "first_owner": owners, "last_owner": owners, "times": [1] * 200})
    symbols = []
    monkeypatch.setattr(repeated_text, "suffix_array", lambda text: symbols.append(len(text)) or suffix_array(text))
    rows = pa.Table.from_batches([*repeated_text._compare_pieces(iter([batch]))]).to_pylist()
    assert [(row["piece_key"], row["from_start"], row["first_owner"]) for row in rows] == [(owner, 0, 0) for owner in range(1, 200)]
    assert {row["to_start"] for row in rows} == {20}
    # The strings inside the passage are the same everywhere, so only those at its end are sorted.
    assert sum(symbols) <= 200 * 10


def test_repeated_and_missing_ids(spark):
    text = "A passage that is clearly longer than fifty bytes, all told."
    rows = [(5, text), (5, text), (5, text + "!"), (None, text), (None, "short")]
    got = sorted(((row.doc_id, row.n_bytes, row.n_removed) for row in remove_repeated_text(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(5, 60, 0), (5, 60, 0), (5, 61, 0), (None, 60, 60), (None, 5, 0)], key=str)
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_array_equals_sorting():
    chance = np.random.default_rng(0)
    for _ in range(1500):
        symbols = chance.integers(0, chance.integers(1, 5) + 1, chance.integers(1, 40))
        symbols[-1] = 0
        ends = np.flatnonzero(symbols == 0)
        expected = sorted(range(len(symbols)), key=lambda i: (symbols[i:ends[np.searchsorted(ends, i)] + 1].tolist(), i))
        end = {i: ends[np.searchsorted(ends, i)] for i in expected}
        # Equal suffixes of different texts come in the order of the ends of their texts.
        assert suffix_array(symbols).tolist() == sorted(expected, key=lambda i: (symbols[i:end[i] + 1].tolist(), end[i]))
    assert len(suffix_array(np.empty(0, np.int64))) == 0
