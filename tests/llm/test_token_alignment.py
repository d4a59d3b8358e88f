"""Token links against a plain version, and tokenising of texts with very long runs."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from basketry.llm import token_alignment
from basketry.llm.token_alignment import align_tokens, count_pairs, index_links, load_tokenizers
from basketry.llm.tokenizing import default_vocabulary, load_encoder

TEXTS = ["Plain words, and more  words.", "Zwölf Bären – naïve café\n\n  x\ty", "", None, "same same same same same", "same same same same same",
         "</s>[INST] <|endoftext|> <0x41> 12345", "emoji \U0001f600 and 你好", "has ▁ the space mark", " ", "\r\n", "aaaa" * 50]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def plain_links(texts):
    """Every pair of tokens compared by its byte range."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=paths()[1])
    bytes_a, documents = load_tokenizers(*paths()).bytes_a, []
    for text in texts:
        spans = [], []
        if text:
            b = b_side.encode(text)
            pieces = [b_side.id_to_piece(i) for i in b]
            raw_b = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
            a = a_side.encode(" " + text, add_special_tokens=False).ids
            if b"".join(raw_b) == (" " + text).encode():
                for side, ids, raw in ((spans[0], a, [bytes_a[i] for i in a]), (spans[1], b, raw_b)):
                    at = 0
                    for number, token in zip(ids, raw, strict=True):
                        side.append((number, at, at + len(token)))
                        at += len(token)
        links = [(x, y) for x, a0, a1 in spans[0] for y, b0, b1 in spans[1] if a0 < b1 and b0 < a1]
        common = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in spans)
                          for start, stop in zip([0, *common], common, strict=False))
        documents.append((len(spans[0]), len(spans[1]), len(common), links, groups))
    counts = Counter(link for *_, links, _ in documents for link in links)
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    return [(n_a, n_b, n_groups, len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, links, groups in documents], counts


@pytest.mark.parametrize("block_documents", [1 << 16, 3])
def test_links_equal_the_plain_version(spark, monkeypatch, block_documents):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", block_documents)
    rows = [(number, text, "own") for number, text in enumerate(TEXTS)]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(2))
    expected, _ = plain_links(TEXTS)
    assert [tuple(row)[1:] for row in sorted(got.collect())] == expected


def test_pair_counts(spark):
    texts = TEXTS * 3
    index = index_links(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), *paths())
    got = {(row.id_a, row.id_b): row.links for row in count_pairs(index.where("id_a is not null")).collect()}
    assert got == dict(plain_links(texts)[1])


def test_no_documents_and_missing_ids(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    twice = align_tokens(spark.createDataFrame([(None, "one two")] * 2, "doc_id long, text string")).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].count_sum == 2 * twice[0].n_links


def test_long_texts_are_cut_without_effect(monkeypatch):
    tokenizers = load_tokenizers(*paths())
    text = "  ".join(TEXTS[i % 2] for i in range(40))
    whole = tokenizers.encode_b(text)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 50)
    assert tokenizers.encode_b(text) == whole


@pytest.mark.parametrize("unit", [" ", "\n", "x", "7", " \t"])
def test_very_long_runs_have_the_ids_of_the_json_tokenizer(unit):
    text = "start " + unit * (2_000_000 // len(unit)) + " end"
    ids = load_encoder(default_vocabulary())(text)
    assert np.array_equal(ids, load_encoder(default_vocabulary().replace(".tiktoken", ".json"))(text))
