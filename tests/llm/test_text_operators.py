"""Personal data, chat formatting, quality, archives, token files and vectors."""

import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import chat, personal_data, quality, token_counts, vector_search, warc

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_searching_the_whole_text():
    rng = random.Random(6)
    alphabets = ["@.@a- ", "0123456789", "+ ().-", "1.2.3.", "a@b.c", "é\n", "4111 1111 1111 1111 "]
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 60)))
        expected = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS] == expected


def test_personal_data_of_odd_rows(spark):
    # All addresses and accounts are made up for the test.
    texts = [None, "", "IBAN: GB82 WEST 1234 5698 7654 32.", "ftp://joe:secret@host.example/", "é 10.0.0.255", "1.2.3.4." + "9" * 500_000, "a" * 500_000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: [], 1: [], 2: [("iban", 6, 33)], 3: [("email", 10, 29), ("login", 6, 16)], 4: [("ip", 2, 12)], 5: [("ip", 0, 7)], 6: []}


def test_secrets_stand_behind_their_cues():
    # All secrets are made up for the test.
    def secrets(text):
        return [text[start:end] for kind, start, end in personal_data.find_spans(text) if kind == "secret"]

    assert secrets('é token = "0a1b2c3d4e"!!') == ["0a1b2c3d4e"]
    assert secrets("API_KEY: abcd-1234-efgh, Password='hunter2hunter2'") == ["abcd-1234-efgh", "hunter2hunter2"]
    assert secrets('{"aws_secret_access_key": "AbC/123+xyz="}') == ["AbC/123+xyz="]
    assert secrets("token=token=abc12345 pwd:=x1y2z3w4") == ["token=abc12345", "x1y2z3w4"]
    # Near misses: no sign behind the cue, plain words, plain numbers, short values, nothing at all.
    for text in ["the token 0a1b2c3d4e", "password: remember it", "Secret = 1234567890", "pwd=a1b2c3", "token = ", "tokens", "token"]:
        assert secrets(text) == []
    assert secrets("token=" * 200_000) == []


def test_chat_round_trip(spark):
    # Conversations made up for the test; some texts imitate control strings.
    template = chat.ChatTemplate()
    nasty = f"{template.close}{template.open}user{template.head_end} <~|end|> <|end|"
    turns = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (1, 2, "user", None), (1, 3, "assistant", ""),
             (2, 1, "assistant", "late"), (2, 0, "assistant", "first"), (3, None, None, "é\n"), (3, 5, "a\nb", "x"), (3, 5, "a\nb", "x"),
             (4, 0, "system", "s"), (4, 1, "user", "q"), (4, 2, "assistant", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    for conv_id in (1, 2, 3, 4):
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert rows[conv_id].n_turns == len(own)
        assert rows[conv_id].turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (rows[conv_id].loss_chars, rows[conv_id].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert rows[conv_id].in_order == (conv_id in (1, 4))
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).collect() == []


def test_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    words = [f"word{k}" for k in range(300)]
    good = [" ".join(rng.choices(words, k=rng.randint(5, 200))) + "." for _ in range(400)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=rng.randint(5, 200))) for _ in range(150)]
    rows = [(k, t, None if k % 9 else len(t)) for k, t in enumerate(good + bad)] + [(9000, None, None), (9001, "", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(k, int(k < 400)) for k in range(550)] + [(9000, None), (77777, 1)], "doc_id long, quality int")
    scored = (quality.score_quality(docs, quality.fit_quality_model(docs, labels)).where(quality.held_out() & (F.col("doc_id") < 9000)).collect())
    assert sum((r.score >= 0.5) == (r.doc_id < 400) for r in scored) / len(scored) > 0.97
    model = quality.fit_quality_model(docs, labels)
    accepted = {r.doc_id for r in quality.score_quality(docs, model).where("score >= 0.3").collect()}
    kept = quality.accept_documents(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == accepted
    unlabelled = quality.fit_quality_model(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, unlabelled).collect())
    assert quality.score_quality(docs.limit(0), unlabelled).collect() == []


def test_factorisation_equals_summing_pairs():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 3)) / 3)
    indices, values = np.array([1, 5, 9, 30]), np.array([0.5, 1.0, -0.2, 0.7])
    margin = 0.3 + sum(machine.weights[i] * x for i, x in zip(indices, values, strict=True)) + sum(
        machine.vectors[indices[a]] @ machine.vectors[indices[b]] * values[a] * values[b] for a in range(4) for b in range(a))
    assert machine.score(indices, values) == pytest.approx(1 / (1 + np.exp(-margin)))


def response(page, kind="text/html; charset=utf-8", digest=True, encoding=None):
    message = (f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n" + (f"Content-Encoding: {encoding}\r\n" if encoding else "") + "X-A: 1\r\n\r\n").encode() + page
    return warc.make_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:r:1>"), ("WARC-Target-URI", "http://a.example/x/"),
                             ("WARC-Date", "2025-01-01T00:00:00Z"), *([("WARC-Payload-Digest", warc.digest(page))] if digest else [])], message)


PAGE = ("<html><title>A &amp; B</title><script>if (a < b) '</p>'</script><!-- <p>no</p> --><body><h1>Head</h1>one\ntwo <b>three</b>"
        "<p>4 < 5 &lt;x&gt;<br>six</p><a class=k href='../y?q=1'>link</a><p>é").encode()


def test_derived_records(spark, scratch_dir):
    # Archive records made up for the test, the last ones damaged on purpose.
    records = [response(PAGE), response(b"\x89PNG", "image/png"), response(gzip.compress(b"plain"), "text/plain", encoding="gzip"),
               warc.make_record([("WARC-Type", "request")], b"GET /"), None, b"", b"junk \xff"]
    table = spark.createDataFrame([(k, r) for k, r in enumerate(records)], "source_key long, record binary")
    rows = warc.build_derivatives(table).collect()
    assert [(r.source_key, r.warc_type) for r in sorted(rows, key=lambda r: (r.source_key, r.warc_type))] == [
        (0, "conversion"), (0, "metadata"), (1, "metadata"), (2, "conversion"), (2, "metadata")]
    text = next(r for r in rows if (r.source_key, r.warc_type) == (0, "conversion"))
    assert text.content == "Head\none two three\n4 < 5 <x>\nsix\nlink\né"
    assert text.refers_to == "<urn:r:1>" and text.block_digest == warc.digest(text.content.encode())
    headers = {h.name: h.value for h in text.headers}
    assert headers["Source-WARC-Payload-Digest"] == warc.digest(PAGE) and headers["WARC-Refers-To-Date"] == "2025-01-01T00:00:00Z"
    about = next(r for r in rows if (r.source_key, r.warc_type) == (0, "metadata")).content
    assert "title: A & B\r\n" in about and "outlink: http://a.example/y?q=1\r\n" in about and "payload-digest-matches: true" in about

    whole = [r for r in records if r and r.startswith(b"WARC")]
    for name, content in (("a.warc", b"".join(whole)), ("b.warc.gz", b"".join(map(gzip.compress, whole)))):
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(content)
    assert sorted(bytes(r.record) for r in warc.read_archives(spark, scratch_dir).collect()) == sorted(whole * 2)


def chunked(body, size=7):
    pieces = [body[k:k + size] for k in range(0, len(body), size)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(piece), piece) for piece in pieces) + b"0\r\n\r\n"


def test_encoded_responses_are_decoded():
    # Responses made up for the test, the last ones damaged on purpose.
    text = b"some plain text " * 9
    raw = zlib.compressobj(wbits=-15)
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "brotli") as stream:
        stream.write(text)
    brotli = sink.getvalue().to_pybytes()
    both = "{}\r\nTransfer-Encoding: chunked"
    for body, encoding in [(chunked(text), both.format("identity")), (text, both.format("identity")), (chunked(gzip.compress(text)), both.format("gzip")),
                           (zlib.compress(text), "deflate"), (raw.compress(text) + raw.flush(), "deflate"), (brotli, "br"),
                           (chunked(brotli), both.format("br")), (gzip.compress(zlib.compress(text)), "deflate, gzip")]:
        rows = warc.derive(response(body, "text/plain", encoding=encoding))
        assert [(r[0], r[-1]) for r in rows[1:]] == [("conversion", text.decode())], encoding
    for body, encoding in [(b"\xff\xff damaged", "deflate"), (b"\xff\xff damaged", "br"), (text, "unheard-of"), (b"\x1f\x8bdamaged", "gzip")]:
        rows = warc.derive(response(body, "text/plain", encoding=encoding))
        assert [r[0] for r in rows] == ["metadata"] and f"not-converted: {encoding}: " in rows[0][-1]


def test_no_record_of_an_archive_is_lost():
    # Archive records made up for the test, some damaged on purpose.
    info = warc.make_record([("WARC-Type", "warcinfo")], b"made by a test")
    good = response(PAGE)
    length = re.search(rb"Content-Length: (\d+)", good)
    assert list(warc.split_records(gzip.compress(info + good + good))) == [info, good, good]
    for wrong in (b"x", b"3", b"99999999", str(int(length[1]) + 9).encode()):
        bad = good.replace(length[0], b"Content-Length: " + wrong)
        assert list(warc.split_records(info + bad + good + good)) == [info, bad, good, good], wrong
        about, text = warc.derive(bad)
        assert "record-damaged: " in about[-1] and text[-1] == warc.derive(good)[1][-1]
    assert "record-damaged" not in warc.derive(good)[0][-1]
    assert list(warc.split_records(info + b"junk\r\n" + good)) == [info, b"junk\r\n", good]
    member = gzip.compress(good)
    broken = member[:10] + b"\xff" * 40
    assert list(warc.split_records(member + broken + member)) == [good, broken, good]


def test_token_counts_across_blocks(spark, scratch_dir):
    rng = random.Random(2)
    expected = []
    for number in range(4):
        lengths = [rng.choice([0, 1, 5, 90]) for _ in range(200 * (number > 0))]
        tail = 3 if number == 2 else 0
        expected += [(number, k, n, True) for k, n in enumerate(lengths)] + ([(number, len(lengths), tail, False)] if tail else [])
        tokens = [t for n in lengths for t in [*rng.choices(range(9), k=n), 9]] + [1] * tail
        np.array(tokens, "<u2").tofile(os.path.join(scratch_dir, f"{number}.bin"))
    for block_tokens in (1, 7, 64, 1 << 20):
        blocks = token_counts.read_token_files(spark, scratch_dir, block_tokens=block_tokens)
        rows = token_counts.count_tokens(blocks, separator=9).collect()
        assert sorted((int(r.path[-5]), r.document, r.n_tokens, r.ended) for r in rows) == expected


def test_token_file_too_large_to_be_read_whole(spark, scratch_dir):
    tokens = np.ones(5000, "<u2")
    tokens[[2999, 4999]] = 9
    tokens.tofile(os.path.join(scratch_dir, "large file.bin"))
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 1000)
    try:
        blocks = token_counts.read_token_files(spark, scratch_dir, block_tokens=400)
        assert blocks.count() == 13
        assert sorted((r.document, r.n_tokens, r.ended) for r in token_counts.count_tokens(blocks, 9).collect()) == [(0, 2999, True), (1, 1999, True)]
    finally:
        spark.conf.unset(limit)


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
    points[:900] = points[0]
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    odd = [(5000, None, "x"), (5001, [0.0] * 24, "x"), (5002, [float("nan")] * 24, "x"), (5003, [None] * 24, "x"), (5004, [1.0], "x"), (5005, [], "x")]
    index = vector_search.build_index(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list string"))
    found = {}
    for r in vector_search.search(index, index.vectors.where("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 3000, 50):
        distances = np.sqrt(((points - points[query]) ** 2).sum(1))
        nearest = [k for k in np.lexsort((np.arange(3000), distances)) if k != query][:10]
        assert sorted(found[query]) == list(range(1, 11))
        hits += len({vec for vec, _ in found[query].values()} & set(nearest))
        assert all(score == pytest.approx(distances[vec]) for vec, score in found[query].values())
    assert [vec for vec, _ in (found[0][k] for k in range(1, 11))] == list(range(1, 11))
    assert hits / (60 * 10) >= 0.9


def test_vector_search_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    index = vector_search.build_index(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.5])], schema))
    assert sorted((r.query_id, r.vec_id) for r in vector_search.search(index, index.vectors).collect()) == [
        (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert vector_search.build_index(spark.createDataFrame([(1, [0.0])], schema)) is None


def test_vector_search_of_repeated_ids_and_other_lengths(spark, monkeypatch):
    # With so small a sample each length has one list, so the search is exact.
    monkeypatch.setattr(vector_search, "MAX_SAMPLE", 10)
    rng = np.random.default_rng(11)
    rows = [(k % 40 if k % 7 else None, rng.normal(size=5 if k % 3 else 2).tolist()) for k in range(90)]
    rows += [rows[1]] * 15 + [(7, [1.0]), (8, [1.0] * 3000)]
    index = vector_search.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {}
    for r in vector_search.search(index, index.vectors, 10).orderBy("query_row", "rank").collect():
        found.setdefault((r.query_id, r.query_row), []).append((r.vec_id, r.score))
    expected = []
    for k, (query_id, query) in enumerate(rows):
        near = [(float(np.sqrt(((np.array(query) - np.array(v)) ** 2).sum())), vec_id is None, vec_id or 0)
                for j, (vec_id, v) in enumerate(rows) if j != k and len(v) == len(query)]
        if near:
            expected.append((query_id, [(None if missing else vec_id, pytest.approx(score)) for score, missing, vec_id in sorted(near)[:10]]))
    order = lambda item: (item[0] is None, item[0] or 0, len(item[1]))
    actual = sorted(((query_id, near) for (query_id, _), near in found.items()), key=order)
    assert len(actual) == len(expected)
    for item in actual:
        assert item in expected


def test_few_lists_are_probed_where_vectors_cluster():
    rng = np.random.default_rng(12)
    spread = rng.normal(size=(4000, 32))
    for points, most in ((spread + 20 * rng.normal(size=(60, 32))[rng.integers(0, 60, 4000)], 8), (spread, 63)):
        assert vector_search._needed_probes(points, vector_search._fit_centroids(points, 63, rng)) <= most
