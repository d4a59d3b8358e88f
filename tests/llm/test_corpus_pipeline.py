"""Stages from raw documents to training sequences on rows with repeated and missing ids."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{k}" for k in range(400))


def rows(*pairs):
    return [(doc_id, text, "en", "a", len(text or "")) for doc_id, text in pairs]


def kept(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_one_document_of_each_text_is_kept(spark):
    docs = spark.createDataFrame(rows(
        (1, "loaded twice"), (1, "loaded twice"), (None, "no id"), (None, "NO ID"), (None, "other"),
        (2, "shared"), (3, "Shared"), (3, "second text of 3"), (4, None), (5, "")), SCHEMA).repartition(4)
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert kept(left) == sorted([(1, "loaded twice"), (None, "no id"), (None, "other"), (3, "Shared"), (3, "second text of 3"), (5, "")], key=str)


def test_one_document_of_each_near_group_is_kept(spark):
    near = [LONG + end for end in ("", ".", "!", "?")]
    docs = spark.createDataFrame(rows(
        (7, near[0]), (7, near[0]), (7, near[1]), (None, near[2]), (8, near[3]), (8, "a text of its own"),
        (None, "nothing like the others here"), (None, "nothing like the others here")), SCHEMA).repartition(4)
    distinct = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert distinct.count() == 6
    left = kept(corpus_pipeline.drop_near_copies(spark, distinct, ""))
    assert [(doc_id, text) for doc_id, text in left if not text.startswith(LONG)] == sorted(
        [(8, "a text of its own"), (None, "nothing like the others here")], key=str)
    assert [doc_id for doc_id, text in left if text.startswith(LONG)] == [7]


def test_only_texts_that_may_repeat_are_hashed_in_python(spark):
    """Fingerprints of all texts come from Spark itself; texts that differ in letters beyond A-Z stay apart."""
    docs = spark.createDataFrame(rows((1, "École"), (2, "école"), (3, "éCOLE"), (4, "alone")), SCHEMA)
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert kept(left) == [(1, "École"), (3, "éCOLE"), (4, "alone")]
