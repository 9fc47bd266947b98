import hashlib

import numpy as np

from cardwatch.llm import exact
from tests.llm.rows import corpus, documents


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(texts):
    groups = {}
    for n, t in enumerate(texts):
        groups.setdefault(lowered(t), []).append(n)
    return {
        n: (max(g), len(g), n == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for n in g
    }


def test_groups_match_a_dictionary(spark):
    texts = corpus()
    got = {r[0]: tuple(r)[1:] for r in exact.exact_duplicates(documents(spark, texts)).collect()}
    assert got == expected(texts)


def test_new_texts_are_grouped_apart_from_the_history(spark):
    docs = documents(spark, ["old", "new", "New", "other", "OLD"])
    history = documents(spark, ["x", "y", "old"]).where("doc_id = 2")
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact.exact_duplicates(docs, history).collect()}
    assert got == {0: (2, False), 1: (2, False), 2: (2, True), 3: (3, True), 4: (2, False)}


def test_dropping_keeps_one_row_of_each_text(spark):
    texts = corpus()
    docs = documents(spark, texts).selectExpr("*", "1 AS digest", "2 AS keep_id")
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, x in expected(texts).items() if x[2]}


def test_rows_without_id_and_empty_tables(spark):
    docs = documents(spark, ["a", "a", "b"]).selectExpr("nullif(doc_id, 0) AS doc_id", "text")
    assert sorted((r.doc_id or -1, r.kept) for r in exact.exact_duplicates(docs).collect()) == [(-1, False), (1, True), (2, True)]
    assert exact.exact_duplicates(docs.where("false")).count() == 0
    assert exact.drop_exact_duplicates(docs.where("false")).count() == 0


def test_every_slot_is_taken_once_and_strangers_are_recognised():
    keys = np.random.default_rng(0).integers(0, 2**64, (5000, 4), np.uint64)
    levels, order = exact.build_levels(keys[:4000])
    slots = exact.find_slots(keys, levels, keys[:4000][order])
    assert sorted(slots[:4000]) == list(range(4000)) and (slots[4000:] == -1).all()


def test_one_of_the_repeated_rows_stays_with_or_without_id(spark):
    docs = documents(spark, ["a", "a", "b", "b", "c"]).selectExpr("IF(doc_id < 2, 7, NULL) AS doc_id", "text")
    assert sorted(r.text for r in exact.drop_exact_duplicates(docs).collect()) == ["a", "b", "c"]
