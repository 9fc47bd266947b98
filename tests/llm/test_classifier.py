import pytest

from cardwatch.llm import classifier
from tests.llm.rows import DOCUMENTS


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: good prose and link lists, labelled; and begging letters, which no label covers.

    The letters come from the source of the link lists and look like them, so that only the page view can
    tell at first that they are bad.
    """
    good = "the river runs past the old stone house and its green garden number{}"
    lists = "click | here | buy | now | cheap | {}"
    letters = "send | money | dear | heir | prince | {}"
    rows = [(n, good.format(n % 7), "en", "books", 0) for n in range(300)]
    rows += [(1000 + n, lists.format(n % 7), "en", "spam", 0) for n in range(300)]
    rows += [(2000 + n, letters.format(n % 7), "en", "spam", 0) for n in range(40)]
    # Odd rows: null and empty texts, a repeated row, null columns.
    rows += [(3000, None, "en", "books", None), (3001, "", None, None, 0), (0, good.format(0), "en", "books", 0), (None, "a b", "en", "books", 3)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, 1, 0) for n in range(200)] + [(1000 + n, 0, 0) for n in range(200)] + [(5, 1, 0), (None, 1, 0), (6, None, None)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_a_kind_of_junk_without_labels_is_learned_from_the_other_view(spark, pages, labels):
    model = classifier.train(pages, labels)
    # The same letters from a source of good pages: only their words can give them away.
    moved = spark.createDataFrame([(1, "send money dear heir prince", "en", "books", 0)], DOCUMENTS)
    first = classifier.train(pages, labels, rounds=0)
    after, before = (classifier.score(moved, m).first().text_odds for m in (model, first))
    assert after < before - 1


def test_every_row_gets_one_result(pages, labels):
    result = classifier.train_and_score(pages, labels)
    rows = result.collect()
    assert result.columns == ["doc_id", "text_odds", "page_odds", "score", "kept"]
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in pages.collect())
    assert all(0 <= r.score <= 1 and r.kept == (r.score >= 0.5) for r in rows)
    kept = {r.doc_id: r.kept for r in rows}
    assert all(kept[n] for n in range(300)) and not any(kept[1000 + n] for n in range(300))


def test_columns_of_the_documents_may_have_any_name(pages, labels):
    clashing = ["id", "good", "weight", "occurring", "text_odds", "page_odds", "probability", "score", "words", "size", "w"]
    wide = pages.selectExpr("*", *[f"'x' AS {name}" for name in clashing])
    model = classifier.train(wide, labels)
    left = classifier.drop_low_quality(wide, model)
    assert left.columns == wide.columns
    assert {r.doc_id for r in left.collect()} >= set(range(300)) and left.where("source = 'spam'").count() == 0
    assert classifier.drop_low_quality(wide.limit(0), model).count() == 0


def test_without_documents_nothing_is_returned(pages, labels):
    assert classifier.train_and_score(pages.limit(0), labels).count() == 0
