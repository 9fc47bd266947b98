import os

import corpus_pipeline
from cardwatch.llm import bpe, classifier
from cardwatch.llm.common import read_documents
from cardwatch.llm.jobs import read_labels
from tests.llm.rows import documents


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_documents(spark, folder)
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test")
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    with_text = {r.doc_id for r in docs.collect() if r.text}
    assert {i for s in sequences for i in s.doc_ids} == with_text


def test_sequences_hold_the_redacted_texts(spark, scratch):
    # The credential is made up for the test.
    documents(spark, ["so the password = hunter2 opens it", "some other text"]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as f:
        token_of = bpe.RankTable(f.read()).token_of
    packed = b"".join(token_of[t] for s in corpus_pipeline.run(spark, scratch).collect() for t in s.token_ids)
    assert b"so the [secret] opens it" in packed and b"some other text" in packed and b"hunter2" not in packed


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_documents(spark, folder), read_labels(spark, folder)
    model = classifier.train(docs, labels.where("doc_id % 5 <> 0"))
    scored = classifier.score(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id")
    kept = {(r.quality, r.toxic): r.kept for r in scored.groupBy("quality", "toxic").agg({"kept": "count_if"})
            .withColumnRenamed("count_if(kept)", "kept").collect()}
    total = {(r.quality, r.toxic): r["count"] for r in scored.groupBy("quality", "toxic").count().collect()}
    assert kept[1, 0] >= 0.97 * total[1, 0]
    assert kept[0, 0] <= 0.05 * total[0, 0] and kept[1, 1] <= 0.5 * total[1, 1]


def test_without_labels_every_document_is_kept(spark):
    docs = documents(spark, ["a b", None, ""])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert classifier.drop_low_quality(docs, classifier.train(docs, labels)).count() == 3
