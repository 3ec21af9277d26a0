"""Every stage on odd rows, which are made up for the test."""

import os

import corpus_pipeline
from shelfline.session import work_dir


def test_stages_keep_the_columns_and_one_of_each_text(spark, tmp_path):
    text = "the river ran past a mill and under old stone bridges while people sold bread"
    rows = [(1, text, "en", 0.5), (2, text + " ", "en", None), (2, text + " ", "en", None), (3, None, "en", 1.0),
            (4, "123", None, 1.0), (5, "bread sold people while bridges stone old under and mill", "en", 2.0), (None, "a mill", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "score"]
        left.append(sorted((row["doc_id"] or 0) for row in docs.collect()))
    assert left[0] == [0, 1, 2, 2, 5] and left[1] == left[2] == [0, 2, 5]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).where("doc_id = 5").count() > 0


def test_a_run_leaves_its_last_table_only(spark, sf001):
    folder = work_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    packed = corpus_pipeline.run(spark, sf001)
    left = [name for name in set(os.listdir(folder)) - before if "-" in name and not name.startswith("rdd-")]
    assert [name.split("-")[0] for name in left] == ["packing"]
    assert packed.where("length > 0").count() == packed.count() > 0
