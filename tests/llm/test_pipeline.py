import random

import corpus_pipeline
from tests.llm.corpora import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, score string, lang_pred string"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    article = words(rng, 200)
    item = words(rng, 30)
    # The credential is made up for the test.
    texts = {
        1: " ".join(article),
        2: " ".join([*article[:-2], "other", "end"]),
        3: " ".join([*words(rng, 60), *item]),
        4: " ".join([*words(rng, 60), "password=hunter2hunter2"]),
        5: "12 34 !!",
        6: None,
        7: " ".join(words(rng, 3000)),
        8: "",
        9: " ".join([*(long := words(rng, 900)), *item, "end"]),
    }
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y", "z") for i, t in texts.items()], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [part.split()[0] for part in COLUMNS.split(", ")]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 7, 9], [1, 3, 4, 7, 9], [1, 4, 7, 9], [1, 4, 7, 9]]
    found = {r["doc_id"]: r for r in docs.collect()}
    assert found[4]["text"].endswith(" [SECRET]") and found[4]["n_chars"] == len(found[4]["text"])
    assert found[1]["text"] == texts[1]
    assert found[9]["text"] == " ".join([*long, "end"]) and found[9]["n_chars"] == len(found[9]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {1, 4, 7, 9}


def test_rows_without_labels_or_ids(spark, tmp_path):
    rng = random.Random(2)
    first, second, third, item = (words(rng, n, 10**6) for n in (200, 200, 200, 30))
    rows = [
        (5, first), (5, first), (None, [*first[:-1], "end"]),
        (None, second), (None, second),
        (5, third), (6, ["12", "34"]), (None, ["!"]),
        (7, [*words(rng, 60), *item]), (None, [*words(rng, 60), *item]),
    ]
    docs = spark.createDataFrame([(i, " ".join(t), None, "s", 0, "x", "y", "z") for i, t in rows], COLUMNS)
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
    kept = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert kept == sorted([(5, " ".join(first)), (None, " ".join(second)), (5, " ".join(third))], key=str)


def test_texts_reach_python_in_small_batches_whoever_reads_a_stage(spark, tmp_path, capsys):
    texts = ["one two three four", "five six seven eight"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x", "y", "z") for i, t in enumerate(texts)], COLUMNS)
    spark.createDataFrame([(0, "nine ten")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        found.explain()
        assert "InArrow" not in capsys.readouterr().out, name
        assert found.count() == 2
