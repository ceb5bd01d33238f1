import random

from pyspark.sql import functions as F

from feedloom.llm.language_id import identify, language_identification, train


def made_up_words(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_unseen_words_fall_back_to_ngrams(spark):
    rng = random.Random(3)
    sounds = {"aa": ["ba", "mo", "ti", "re"], "bb": ["ška", "žu", "pri", "dol"]}
    rows = [(i, made_up_words(rng, sounds[k], 60), k) for i, k in enumerate(["aa", "bb"] * 30)]
    model = train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    texts = ["bamotirebamotire", "ŠKAŽUPRIDOLŠKAŽU", None, "", "12 + 3!", "日本", "ba " * 9000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score_note string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(docs, model).collect()}
    assert [got[i][0] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert got[6][0] == "aa" and got[5][0] in model.languages
    assert all(0 <= score <= 1 for _, score in got.values())


def test_no_labelled_rows(spark):
    model = train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert identify(docs, model).first()["lang_pred"] == "und"


def test_size_of_the_sample(spark):
    rng = random.Random(5)
    rows = [(None if i % 2 else i, f"common {made_up_words(rng, ['ba', 'mo', 'ti'], 3)}", "aa") for i in range(1000)]
    rows += [(i, "škaž common", "rare") for i in range(3)] + [(1, None, "no text"), (2, "12", "no letters")]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=100)
    assert model.languages == ["aa", "rare"]
    # All documents of the small language are used, and no word of it is lost to the large one.
    docs = spark.createDataFrame([(1, "škaž"), (2, "bamoti")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify(docs, model).orderBy("doc_id").collect()] == ["rare", "aa"]


def test_held_out_accuracy(spark, sf01):
    found = language_identification(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
