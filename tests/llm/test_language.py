from pyspark.sql import functions as F

from tributary.llm.language import document_languages, fit, keep_known_languages, language_of


def test_held_out_documents_are_recognised(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    right, count = judged.agg(F.avg(F.expr("int(lang = lang_pred)")), F.count("*")).first()
    assert count > 100 and right >= 0.98


def test_texts_without_letters_and_models_without_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15 …"), (4, "The thing is on the hand"), (5, "the " * 500_000)]
    texts = spark.createDataFrame(rows, "lang long, text string")  # a clashing column of another type
    judge = lambda model: {r.lang: r.of.lang for r in texts.select("lang", language_of(spark, model, F.col("text")).alias("of")).collect()}
    model = fit(docs)
    assert judge(model) == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    assert set(judge(fit(docs.where("false"))).values()) == {"und"}
    kept = keep_known_languages(texts, model)
    assert kept.schema == texts.schema and sorted(r.lang for r in kept.collect()) == [4, 5]
