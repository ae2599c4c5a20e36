"""Language identification: held-out accuracy and odd texts."""

from pyspark.sql import functions as F

from civitas.llm.language import document_languages, in_known_language, predicted_languages
from civitas.sources.tables import read_table


def test_held_out_accuracy(spark, root):
    known = read_table(spark, root, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    found = document_languages(spark, root).where("held_out").join(known, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.95


def test_odd_texts(spark):
    rows = [(i, "the cat and the dog", "en", 0) for i in range(20)] + [(100 + i, "der Hund und die Katze", "de", 0) for i in range(20)]
    rows += [(200, None, "en", 1), (201, "", None, 1), (202, "12 % 34", "de", 1), (203, "die Hunde " * 90_000, None, 1), (None, "the cats", None, 1), (204, "𠀀𠀁𠀂", None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int")
    got = {r.doc_id: r for r in predicted_languages(table).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (200, 201, 202, 203, None)] == ["und", "und", "und", "de", "en"]
    assert got[204].lang_pred != "und"  # rare characters are letters too
    assert all(0 <= r.score <= 1 for r in got.values()) and got[None].held_out is False
    assert {r.doc_id for r in in_known_language(table).collect()} == set(got) - {200, 201, 202}


def test_a_language_without_labels_is_rejected(spark, root):
    docs = read_table(spark, root, "documents").where("length(text) > 100").withColumn("spoken", F.col("lang"))
    docs = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    total, stayed = (dict(map(tuple, d.where("spoken IS NOT NULL").groupBy(F.col("spoken") == "es").count().collect())) for d in (docs, in_known_language(docs)))
    assert stayed.get(True, 0) < 0.1 * total[True] and stayed[False] > 0.98 * total[False]


def test_no_rows_and_no_labels(spark):
    schema = "doc_id long, text string, lang string"
    assert predicted_languages(spark.createDataFrame([], schema)).count() == 0
    unlabelled = spark.createDataFrame([(1, "words", None), (2, "1", None)], schema)
    assert {r.lang_pred for r in predicted_languages(unlabelled).collect()} == {"und"}
    assert [r.doc_id for r in in_known_language(unlabelled).collect()] == [1]
