from pyspark.sql import functions as F

from tessera.llm.languages import document_signs, identify, languages_of_documents_and_pages, learn_letters, page_signs


def test_held_out_texts_without_their_declared_language(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").where("n_chars > 40")
    letters = learn_letters(documents.where("doc_id % 3 != 0").select("text", F.col("lang").alias("language")))
    held_out = document_signs(documents.where("doc_id % 3 = 0")).withColumn("declared", F.lit(None).cast("string"))
    got = identify(held_out, letters).select("lang", "language").collect()
    assert sum(r.lang == r.language for r in got) > 0.97 * len(got)


def test_every_row_gets_a_verdict(spark, sf_small):
    got = languages_of_documents_and_pages(spark, sf_small).collect()
    assert len(got) == sum(spark.read.parquet(f"{sf_small}/{t}.parquet").count() for t in ("documents", "pages"))
    assert sum(r.accepted for r in got) > 0.97 * len(got)
    assert all(r.language == r.declared for r in got if r.page_id is not None and r.certainty > 0.999)


def test_rare_languages_are_learnt_from_large_tables(spark):
    common = spark.range(800_000).select(F.concat(F.lit("the and that "), "id").alias("text"), F.lit("en").alias("language"))
    rare = [(f"{word} {word}", f"x{i}") for i, word in enumerate(["und", "nicht", "avec", "pour", "ogni", "sono", "jest", "przez", "och", "inte"])]
    copies = spark.range(100_000).select(F.lit("het een van").alias("text"), F.lit("nl").alias("language"))
    letters = learn_letters(common.union(spark.createDataFrame(rare, "text string, language string")).union(copies))
    assert letters.names == sorted(["en", "nl", *(language for _, language in rare)])


def test_odd_rows(spark):
    known = [("der die das und ist nicht ein haus", "de"), ("the and that is not a house", "en"), (None, "en"), ("lost", None)]
    letters = learn_letters(spark.createDataFrame(known, "text string, language string"))
    texts = ["the house that is", "das haus und die", None, "", "12 34 %%", "zqx jvk wqz xkj qqq zzx", "the and " * 20000]
    rows = spark.createDataFrame([(t, None, None, None, "old", i) for i, t in enumerate(texts)], "text string, declared string, suffix string, host string, language string, n int")
    assert [r.language for r in identify(rows, letters).orderBy("n").collect()] == ["en", "de", None, None, None, None, "en"]
    assert identify(rows.limit(0), letters).collect() == []
    empty = learn_letters(rows.select("text", "language").limit(0))
    assert {r.language for r in identify(rows, empty).collect()} == {None}
    page = spark.createDataFrame([(1, "http://a.example.de/x", '<HTML lang="de-AT"><script>if (a<b) the()</script><p>das&nbsp;Haus</p>'), (2, None, None)], "page_id long, url string, html string")
    got = page_signs(page).orderBy("page_id").collect()
    assert (got[0].text.split(), got[0].declared, got[0].suffix, got[0].host) == (["das", "Haus"], "de", "de", "a.example.de")
    assert (got[1].text, got[1].declared) == (None, None)
