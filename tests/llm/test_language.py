from pyspark.sql import functions as F

from tallyspark.llm.language import UNKNOWN, identify, learn_profiles, with_known_language

from .rows import WORDS, documents, odd_rows, prose, with_clashing_columns


def test_languages_of_texts_not_learned_from_are_found(spark):
    learned = documents(spark, [(i, prose(i, 80, lang), lang, None) for i in range(30) for lang in WORDS])
    others = documents(spark, [(i, prose(i, 30, lang), lang, None) for i in range(100, 160) for lang in WORDS])
    rows = others.select("lang", identify(F.col("text"), learn_profiles(learned)).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["found"]["score"] <= 1 for r in rows)


def test_profiles_hold_the_most_frequent_ngrams_in_order(spark):
    code = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    found = learn_profiles(documents(spark, [(1, "Aab a", "en", None), (2, "b", None, None)]))
    # a: 3 times; " a" twice; all others once, by code
    assert found["en"][:2] == [code("a"), code(" a")]
    assert set(found["en"]) == {code(g) for g in ("a", "b", " a", "aa", "ab", "b ", "a ", " aa", "aab", "ab ", " a ")}


def test_odd_rows_and_empty_tables(spark):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    profiles = learn_profiles(rows)
    found = [r["found"] for r in rows.select("doc_id", identify(F.col("text"), profiles).alias("found")).orderBy("doc_id").collect()]
    assert len(found) == len(odd_rows()) and all(0 <= f["score"] <= 1 for f in found)
    kept = with_known_language(rows, profiles)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 4, 5, 6, 6, 7, 10]
    assert learn_profiles(rows.limit(0)) == {}
    assert {r[0]["lang"] for r in rows.select(identify(F.col("text"), {})).collect()} == {UNKNOWN}


def test_unlabelled_documents_with_letters_stay(spark):
    rows = documents(spark, [(1, prose(1, 40), None, None), (2, "é", None, None), (3, "12 + 3", None, None), (4, None, None, None), (5, "", None, None)])
    assert sorted(r["doc_id"] for r in with_known_language(rows, learn_profiles(rows)).collect()) == [1, 2]
