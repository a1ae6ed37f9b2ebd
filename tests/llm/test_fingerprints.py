import hashlib

from pyspark.sql import functions as F

from tallyspark.llm.fingerprints import changed_paragraphs, compare_with_edits, likeness, with_fingerprint

from .rows import documents, odd_rows, prose, with_clashing_columns


def test_edits_follow_the_definition(spark):
    texts = {i * 3: prose(i, 5 + i * 7) for i in range(40)} | {7: None, 8: "", 10: "😀" * 9, 11: "ab", 200: "end. " * 3}
    found = {r["doc_id"]: r for r in compare_with_edits(documents(spark, [(i, t, None, None) for i, t in texts.items()])).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(i + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1


def test_edited_texts_stay_more_alike_than_others(spark):
    texts = [(i, " ".join(f"{w}{i}" for w in prose(i, 400).split(" ")), None, None) for i in range(20)]
    for row in compare_with_edits(documents(spark, texts)).collect():
        assert row["near_edited"] > 0.3 > row["near_next"]


def test_equal_texts_have_equal_fingerprints_and_edits_are_located(spark):
    text = "One.\nTwo. Three.\n\nFour."
    rows = spark.createDataFrame([(text, text), (text, "One.\nTwo. Thrice.\n\nFour."), ("", None), ("a\nb", "a\n\nb")], "a string, b string")
    rows = with_fingerprint(with_fingerprint(rows, "a", "fa"), "b", "fb")
    found = rows.select(
        (F.col("fa") == F.col("fb")).alias("equal"), likeness(F.col("fa"), F.col("fb")).alias("near"),
        changed_paragraphs(F.col("fa"), F.col("fb")).alias("changed")).collect()
    assert [r["equal"] for r in found] == [True, False, True, False]
    assert found[0]["near"] == 1.0 and 0 < found[1]["near"] < 1
    assert found[0]["changed"] == [] and found[1]["changed"] == [1]


def test_odd_rows_and_empty_tables(spark):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    assert compare_with_edits(rows).count() == len([r for r in odd_rows() if r[0] is not None])
    assert compare_with_edits(rows.limit(0)).count() == 0
    alone = compare_with_edits(documents(spark, [(1, "abcd", None, None)])).first()
    assert alone["edited_sha256"] == hashlib.sha256(b"abab").hexdigest() and alone["near_next"] == 1.0
