"""All keys and passwords here are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from tallyspark.llm.secret_scan import base_spans, find_secrets, novel_spans

from .rows import documents, odd_rows, prose, with_clashing_columns


def plain_spans(text: str) -> list[tuple]:
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(letters, ("password", "passwd", "secret", "token", "api_?key")))
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return ([("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
            + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
            + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_patterns_equal_plain_regular_expressions():
    pick = random.Random(4)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "'", '"', " ", ":", "=", "AKIA", "ABCDEF12", "0123456789", "abcdef", "==", "é", "ſecret", "toKen", "-x."]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=12))
        assert base_spans(text) == plain_spans(text), text


def test_new_strings_near_sensitive_words_are_reported(spark):
    secret = "q7Zt9LmX2vKp4RwB8nYs"
    texts = [f"The credential for the service is {secret} until May.", f"The river {secret} runs on.",
             "credential: configuration_parameter_2_configuration", f"password = '{secret}'", prose(1, 500)]
    found = [r[0] for r in documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).orderBy("doc_id").select(find_secrets(F.col("text"))).collect()]
    assert [(s["kind"], texts[0][s["start"]:s["end"]]) for s in found[0]] == [("novel", secret)]
    assert found[1] == found[2] == found[4] == []
    assert [s["kind"] for s in found[3]] == ["assign"]


def test_secrets_before_their_word_and_of_letters_only_are_reported():
    for secret in ("q7Zt9LmX2vKp4RwB8nYs", "xkqvjwzpbhtgmycf", "QmZxVtRkWpLsYhBnJdGc"):
        for text in (f"{secret} # github token", f"The password for mail is {secret} now."):
            assert [text[s:e] for _, s, e in novel_spans(text, [])] == [secret], text
    assert novel_spans("Good telecommunication and internationalization need no password or authentication.", []) == []


def test_odd_rows_and_empty_tables(spark):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    found = dict(rows.groupBy("doc_id").agg(F.max(F.size(find_secrets(F.col("text"))))).collect())
    assert found[9] == 1 and found[1] == found[None] == 0
    assert rows.limit(0).select(find_secrets(F.col("text"))).count() == 0


def test_very_long_texts_take_seconds():
    """Made-up text without real credentials."""
    pick = random.Random(5)
    base64 = "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=5_000_000))
    settings = "".join(f"password = made.up.value{i}\n" for i in range(170_000))
    for text in (f"{base64} token", settings):
        started = time.monotonic()
        novel_spans(text, base_spans(text))
        assert time.monotonic() - started < 60
