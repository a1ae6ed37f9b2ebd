"""All names, numbers and addresses here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.personal_data import base_spans, field_spans, find_personal_data, learn_from, passes_luhn, redacted

from .rows import documents, odd_rows, prose, with_clashing_columns

CARD = "4929 1234 5678 9012"[:-1] + next(c for c in "0123456789" if passes_luhn("492912345678901" + c))
EVIDENCE = ("Write to {0}.{1}@example.org today", "Call +49 (0)30 555-{2:04d} now", "From 10.0.{3}.{4} again", f"Paid by {CARD} twice")


def plain_spans(text: str) -> list[tuple]:
    """The patterns as regular expressions over the whole text."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, right) in kinds.items() for m in re.finditer(pattern, text) if right(m[0])]


@pytest.mark.parametrize("text", [
    "a@b@c.de, x.y+z@mail.example.org. @no.one none@ @", "a@b.c@d.e@f.g", "-@a.b a@b..c a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3",
    "999.1.2.3.4", f"{CARD} and {CARD}-1, 0000000000000", "4111-1111-1111-1111 4111  1111", "+1 (202) 555-0100. +12345678 +1", "+49 30 1234567 +49 30 12345678901234",
    "++1234567890 +1+1234567890", "é@ü.de ä1@a.b", "12@3.4.5.6"])
def test_patterns_equal_plain_regular_expressions(text):
    assert base_spans(text) == plain_spans(text)


def test_random_signs_equal_plain_regular_expressions():
    import random
    pick = random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choices("0123456789.@+- ()ab", k=40))
        assert base_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def weights(spark):
    """Learned from texts that name each person's data twice, among other numbers."""
    data = lambda i: EVIDENCE[i % 4].format("ann", f"lee{i}", i, i % 250, i % 99)
    return learn_from(documents(spark, [
        (i, f"{prose(i, 30)} {data(i)} in {1900 + i % 99}, {i} times. {prose(i, 9)} {data(i)}", None, None) for i in range(400)]))


def test_repeated_data_is_found_in_another_form(spark, weights):
    text = "Call +49 (0)30 555-0199 now. Again: 0049 30 5550199 is the number. The year was 2019 and 300 came."
    spans = [(r["kind"], text[r["start"]:r["end"]], r["base"]) for r in documents(spark, [(1, text, None, None)]).select(
        find_personal_data(F.col("text"), weights)).first()[0]]
    assert ("phone", "+49 (0)30 555-0199", True) in spans
    assert all(base or "2019" not in found and found != "300" for _, found, base in spans)
    assert any(not base for _, _, base in spans)


@pytest.mark.parametrize("number, again", [
    ("+33 1 23 45 67 89", "01.23.45.67.89"), ("+33 1 23 45 67 89", "01 23 45 67 89"), ("+49 3012 3456 7890", "3012-3456-7890")])
def test_numbers_in_short_groups_are_found_again(weights, number, again):
    text = f"Call {number} now. {prose(1, 50)} Or try {again} later, 23 times."
    found = field_spans(text, base_spans(text), weights)
    assert [text[s:e] for _, s, e in found] == [again]


def test_every_repeat_is_found_however_far_away(weights):
    text = "Call +49 (0)30 555-0199 now." + f" {prose(2, 20)} Again: 030/5550199 is it." * 60
    assert len(field_spans(text, base_spans(text), weights)) == 60


def test_redaction_leaves_clean_texts_alone(spark, weights):
    texts = ["Mail ann@example.org or 10.1.2.3!", "In 1999, 25 of 300 houses (8.3%) stood @ the river.", prose(1, 300), None, ""]
    found = [r[0] for r in documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).orderBy("doc_id").select(redacted(F.col("text"), weights)).collect()]
    assert found == ["Mail [email] or [ip]!", *texts[1:]]


def test_odd_rows_and_empty_tables(spark, weights):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    assert rows.select(find_personal_data(F.col("text"), weights).alias("s")).where("s is null").count() == 0
    unread = learn_from(rows.limit(0))
    assert rows.select(find_personal_data(F.lit("a@b.cd"), unread)).first()[0][0]["kind"] == "email"
