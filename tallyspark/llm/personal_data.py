"""Personal data: patterns, and a skip-chain conditional random field that keeps labels consistent.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The field then labels
every token with a digit or an @ sign. Besides neighbours, it links each token with a similar one
that a pattern found, wherever in the document that is, or else with the last similar one. So a
number found in one place is also found where it is written differently. Loopy belief propagation passes the evidence along these links.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import fit_softmax, read_documents, sampled_texts, softmax

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is no personal data
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\s,;|<>\"]+")
TELLING = re.compile(r"[0-9@]")
GROUPS = re.compile(r"[0-9](?:[\x20()./-]{0,3}[0-9])*+")  # digits that may be one number
LEARN_FROM = 2000  # documents from which the field is learned
LEARN_LENGTH = 20_000  # characters of the longest of them
SURE = 0.8  # probability from which the field's own finds count
ROUNDS = 100  # of message passing, at most
SETTLED = 1e-3  # change of a message from which passing goes on
CERTAIN = 1e6  # score of a label that a pattern gave, more than any number of messages

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        last = at + 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            last = domain.end()
        at = text.find("@", last)
    return found


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then from left to right."""
    if not TELLING.search(text):
        return []
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _features(token: str, before: str) -> list[float]:
    digits = _digits(token)
    length = len(digits)
    return [1.0, "@" in token, token.count(".") == 3, "." in token, "-" in token, "(" in token or ")" in token,
            token.startswith("+"), length == len(token), length == 0, length < 4, 4 <= length < 7, 7 <= length < 10,
            10 <= length < 13, 13 <= length < 20, length >= 20, 13 <= length < 20 and passes_luhn(digits),
            any(c.isalpha() for c in token), before.endswith("+"), before[-1:].isdigit() or before[-1:] == ")"]


FEATURES = len(_features("1", ""))
Graph = tuple[np.ndarray, list[tuple[int, int]], list[tuple[int, int]], list[tuple[int, int]]]


def _keys(text: str, places: list[tuple[int, int]], spans: list[Span]) -> list[set[str]]:
    """What makes each token similar to others: its text, or its last 7 digits. Every token of a number
    written in groups has the last 7 digits of the whole number instead of its own short text."""
    numbers = sorted((s, e) for kind, s, e in spans if kind in ("card", "phone"))
    groups = [m.span() for m in GROUPS.finditer(text)]
    keys: list[set[str]] = []
    at = [0, 0]
    for start, end in places:
        token = text[start:end]
        digits = _digits(token)
        found = {digits[-7:]} if len(digits) >= 7 else set()
        for k, ranges in enumerate((numbers, groups)):
            while at[k] < len(ranges) and ranges[at[k]][1] <= start:
                at[k] += 1
            if at[k] < len(ranges) and ranges[at[k]][0] < end and ranges[at[k]][1] - ranges[at[k]][0] <= 40:
                whole = _digits(text[slice(*ranges[at[k]])])
                if 7 <= len(whole) <= 19:
                    found.add(whole[-7:])
        keys.append(found if found and len(digits) < 7 and "@" not in token else found | {token})
    return keys


def graph(text: str, known: list[Span]) -> Graph:
    """A document's field: features of its telling tokens, their places, links between adjacent
    tokens, and links from each token to a similar one in the ``known`` spans, or if there is none,
    to the last similar one."""
    rows, places, chain, skip, seen = [], [], [], [], {}
    for m in TOKEN.finditer(text) if TELLING.search(text) else ():
        if not TELLING.search(m[0]):
            continue
        token = m[0].rstrip(".!?:")
        i, start = len(rows), m.start()
        rows.append(_features(token, text[max(0, start - 2):start].rstrip()))
        if places and start - places[-1][1] <= 1:
            chain.append((i - 1, i))
        places.append((start, start + len(token)))
    given, keys = _labels(places, known), _keys(text, places, known)
    certain: dict[str, int] = {}
    for i in np.flatnonzero(given):
        for key in keys[i]:
            certain.setdefault(key, int(i))
    for i, similar in enumerate(keys):
        skip += sorted({(certain.get(key, seen.get(key)), i) for key in similar if certain.get(key, i) != i or key in seen} - {(i, i)})
        seen.update(dict.fromkeys(similar, i))
    return np.array(rows, float).reshape(-1, FEATURES), places, chain, skip


def _labels(places: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    labels = np.zeros(len(places), int)
    ordered = sorted((s, e, KINDS.index(k) + 1) for k, s, e in spans)
    at = 0
    for i, (start, end) in enumerate(places):
        while at < len(ordered) and ordered[at][1] <= start:
            at += 1
        if at < len(ordered) and ordered[at][0] < end:
            labels[i] = ordered[at][2]
    return labels


def _said_again(text: str, spans: list[Span], form: int) -> tuple[str, list[Span]]:
    """The text with its last phone or card number once more, in a form that the patterns miss.
    Phone numbers also come without their area code or in groups of two or four; card numbers stay whole."""
    numbers = [s for s in spans if s[0] in ("card", "phone")]
    if not numbers:
        return text, spans
    kind, start, end = numbers[-1]
    digits = _digits(text[start:end])
    grouped = lambda size, sign: sign.join(digits[max(0, i - size):i] for i in range(len(digits), 0, -size)[::-1])
    forms = (f"{digits[:-7]}.{digits[-7:]}", f"{digits[:-7]}/{digits[-7:]}", digits[-7:], f"00{digits[:2]} {digits[2:-7]} {digits[-7:]}",
             grouped(2, " "), grouped(2, "."), grouped(4, " "), grouped(4, "-"))
    again = forms[form % (len(forms) if kind == "phone" else 2)]
    return f"{text}\n{again}", [*spans, (kind, len(text) + 1, len(text) + 1 + len(again))]


def learn_field(texts: list[str]) -> np.ndarray:
    """Weights of the field by pseudo-likelihood: first the features', then those of the label
    before, after, and of similar tokens. Labels are what the patterns find, and a number of each
    text written once more in another way, from which the field learns what its links mean."""
    rows, wanted = [np.empty((0, FEATURES + 3 * LABELS))], [np.empty(0, int)]
    for form, text in enumerate(texts):
        known = base_spans(text)
        text, spans = _said_again(text, known, form)
        features, places, chain, skip = graph(text, known)
        labels = _labels(places, spans)
        near = np.zeros((3, len(labels), LABELS))
        for a, b in chain:
            near[0, b, labels[a]] = near[1, a, labels[b]] = 1
        for a, b in skip:
            near[2, b, labels[a]] = near[2, a, labels[b]] = 1
        rows.append(np.hstack((features, *near)))
        wanted.append(labels)
    return fit_softmax(np.vstack(rows), np.concatenate(wanted), LABELS, ridge=1e-4, steps=2000)


def believe(field: Graph, weights: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Probabilities of each token's labels, by loopy belief propagation over all links at once.
    ``known`` has the labels that patterns gave, which are taken as certain, and 0 elsewhere."""
    features, _, chain, skip = field
    own = features @ weights[:FEATURES] + CERTAIN * np.eye(LABELS)[known] * (known > 0)[:, None]
    before, after, alike = weights[FEATURES:].reshape(3, LABELS, LABELS)
    links = np.array([*chain, *skip], int).reshape(-1, 2)
    pair = np.concatenate((np.tile((before + after.T) / 2, (len(chain), 1, 1)),
                           np.tile((alike + alike.T) / 2, (len(skip), 1, 1)))).reshape(-1, LABELS, LABELS)
    source, target = np.concatenate((links, links[:, ::-1])).T
    pair = np.concatenate((pair, pair.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(links))  # the same link's other direction
    messages = np.zeros((len(source), LABELS))
    belief = own - own.max(1, keepdims=True)
    for _ in range(ROUNDS if len(source) else 0):
        sent = np.log(np.exp((belief[source] - messages[back])[:, :, None] + pair - 30).sum(1) + 1e-300)
        change = (sent - sent.max(1, keepdims=True) - messages) / 2
        messages = messages + change
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief -= belief.max(1, keepdims=True)
        if np.abs(change).max() < SETTLED:
            break
    return softmax(belief)


def field_spans(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """Personal data that the field finds outside the ``known`` spans. Adjacent tokens of one kind are one span.
    Four groups of a longer dotted number look like an IP address; the field judges the whole number."""
    known = [s for s in known if s[0] != "ip" or not re.match(r"\.[0-9]", text[s[2]:s[2] + 2])]
    field = graph(text, known)
    places = field[1]
    given = _labels(places, known)
    if given.all():
        return []
    chances = believe(field, weights, given)
    labels = np.where(chances.max(1) >= SURE, chances.argmax(1), 0) * (given == 0)
    adjacent = {b for _, b in field[2]}
    found: list[Span] = []
    for i in np.flatnonzero(labels):
        kind = KINDS[labels[i] - 1]
        if found and i in adjacent and labels[i - 1] == labels[i]:
            found[-1] = (kind, found[-1][1], places[i][1])
        else:
            found.append((kind, *places[i]))
    return found


def learn_from(documents: DataFrame) -> np.ndarray:
    """The field's weights, learned from at most 2000 different documents with digits or an @ sign, of up to
    20,000 characters each, chosen by a hash of their text. With no such document, all are 0."""
    sample = documents.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= LEARN_LENGTH)).select("text")
    return learn_field(sampled_texts(sample, "text", LEARN_FROM))


def find_personal_data(text: Column, weights: np.ndarray) -> Column:
    """Array of (kind, start, end, base) of a text column, by kind and then start; ``base`` tells the
    patterns' finds from the field's. Positions count code points, ends are exclusive. Null and
    empty texts have none."""

    def spans(text: str | None) -> list[tuple[str, int, int, bool]]:
        base = base_spans(text or "")
        found = [(*s, True) for s in base] + [(*s, False) for s in field_spans(text or "", base, weights)]
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,base:boolean>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([spans(t) for t in texts])

    return scan(text)


def redacted(text: Column, weights: np.ndarray) -> Column:
    """The text with all personal data replaced by its kind in brackets, such as ``[email]``. Null stays null."""

    def redact(text: str | None) -> str | None:
        base = base_spans(text or "")
        kept, last = [], 0
        for kind, start, end in sorted(base + field_spans(text or "", base, weights), key=lambda s: (s[1], -s[2])):
            if start >= last:
                kept += [text[last:start], f"[{kind}]"]
            last = max(last, end)
        return "".join((*kept, text[last:])) if kept else text

    @F.pandas_udf("string")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return scan(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: what the patterns find, counted and digested, and all spans."""
    documents = read_documents(spark, data_dir)
    rows = documents.select("doc_id", find_personal_data(F.col("text"), learn_from(documents)).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                       joined(F.col("found")).alias("spans"),
                       F.size(F.filter("found", lambda s: ~s["base"])).cast("long").alias("n_added"))
