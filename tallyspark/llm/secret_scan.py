"""Secret scans: patterns, and strings that a primed compressor finds new.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Beyond them, a
string near a word such as "password" or "key" is reported if zstandard cannot compress it:
its marginal size is the size of the surrounding text with it less the size without it, both
with a dictionary of common identifiers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import read_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|credential|api.?key|access.?key|private.?key|bearer|authoriz", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]+")
CANDIDATE_SIGN = re.compile(r"[A-Za-z0-9+/_=-]")
REACH = 80  # characters before a sensitive word in which a candidate may end, and after it in which one may start
AROUND = 200  # characters of context on each side
NOVEL = 0.75  # marginal bytes a character from which a string counts as incompressible
#: Identifiers and words that source code and settings are full of.
IDENTIFIERS = """
access_key account address algorithm api_key application argument array attribute authorization
background backend base64 boolean bucket buffer callback certificate character checksum class client
collection column command component config configuration connection connectionString const constructor
container content context controller cookie createElement credential database dataframe datetime default
dictionary directory document domain element encoding endpoint environment exception expression extension
external factory filename filter format function generator getElementById gradient handler hashlib header
hostname identifier implementation import include index initialize input instance integer interface
iterator javascript json keyword language length library listener localhost location manager message method
middleware module namespace network number object observable operator option output package parameter
password passphrase permission pipeline platform port prefix private_key privateKey process production
property protocol provider proxy public query queue random reference refresh_token register release
repository request require resource response return schema secret_key secretKey security sequence server
service session setting signature source static status storage string subscription system template
temporary thread timeout timestamp token transaction transform undefined update username utility validate
value variable version virtual warning webhook website window workspace 0123456789 abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""

Span = tuple[str, int, int]


@cache
def _compressor(identifiers: str) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_checksum=False, write_content_size=False)


def marginal_bytes(before: str, string: str, after: str, identifiers: str = IDENTIFIERS) -> int:
    """Compressed bytes that ``string`` adds to the text around it."""
    size = lambda text: len(_compressor(identifiers).compress(text.encode("utf-8", "replace")))
    return size(before + after + string) - size(before + after)


def base_spans(text: str) -> list[Span]:
    """What the three patterns find, each from left to right without overlaps."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings before and after each sensitive word, each once, from left to right."""
    seen = 0
    for word in SENSITIVE.finditer(text):
        start = max(seen, word.start() - REACH)
        while start > seen and CANDIDATE_SIGN.match(text, start - 1):
            start -= 1
        for m in CANDIDATE.finditer(text, start, max(start, word.start())):
            if not CANDIDATE.match(text, m.end()):  # else it is the name that the word is part of
                seen = m.end()
                yield m.span()
        for m in CANDIDATE.finditer(text, max(seen, word.end()), word.end() + REACH):
            seen = CANDIDATE.match(text, m.start()).end()
            yield m.start(), seen


def novel_spans(text: str, known: list[Span], identifiers: str = IDENTIFIERS) -> list[Span]:
    """Incompressible strings near a sensitive word that overlap none of the ``known`` spans.

    Only strings of 16 or more characters count."""
    found: list[Span] = []
    starts, ends = zip(*sorted((s, e) for _, s, e in known)) if known else ((), ())
    reached = list(accumulate(ends, max))  # the last end of each span and those that start before it
    for start, end in _candidates(text):
        earlier = bisect_left(starts, end)
        if end - start < 16 or earlier and reached[earlier - 1] > start:
            continue
        added = marginal_bytes(text[max(0, start - AROUND):start], text[start:end], text[end:end + AROUND], identifiers)
        if added >= NOVEL * (end - start):
            found.append(("novel", start, end))
    return found


def _by_place(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column, identifiers: str = IDENTIFIERS) -> Column:
    """Array of (kind, start, end) of a text column, by start and then kind; positions count code
    points and ends are exclusive. Null and empty texts have none. ``identifiers`` primes the
    compressor; give names from your own code base to have them count as known."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        def spans(text: str | None) -> list[Span]:
            base = base_spans(text or "")
            return _by_place(base + novel_spans(text or "", base, identifiers))
        return texts.map(spans, na_action=None)

    return scan(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of each pattern, a digest of what the patterns find, and
    all spans, those found by novelty included."""
    rows = read_documents(spark, data_dir).select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), count("novel"))
