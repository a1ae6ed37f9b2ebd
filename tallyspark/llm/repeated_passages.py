"""Remove passages that an earlier document already has, by hashes of sampled strings.

Every string of 50 bytes is a window of the text. Sorting the suffixes at all windows would need
many times the input in disk, so only sampled places are named: of each window, the place
where a 20-byte string has the smallest hash. Equal windows have it at the same place, so they
meet under its name. A sampled suffix stands for the run of windows that share it:

- If all suffixes of one name agree in all that their runs cover, their common prefix settles
  every window of the runs: those of the first document stay, the others are repeats.
- If they differ, the runs are cut into shorter ones and the step is repeated on them, down to
  single windows.

Suffix tuples are sorted in shards by Spark's external shuffle; texts stay where they are, in
buckets, and only names, contexts and first documents travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, read_documents, stored_by

WINDOW = 50
SAMPLE = 20  # bytes of the string that names a window
RUN = WINDOW - SAMPLE + 1  # windows that can share a name
LEVELS = (RUN, 8, 1)  # longest runs of each step
BUCKET_BYTES = 8_000_000  # text that a task holds at once
CHUNK = 1 << 18
NAME = ~np.uint64(0xFFFF)  # names and contexts keep 48 bits each
VARIOUS, COVERED, OPEN = np.uint64(1), np.uint64(2), np.uint64(3)

ENTRIES = "shard long, bucket long, names binary, contexts binary, firsts binary"
MARKS = "bucket long, level int, names binary"
RESULT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _sample_hash(words: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hash of the 20 bytes from each place; ``words`` has the 8 bytes from every place."""
    shifted = (lambda n: words[at + n]) if isinstance(at, np.ndarray) else (lambda n: words[at.start + n:at.stop + n])
    head = _mix(shifted(0) * np.uint64(0x9E3779B97F4A7C15) + shifted(8))
    return _mix(head * np.uint64(0xBF58476D1CE4E5B9) + shifted(12))


def _span_hash(words: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of strings of 20 to 80 bytes, by four samples that cover them. Each ``seed`` gives another hash."""
    hashed = length.astype(np.uint64) + np.uint64(seed << 32)
    for i in range(4):
        hashed = _mix(hashed * np.uint64(0x9E3779B97F4A7C15) + _sample_hash(words, start + np.minimum(i * SAMPLE, length - SAMPLE)))
    return hashed


class Bucket:
    """The texts of a bucket, end to end, ordered by doc_id, and the state of their windows."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("doc_id", kind="stable")
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [unpack(t) for t in rows["packed"]]
        self.ids = rows["doc_id"]
        order = rows["doc_id"].fillna(np.iinfo(np.int64).min).astype(np.int64).to_numpy()
        self.first_ids, self.rank = np.unique(order, return_inverse=True)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = np.append(0, self.ends[:-1])
        self.data = np.frombuffer(b"".join((*texts, bytes(128))), np.uint8)
        self.words = np.ndarray(len(self.data) - 7, np.uint64, self.data, strides=(1,))
        self.repeats: list[tuple[np.ndarray, np.ndarray]] = []
        runs = [np.empty((3, 0), np.int64), *self._runs(self._whole())]
        self.low, self.high, self.anchor = np.concatenate(runs, axis=1)

    def _whole(self) -> np.ndarray:
        """Whether the window at each place ends within its text."""
        whole = np.ones(int(self.ends[-1]), bool)
        last = self.ends[:, None] - np.arange(1, WINDOW)
        whole[last[last >= self.starts[:, None]]] = False
        return whole

    def _runs(self, whole: np.ndarray) -> Iterator[np.ndarray]:
        """First window, last window and sampled place of all runs."""
        total = int(self.ends[-1])
        for at in range(0, total, CHUNK):
            upto = min(at + CHUNK, total)
            least = _sample_hash(self.words, slice(at, upto + RUN - 1)) & ~np.uint64((1 << 20) - 1)
            least |= np.arange(len(least), dtype=np.uint64)
            for step in (1, 2, 4, 8, RUN - 16):
                least = np.minimum(least[:-step], least[step:])
            place = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
            inside = whole[at:upto]
            new = np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]))
            low = np.flatnonzero(new)
            high = np.append(low[1:], upto - at) - 1
            yield np.stack((low, high, place[low]))[:, inside[low]] + at

    def names(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Name and context of each open run: what all windows of such a run share, and all it covers."""
        if level == 0:
            name = _sample_hash(self.words, self.anchor)
        else:
            size = LEVELS[level]
            block = (self.anchor - self.high) // size
            name = _span_hash(self.words, self.anchor - block * size, np.full(len(block), WINDOW - size + 1))
            name = _mix(name + block.astype(np.uint64))
        # Where a name is of a whole window, its context is the same string: only another hash tells more.
        covers = _span_hash(self.words, self.low, self.high - self.low + WINDOW, seed=1)
        return name & NAME, _mix(covers + (self.anchor - self.low).astype(np.uint64)) & NAME

    def groups(self, level: int) -> tuple[np.ndarray, ...]:
        """Distinct names of open runs; each run's name; by name the context (or VARIOUS) and first and last document."""
        name, context = self.names(level)
        order = np.argsort(name, kind="stable")  # runs are ordered by document
        begins = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1])[:len(name)])
        names, sizes = name[order[begins]], np.diff(np.append(begins, len(name)))
        of = np.empty(len(name), np.int64)
        of[order] = np.repeat(np.arange(len(names)), sizes)
        doc = self.rank[np.searchsorted(self.ends, self.low, side="right")]
        ends = begins + sizes - 1
        one = context[order[begins]]
        varied = np.zeros(len(names), bool)
        varied[of[context != one[of]]] = True
        return names, of, np.where(varied, VARIOUS, one), doc, doc[order[begins]], doc[order[ends]]

    def settle(self, level: int, marks: np.ndarray) -> None:
        """Take what the shards say of this step's names, note repeats and cut open runs for the next."""
        names, of, contexts, doc, first, last = self.groups(level)
        said = np.zeros(len(names), np.uint64)
        said[np.searchsorted(names, marks & NAME)] = marks & ~NAME
        opened = (said == OPEN) | ((contexts == VARIOUS) & (first != last))
        covered = ~opened[of] & ((said[of] == COVERED) | ((contexts[of] != VARIOUS) & (doc > first[of])))
        self.repeats.append((self.low[covered], self.high[covered] + WINDOW))
        if level + 1 < len(LEVELS):
            self._cut(opened[of], LEVELS[level + 1])

    def _cut(self, chosen: np.ndarray, size: int) -> None:
        low, high, anchor = self.low[chosen], self.high[chosen], self.anchor[chosen]
        nearest, farthest = (anchor - high) // size, (anchor - low) // size
        times = farthest - nearest + 1
        of = np.repeat(np.arange(len(low)), times)
        block = nearest[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
        self.anchor = anchor[of]
        self.low = np.maximum(low[of], self.anchor - block * size - size + 1)
        self.high = np.minimum(high[of], self.anchor - block * size)
        order = np.argsort(self.low, kind="stable")
        self.low, self.high, self.anchor = self.low[order], self.high[order], self.anchor[order]


def _planes(numbers: np.ndarray, skip: int = 0) -> bytes:
    """Numbers byte by byte, which compresses well; the lowest ``skip`` bytes are zero and left out."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, skip:].T).tobytes()


def _numbers(planes: bytes, skip: int = 0) -> np.ndarray:
    full = np.zeros((len(planes) // (8 - skip), 8), np.uint8)
    full[:, skip:] = np.frombuffer(planes, np.uint8).reshape(8 - skip, -1).T
    return full.view("<u8")[:, 0].astype(np.uint64)


def _bucket(rows: pd.DataFrame, marks: pd.DataFrame, levels: int) -> Bucket:
    bucket = Bucket(rows)
    for level in range(levels):
        names = [np.frombuffer(n, "<u8") for n in marks.loc[marks["level"] == level, "names"]]
        bucket.settle(level, np.concatenate(names or [np.empty(0, np.uint64)]).astype(np.uint64))
    return bucket


def _offer(level: int, shards: int):
    """Send each name of a bucket to its shard once, with its context and first document."""
    def run(rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=["shard", "bucket", "names", "contexts", "firsts"])
        bucket = _bucket(rows, marks, level)
        names, _, contexts, _, first, _ = bucket.groups(level)
        shard = ((names >> np.uint64(16)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        found, begins = np.unique(shard[order], return_index=True)
        parts = np.split(order, begins[1:]) if len(found) else []
        flagged = np.where(contexts == VARIOUS, np.uint64(0), contexts)
        return pd.DataFrame({
            "shard": found, "bucket": rows["bucket"].iloc[0],
            "names": [_planes(names[p], 2) for p in parts], "contexts": [_planes(flagged[p], 2) for p in parts],
            "firsts": [_planes(bucket.first_ids[first[p]].view(np.uint64)) for p in parts]})
    return run


def _settle(level: int):
    """Sort a shard's suffix tuples by name and tell each bucket which names are repeats or open."""
    def run(entries: pd.DataFrame) -> pd.DataFrame:
        names = [_numbers(n, 2) for n in entries["names"]]
        source = np.repeat(np.arange(len(names)), [len(n) for n in names])
        names = np.concatenate(names)
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        order = order[np.append(same, False) | np.append(False, same)]  # names of one bucket are settled there
        names = names[order]
        contexts = np.concatenate([_numbers(c, 2) for c in entries["contexts"]])[order]
        firsts = np.concatenate([_numbers(f).view(np.int64) for f in entries["firsts"]])[order]
        begins = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
        if not len(begins):
            return pd.DataFrame(columns=["bucket", "level", "names"])
        sizes = np.diff(np.append(begins, len(names)))
        opened = np.repeat((np.minimum.reduceat(contexts, begins) != np.maximum.reduceat(contexts, begins))
                           | (np.minimum.reduceat(contexts, begins) == 0), sizes)
        later = firsts > np.repeat(np.minimum.reduceat(firsts, begins), sizes)
        told = opened | later
        marks, source = (names | np.where(opened, OPEN, COVERED))[told], source[order][told]
        order = np.argsort(source, kind="stable")
        found, begins = np.unique(source[order], return_index=True)
        return pd.DataFrame({
            "bucket": entries["bucket"].to_numpy()[found], "level": level,
            "names": [marks[p].astype("<u8").tobytes() for p in np.split(order, begins[1:])] if len(found) else []})
    return run


def _remove(rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    if not len(rows):
        return pd.DataFrame(columns=["doc_id", "n_bytes", "removed", "kept"])
    bucket = _bucket(rows, marks, len(LEVELS))
    depth = np.zeros(len(bucket.data) + 1, np.int32)
    for starts, ends in bucket.repeats:
        np.add.at(depth, starts, 1)
        np.add.at(depth, ends, -1)
    covered = np.cumsum(depth) > 0
    out = []
    for doc_id, start, end in zip(bucket.ids, bucket.starts, bucket.ends):
        gone = covered[start:end]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).reshape(-1, 2)
        out.append((doc_id, end - start, [{"start": s, "end": e} for s, e in edges.tolist()], bucket.data[start:end][~gone].tobytes()))
    frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "removed", "kept"])
    return frame.astype({"doc_id": "Int64"})


def _packed(text: Column) -> Column:
    """UTF-8 bytes of a text column, compressed."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pd.Series([compress((t or "").encode("utf-8", "replace")) for t in texts])
    return pack(text)


def remove_repeated_passages(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove each byte that lies in a 50-byte string which a document with a smaller doc_id also has.

    Texts are taken as UTF-8 bytes; matches lie within one document on both sides, and are judged
    on the input. Returns doc_id, n_bytes, the removed spans (start and exclusive end, in bytes)
    and the kept bytes, one row for each input row. Null texts count as empty. Rows with equal
    doc_id don't count as earlier than each other; a null doc_id is earlier than all. Other
    columns are ignored; an empty table gives an empty result. ``bucket_bytes`` is how much text
    a task holds at once.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")
    texts = stored_by(documents.select(bucket, "doc_id", _packed(F.col("text")).alias("packed")), "bucket", "repeated_passages")
    marks = documents.sparkSession.createDataFrame([], MARKS)
    for level in range(len(LEVELS)):
        entries = texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInPandas(_offer(level, buckets), ENTRIES)
        marks = marks.union(checkpointed(entries.groupBy("shard").applyInPandas(_settle(level), MARKS)))
    return texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInPandas(_remove, RESULT)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
