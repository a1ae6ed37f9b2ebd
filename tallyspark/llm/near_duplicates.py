"""Near-duplicate documents by DartMinHash signatures and a banded join.

A document is a weighted set: its five-word shingles, each weighing as often as it occurs. Every
unit of weight is a region at which hashed darts are thrown, the same for all documents. Each
of a signature's coordinates keeps the earliest dart that hits it, so two signatures agree in a
coordinate with a probability equal to the weighted Jaccard similarity. Documents that agree in
a whole band meet, and an exact comparison of their shingles decides.

Where many texts meet, all are first compared with one leader. What that leaves apart is split by
further coordinates into smaller groups, until a group is one class or small enough to compare all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, free_name, read_documents, temporary_steps

Store = Callable[[DataFrame], DataFrame]  # stores an intermediate result and reads it back

SHINGLE = 5
SIMILAR = 0.8
BANDS = 25
ROWS = 5  # coordinates in a band
SKETCH = 1000  # further coordinates, one byte each, of texts that the leaders leave apart
MARGIN = 0.05  # four standard deviations of the similarity that two sketches estimate
FEW = 300_000  # pairs of two classes in a group whose sketches are all compared, a tenth of a second's work
HELD = 10_000  # texts in such a group, so that their sketches take 10 MB
TIGHT = 64  # groups by sketch of each text that meets many others
SPLITS = 16  # ways in which a larger group is split; similar texts stay together in 1.7 of them or more
DEEPER = 10  # coordinates that texts of a split group have in common
WORD = re.compile(r"\w+")
MEMBERS = "bit_xor(xxhash64(key)) as members"  # stands for the set of texts in a group
#: Edges of the time layers in which darts are thrown: fine ones first, for large documents.
EDGES = np.concatenate(([0.0], 2.0 ** np.arange(-10, 0), np.arange(1.0, 4097.0)))


def _mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of a 64-bit hash: every input bit changes half of the output's."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct five-word shingles, ascending, and how often each occurs.
    Case and punctuation don't count. A text of one to four words is one shingle."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(SHINGLE, len(words))
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = _mix(joined + hashed[i:len(hashed) - size + 1 + i] + np.uint64(i + 1))
    return np.unique(joined, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of shingles; 0 if either is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / max(1, a[1].sum() + b[1].sum() - common))


def signature(weighted: tuple[np.ndarray, np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """For each of ``size`` coordinates, the hash of the earliest dart that hits the set."""
    elements, weights = weighted
    ends = np.cumsum(weights)
    unit = np.arange(ends[-1]) - np.repeat(ends - weights, weights)
    regions = _mix(np.repeat(elements, weights) + _mix(unit.astype(np.uint64)))
    times, darts = np.full(size, np.inf), np.zeros(size, np.uint64)
    enough = size * (np.log(size) + 2) / len(regions)  # until then darts hit most coordinates
    done = 0
    while np.isinf(times).any() and done < len(EDGES) - 1:
        upto = min(max(np.searchsorted(EDGES, enough), done + 1), len(EDGES) - 1)
        for layers in np.array_split(np.arange(done, upto), max(1, (upto - done) * len(regions) // 1_000_000)):
            wide = np.diff(EDGES)[layers]
            thrown = _mix(regions[None, :] ^ _mix(layers.astype(np.uint64) + np.uint64(1 << 32))[:, None])
            layer, region = np.nonzero(thrown >> np.uint64(11) < (wide * 2.0**53).astype(np.uint64)[:, None])
            dart = _mix(thrown[layer, region] + np.uint64(1))
            place = _mix(dart).astype(np.float64) / 2.0**64
            time, hit = EDGES[layers][layer] + wide[layer] * place, (dart % np.uint64(size)).astype(np.int64)
            order = np.lexsort((time, hit))
            hit, first = np.unique(hit[order], return_index=True)
            time, dart = time[order][first], dart[order][first]
            earlier = time < times[hit]
            times[hit[earlier]], darts[hit[earlier]] = time[earlier], dart[earlier]
        done, enough = upto, 2 * enough
    return darts


def buckets(weighted: tuple[np.ndarray, np.ndarray]) -> list[int]:
    """Hashes under which similar documents meet: one for each band, and one for each two
    neighbouring bands, which keeps texts that share a common passage apart."""
    if not len(weighted[0]):
        return []
    bands = signature(weighted).reshape(BANDS, ROWS)
    narrow = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        narrow = _mix(narrow + column)
    return np.concatenate((narrow, _mix(narrow + _mix(np.roll(narrow, 1))))).view(np.int64).tolist()


def _buckets(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([buckets(shingles(t)) for t in texts])
    return sign(text)


def sketch(text: str | None) -> bytes:
    """A byte of each of 1000 coordinates that are independent of the buckets' ones."""
    elements, weights = shingles(text)
    return (signature((_mix(elements + np.uint64(1)), weights), SKETCH) >> np.uint64(40)).astype(np.uint8).tobytes()


def _sketch(text: Column) -> Column:
    @F.pandas_udf("binary")
    def draw(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t) for t in texts], dtype=object)
    return draw(text)


def _agreeing(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the sketches in each row agree in so many coordinates that their texts may be similar."""
    return (a == b).sum(1, dtype=np.uint16) >= SKETCH * (threshold - MARGIN)


def _unpacked(sketches: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH)


def _split(bucket: Column, drawn: Column) -> Column:
    """The smaller groups of a text in a group; the group's hash chooses the coordinates."""
    @F.pandas_udf("array<long>")
    def split(buckets: pd.Series, sketches: pd.Series) -> pd.Series:
        group = buckets.to_numpy(np.int64).view(np.uint64)[:, None]
        chosen = (_mix(group + np.arange(SPLITS * DEEPER, dtype=np.uint64)) % np.uint64(SKETCH)).astype(np.int64)
        values = np.take_along_axis(_unpacked(sketches), chosen, 1).reshape(-1, SPLITS, DEEPER)
        smaller = _mix(group ^ _mix(np.arange(1, SPLITS + 1, dtype=np.uint64)))
        for i in range(DEEPER):
            smaller = _mix(smaller + values[:, :, i])
        return pd.Series(list(smaller.view(np.int64)))
    return split(bucket, drawn)


def _tight_groups(drawn: Column) -> Column:
    """Groups of texts that agree in ten coordinates of their sketches. Texts that are 80 % alike share
    one of the 64 groups with a probability above 99.9 %."""
    @F.pandas_udf("array<long>")
    def group(sketches: pd.Series) -> pd.Series:
        values = _unpacked(sketches)[:, :TIGHT * DEEPER].reshape(-1, TIGHT, DEEPER)
        groups = np.tile(_mix(np.arange(1, TIGHT + 1, dtype=np.uint64)), (len(values), 1))
        for i in range(DEEPER):
            groups = _mix(groups + values[:, :, i])
        return pd.Series(list(groups.view(np.int64)))
    return group(drawn)


def _alike_in_groups(threshold: float):
    """Pairs of one group but of two classes whose sketches are alike. Rows come ordered by group, each with
    all groups of its text: a pair that meets in several is given by the first of them only."""
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        sketches, keys, meets = _unpacked(rows["sketch"]), rows["key"].to_numpy(), [frozenset(b) for b in rows["buckets"]]
        labels, groups = pd.factorize(rows["label"])[0], rows["bucket"].to_numpy()
        edges = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist() + [len(groups)]
        for start, end in zip(edges, edges[1:]):
            own = labels[start:end]
            largest = own == np.bincount(own).argmax()  # this class is met by all others
            for i in np.flatnonzero(~largest):
                new = (own != own[i]) & (largest | (np.arange(end - start) > i))
                near = start + np.flatnonzero(new & _agreeing(sketches[start:end], sketches[start + i], threshold))
                found += [(keys[start + i], keys[j]) for j in near if min(meets[start + i] & meets[j]) == groups[start]]
        return pd.DataFrame(found, columns=["key", "leader"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last group may go on in the next batch
        for batch in batches:
            rows = batch if held is None else pd.concat((held, batch), ignore_index=True)
            last = rows["bucket"] == rows["bucket"].iloc[-1]
            held = rows[last]
            if not last.all():
                yield pairs(rows[~last])
        if held is not None:
            yield pairs(held)
    return run


def _alike(a: Column, b: Column, threshold: float) -> Column:
    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_agreeing(_unpacked(a), _unpacked(b), threshold))
    return compare(a, b)


def _compare(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=8)(shingles)  # rows of one leader come together
        for batch in batches:
            alike = [similarity(shingles(a), known(b)) >= threshold for a, b in zip(batch["text"], batch["leader_text"])]
            yield batch.loc[alike, ["key", "leader"]]
    return run


def _one_row_each(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """One of the ``documents`` for each (key, first_id) of ``wanted``, found by its id. The key is
    the last column."""
    key, first = free_name(documents, "key"), free_name(documents, "first_id")
    wanted = wanted.select(F.col("first_id").alias(first), F.col("key").alias(key))
    found = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col(first)) & (text_key() == F.col(key)))
    return found.dropDuplicates([first, key]).drop(first)


def text_key() -> Column:
    """What stands for a whole text: its MD5. A null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit(""))))


def _components(links: DataFrame, store: Store) -> DataFrame:
    """(key, label) of every linked key, where label is the smallest key it is connected with.

    Each step takes the smallest label among the neighbours, then that label's own label."""
    both = store(links.select("key", "leader").union(links.select("leader", "key")).distinct())
    labels = store(both.groupBy("key").agg(F.min(F.least("key", "leader")).alias("label")))
    while True:
        near = both.join(labels.select(F.col("key").alias("leader"), "label"), "leader").groupBy("key").agg(
            F.min("label").alias("near"))
        lower = store(labels.join(near, "key").select("key", "label", F.least("label", "near").alias("lower")))
        jump = lower.select(F.col("key").alias("lower"), F.col("lower").alias("jump"))
        moved = store(lower.join(jump, "lower").select("key", F.col("jump").alias("label"), F.col("label").alias("old")))
        labels = moved.select("key", "label")
        if moved.where("label != old").isEmpty():
            return labels


def _different(groups: DataFrame) -> DataFrame:
    """One of the ``groups`` (bucket, members, ...) for each set of members, and how many ``times`` it comes."""
    return groups.groupBy("members").agg(
        F.min(F.struct("bucket", *(c for c in groups.columns if c != "bucket"))).alias("one"), F.count(F.lit(1)).alias("times")).select(
        "one.*", "times").drop("members")


def _pairs(met: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """(key, leader) of all texts that meet in a bucket, and (key, bucket) of the same texts. A bucket's
    leader is the text that meets the most others in all its buckets: of many variants of one text,
    that is the one they vary."""
    shared = _different(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts"), F.expr(MEMBERS)).where("texts > 1"))
    company = store(met.join(shared, "bucket")).groupBy("key").agg(
        F.sum(F.col("texts") * F.col("times")).alias("company"), F.collect_list("bucket").alias("buckets"))
    met = store(company.select("key", "company", F.explode("buckets").alias("bucket")))
    leaders = met.groupBy("bucket").agg(F.max(F.struct("company", "key")).alias("leader"))
    pairs = met.join(leaders.select("bucket", F.col("leader.key").alias("leader")), "bucket")
    return store(pairs.where("key != leader").select("key", "leader").distinct()), met.select("key", "bucket")


def _links(pairs: DataFrame, bodies: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Those of the ``pairs`` (key, leader) whose texts are similar."""
    compared = pairs.join(bodies, "key").join(
        bodies.select(F.col("key").alias("leader"), F.col("text").alias("leader_text")), "leader")
    return store(compared.mapInPandas(_compare(threshold), "key binary, leader binary"))


def _joined_classes(labels: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """``labels`` after further ``links``. Only classes that these connect are looked at again."""
    label_of = lambda name: labels.select(F.col("key").alias(name), F.col("label").alias(f"{name}_label"))
    ends = links.join(label_of("key"), "key", "left").join(label_of("leader"), "leader", "left").select(
        "key", "leader", F.coalesce("key_label", "key").alias("key_label"), F.coalesce("leader_label", "leader").alias("leader_label"))
    ends = store(ends)
    merged = _components(ends.select(F.col("key_label").alias("key"), F.col("leader_label").alias("leader")), store)
    new = ends.select("key", F.col("key_label").alias("label")).union(ends.select("leader", "leader_label")).distinct()
    known = labels.union(new.join(labels, "key", "left_anti"))
    moved = merged.select(F.col("key").alias("label"), F.col("label").alias("lower"))
    return store(known.join(moved, "label", "left").select("key", F.coalesce("lower", "label").alias("label")))


def _connected(groups: DataFrame, links: DataFrame, bodies: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Labels of all texts connected by ``links`` or by similarities within ``groups`` (key, bucket).

    Groups of one class are done. Where few pairs are left between classes, all are compared. Texts of
    other groups meet anew in tighter groups, by sketch; where these are too large as well, all are
    compared with one leader, and the group is split in several ways. Sketches tell which pairs are
    worth an exact comparison."""
    sketches, labels, done = None, _components(links, store), None
    while True:
        labelled = groups.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
        classes = labelled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("texts"), F.expr(MEMBERS), F.max_by(
            "key", F.xxhash64("key", "bucket")).alias("leader"))
        mixed = _different(classes.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("classes"), F.sum("texts").alias("texts"), F.max("texts").alias("largest"),
            F.bit_xor("members").alias("members"), F.max("leader").alias("leader")).where("classes > 1"))
        mixed = mixed.select("bucket", "leader", (
            ((F.col("texts") - F.col("largest")) * F.col("texts") <= 2 * FEW) & (F.col("texts") <= HELD)).alias("few"))
        groups = store(labelled.join(mixed, "bucket"))
        if groups.isEmpty():
            return labels
        first = sketches is None
        if first:
            sketches = store(bodies.join(groups.select("key").distinct(), "key").select("key", _sketch(F.col("text")).alias("sketch")))
        few, many = groups.where("few"), groups.where("not few")
        near = few.groupBy("key", "label").agg(F.collect_list("bucket").alias("buckets")).join(sketches, "key")
        near = near.withColumn("bucket", F.explode("buckets")).repartition("bucket").sortWithinPartitions("bucket")
        pairs = near.mapInPandas(_alike_in_groups(threshold), "key binary, leader binary")
        if not first:
            led = many.where("key != leader").select("key", "leader").distinct().join(sketches, "key").join(
                sketches.select(F.col("key").alias("leader"), F.col("sketch").alias("leader_sketch")), "leader")
            pairs = pairs.union(led.where(_alike(F.col("sketch"), F.col("leader_sketch"), threshold)).select("key", "leader"))
        pairs = pairs.select(F.least("key", "leader").alias("key"), F.greatest("key", "leader").alias("leader")).distinct()
        pairs = store(pairs.join(done, ["key", "leader"], "left_anti") if done is not None else pairs)
        done = done.union(pairs) if done is not None else pairs
        more = _links(pairs, bodies, threshold, store)
        if not more.isEmpty():
            labels = _joined_classes(labels, more, store)
        if many.isEmpty():
            return labels
        groups = many.select("key").distinct().join(sketches, "key").select(
            "key", F.explode(_tight_groups(F.col("sketch"))).alias("bucket")) if first else many.join(sketches, "key").select(
            "key", F.explode(_split(F.col("bucket"), F.col("sketch"))).alias("bucket"))


def text_classes(documents: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """(key, first_id, class_id, class_key) of each distinct text: texts connected by similarities of
    at least ``threshold`` are one class, named by its smallest doc_id.

    Texts that meet in a bucket are compared with its leader, and those of different classes then in
    ever smaller groups, never all pairs of a large bucket. Texts without words are alike only if equal.
    """
    with temporary_steps(documents.sparkSession) as store:
        texts = store(documents.select("doc_id", text_key().alias("key"), _buckets(F.col("text")).alias("buckets")).groupBy(
            "key").agg(F.min("doc_id").alias("first_id"), F.any_value("buckets").alias("buckets")))
        pairs, groups = _pairs(texts.select("key", F.explode("buckets").alias("bucket")), store)
        linked = pairs.select("key").union(pairs.select("leader")).distinct().join(texts.select("key", "first_id"), "key")
        bodies = store(_one_row_each(documents.select("doc_id", "text"), linked).drop("doc_id"))
        labels = _connected(groups, _links(pairs, bodies, threshold, store), bodies, threshold, store)
        labelled = texts.select("key", "first_id").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
        named = labelled.groupBy("label").agg(F.min_by(F.struct("first_id", "key"), F.struct(
            F.col("first_id").isNull(), "first_id", "key")).alias("first"))
        return checkpointed(labelled.join(named, "label").select(
            "key", "first_id", F.col("first.first_id").alias("class_id"), F.col("first.key").alias("class_key")))


def near_duplicate_classes(documents: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """(doc_id, class_id) of every row: documents with equal class_id are near duplicates.

    Null texts count as empty; all empty texts are copies of each other. Repeated rows are
    repeated in the result. class_id is null only if all ids of a class are. Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = documents.select("doc_id", text_key().alias("key"))
    return rows.join(text_classes(documents, threshold).select("key", "class_id"), "key").select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest doc_id."""
    found = _one_row_each(documents, text_classes(documents, threshold).where("key = class_key"))
    return found.drop(found.columns[-1])


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir))
