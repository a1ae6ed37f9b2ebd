"""Group spelling variants: words that one edit turns into each other, by k-d trees of letter counts.

One edit changes a word's letter counts little: a replaced letter raises one count and lowers
another, an inserted one raises one. So the words near a word lie in a small box around its
counts, and a k-d tree over the words of each length finds them: branches that the box does not
reach are left out, and the order of letters is compared for the words of the leaves.

The tops of the trees are cut from a sample and divide all words into cells of bounded size. A
word visits each cell that its box reaches, and each cell is searched in a task of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, read_documents, temporary_steps

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHORTEST = 5
FEWEST = 3  # occurrences of a word
DROPPED = 97  # one in so many words loses a letter
COUNTERS = 32  # letter counts; letters whose code points differ by a multiple of 32 share one
CELL = 20_000  # words that a task holds, on average
SAMPLE = 1000  # words of each length that the tops of the trees are cut from
LONGEST = 64  # letters of a word whose tree is cut; longer words are few and lie in one cell for each length
LEAF = 12
HELD = 500_000  # distinct words that a task counts before it passes them on

Tree = tuple | None  # (letter, count, tree below it, tree from it on)


def spoiled(word: str, doc_id: str) -> str:
    """The word, or for one in 97 words of a document, the word without one letter."""
    drawn = zlib.crc32(f"{doc_id}:{word}".encode())
    at = drawn % len(word)
    return word if drawn % DROPPED else word[:at] + word[at + 1:]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counted: Counter[str] = Counter()
    frame = lambda: pd.DataFrame({"word": pd.Series(list(counted), dtype=object), "n": pd.Series(list(counted.values()), dtype=int)})
    for batch in batches:
        for doc_id, text in zip(batch["id"], batch["text"]):
            own: Counter[str] = Counter()
            for run, n in Counter(RUN.findall(text or "")).items():
                own[run.lower() if run.isascii() else run.translate(LOWER)] += n
            for run, n in own.items():
                word = spoiled(run, doc_id)
                if len(word) >= SHORTEST:
                    counted[word] += n
            if len(counted) > HELD:
                yield frame()
                counted.clear()
    yield frame()


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of all words of five or more letters that occur three times or more."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInPandas(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, all of which fit a byte."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(letters), COUNTERS), np.int16)
    for column in letters.T:
        counts[np.arange(len(letters)), column % COUNTERS] += 1
    return counts


def _halves(counts: np.ndarray) -> tuple[int, int] | None:
    """Letter and count that part the words most evenly; None if all counts are equal."""
    best = None
    for count in range(1, int(counts.max(initial=0)) + 1):
        upper = (counts >= count).sum(0)
        even = np.minimum(upper, len(counts) - upper)
        letter = int(even.argmax())
        if even[letter] and (best is None or even[letter] > best[0]):
            best = int(even[letter]), letter, count
    return best and best[1:]


def _cut(counts: np.ndarray, words: float) -> Tree:
    """The top of a k-d tree of ``words`` words, of which ``counts`` is a sample."""
    halves = _halves(counts) if words > CELL else None
    if halves is None:
        return None
    upper = counts[:, halves[0]] >= halves[1]
    share = words / len(counts)
    return *halves, _cut(counts[~upper], share * (~upper).sum()), _cut(counts[upper], share * upper.sum())


def _reached(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell of ``tree`` with the rows whose box reaches it: words with up to ``more`` letters
    added and up to ``fewer`` taken away."""
    low, high = np.zeros(COUNTERS, int), np.full(COUNTERS, 1 << 14)
    cell = 0
    left = [(tree, np.arange(len(counts)), low, high)]
    while left:
        node, rows, low, high = left.pop()
        if node is None:
            yield cell, rows
            cell += 1
            continue
        letter, count, below, above = node
        for branch, lo, hi in ((above, np.maximum(low, np.where(np.arange(COUNTERS) == letter, count, 0)), high),
                               (below, low, np.minimum(high, np.where(np.arange(COUNTERS) == letter, count - 1, 1 << 14)))):
            own = counts[rows]
            inside = (np.maximum(lo - own, 0).sum(1) <= more) & (np.maximum(own - hi, 0).sum(1) <= fewer)
            left.append((branch, rows[inside], lo, hi))


HOME, REPLACED, INSERTED = 0, 1, 2  # why a word is in a cell: it lives there, or as many or one letter fewer


def _visits(trees: dict[int, Tree]):
    """Each word once for its own cell and once for every cell that its box reaches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby(batch["word"].str.len()):
                counts = _letter_counts(_letters(words["word"].tolist(), length))
                home = np.empty(len(words), int)
                for cell, rows in _reached(trees.get(length), counts, 0, 0):
                    home[rows] = cell
                yield words.assign(length=length, cell=home, role=HOME)
                for role, more, fewer in ((REPLACED, 1, 1), (INSERTED, 1, 0)):
                    of = length + (role == INSERTED)
                    for cell, rows in _reached(trees.get(of), counts, more, fewer):
                        yield words.iloc[rows[home[rows] != cell] if role == REPLACED else rows].assign(length=of, cell=cell, role=role)
    return run


def _one_edit(shorter: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each of the first words becomes each of the second ones by one edit. The first have as
    many letters, or one fewer."""
    if shorter.shape[1] == words.shape[1]:
        return (shorter[:, None, :] != words[None, :, :]).sum(2) == 1
    same = np.ones((len(shorter), len(words), 1), bool)
    begins = np.append(shorter[:, None, :] == words[None, :, :-1], ~same, 2).argmin(2)
    ends = np.append((shorter[:, None, :] == words[None, :, 1:])[:, :, ::-1], ~same, 2).argmin(2)
    return begins + ends >= shorter.shape[1]


def _near(words: np.ndarray, askers: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(asker, word) numbers of all pairs that one edit parts, by a k-d tree over ``words``."""
    counts, asked = _letter_counts(words), _letter_counts(askers)
    left = [(np.arange(len(words)), np.arange(len(askers)))]
    while left:
        rows, asking = left.pop()
        if not len(rows) or not len(asking):
            continue
        own = asked[asking]
        here = counts[rows]
        inside = (np.maximum(here.min(0) - own, 0).sum(1) <= more) & (np.maximum(own - here.max(0), 0).sum(1) <= fewer)
        asking = asking[inside]
        halves = _halves(here) if len(rows) > LEAF else None
        if halves is None:
            for at in range(0, len(asking), 4096):  # equal counts can be many words
                for to in range(0, len(rows), 1024):
                    a, b = np.nonzero(_one_edit(askers[asking[at:at + 4096]], words[rows[to:to + 1024]]))
                    yield asking[at:at + 4096][a], rows[to:to + 1024][b]
        else:
            upper = here[:, halves[0]] >= halves[1]
            left += [(rows[upper], asking), (rows[~upper], asking)]


def _search(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell or visiting it: how many near words meet it here, and the most frequent one."""
    length = int(cell["length"].iloc[0])
    text, n = cell["word"].to_numpy(), cell["n"].to_numpy()
    role = cell["role"].to_numpy()
    home = np.flatnonzero(role == HOME)
    words = _letters(text[home].tolist(), length)
    word, near = [np.empty(0, int)], [np.empty(0, int)]
    for asking, size in ((np.flatnonzero(role != INSERTED), length), (np.flatnonzero(role == INSERTED), length - 1)):
        for a, b in _near(words, _letters(text[asking].tolist(), size), 1, length - size ^ 1) if len(asking) else ():
            word.append(asking[a])
            near.append(home[b])
            if size < length:  # the longer word meets the shorter one nowhere else
                word.append(home[b])
                near.append(asking[a])
    word, near = np.concatenate(word), np.concatenate(near)
    place = np.argsort(np.argsort(text))  # order of code points
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    found, first, met = np.unique(word, return_index=True, return_counts=True)
    return pd.DataFrame({"word": text[found], "n_near": met, "near": text[near[first]], "near_n": n[near[first]]})


def _near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are near each, and the most frequent of them."""
    length = F.length("word")
    by_length = Window.partitionBy("length").orderBy(F.xxhash64("word"), "word")
    short = words.where(length <= LONGEST).select("word", length.alias("length"))
    sizes = dict(map(tuple, short.groupBy("length").count().collect()))
    sample = short.withColumn("place", F.row_number().over(by_length)).where(F.col("place") <= SAMPLE).select("word", "length").toPandas()
    trees = {n: _cut(_letter_counts(_letters(part["word"].tolist(), n)), sizes[n]) for n, part in sample.groupby("length")}
    visits = words.mapInPandas(_visits(trees), "word string, n long, length int, cell int, role int")
    met = visits.groupBy("length", "cell").applyInPandas(_search, "word string, n_near long, near string, near_n long")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    Words are runs of Latin letters with A to Z in lower case, of which one in 97 loses a letter, as
    in careless writing. Those of five or more letters that occur three times or more count. A
    word's form is the most frequent word that one edit away, if it is at least twice as frequent;
    its root is where following forms ends. Null and empty texts have no words, a null doc_id counts
    as an empty one, repeated rows count each time, other columns are ignored, and an empty table
    gives an empty result."""
    with temporary_steps(documents.sparkSession) as store:
        words = store(count_words(documents))
        near = words.join(_near_words(words), "word", "left")
        frequent = F.col("near_n") >= 2 * F.col("n")
        formed = store(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")))
        roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
        while True:  # each step doubles the forms followed
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            moved = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
            roots = moved.select("word", "root")
            if moved.where("moved").isEmpty():
                break
        return checkpointed(formed.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(read_documents(spark, data_dir))
