"""Hierarchical packing of tokenized documents into windows of several lengths.

A document first fills whole windows of the longest length. What is left of it is routed to the
shortest window that holds it. Each window is then filled up with leftovers of shorter windows,
the largest that fits first; where none fits, one is cut. So windows are full, and only the last
window of a batch of documents has padding.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.common import read_documents

TIERS = (2048, 1024, 512, 256)  # window lengths, powers of two
END = 1  # id after each document
STEP = 8 * TIERS[0]  # tokens of one training step, whatever the window length
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")
#: Splits text as byte-level BPE vocabularies of this family expect.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

Piece = tuple[int, int, int]  # document's place in its batch, first id, number of ids


@cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from the JSON text of a ``tokenizers`` file. It gives the same ids
    as that library in a quarter of the time."""
    model = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(c): b for c, b in zip(printable + [256 + i for i in range(len(others))], printable + others)}
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def pack(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> Iterator[tuple[int, list[Piece]]]:
    """Windows (length, pieces) that hold every id of documents of these ``sizes`` once.

    A window's pieces fill it, but for the last window, which is of the longest length.
    """
    longest = tiers[0]
    left: list[tuple[int, int, int]] = []  # (ids, document, first id), ascending
    for doc, size in enumerate(sizes):
        for start in range(0, size - longest + 1, longest):
            yield longest, [(doc, start, longest)]
        if size % longest:
            insort(left, (size % longest, doc, size - size % longest))
    total = sum(size for size, _, _ in left)
    while left:
        size, doc, start = left.pop()
        window = min((t for t in tiers if t >= size), default=longest)
        if total < window:
            window = max((t for t in tiers if t <= total), default=longest)
        pieces, room = [], window
        while True:
            length = min(size, room)
            pieces.append((doc, start, length))
            room, total = room - length, total - length
            if size > length:
                insort(left, (size - length, doc, start + length))
            if not room or not left:
                break
            fitting = bisect_right(left, (room, len(sizes), 0))
            size, doc, start = left.pop(fitting - 1 if fitting else 0)
        yield window, pieces


def _packer(vocabulary: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, special = encoder(vocabulary), "all"
        sequence = TaskContext.get().partitionId() << 40
        steps = {tier: 0 for tier in TIERS}
        for batch in batches:
            ids = [np.append(tokenizer.encode_to_numpy(text or "", allowed_special=special), END).astype("<u4")
                   for text in batch["text"].where(batch["text"].notna(), None)]
            rows = []
            for window, pieces in pack([len(x) for x in ids]):
                group = (TaskContext.get().partitionId() * len(TIERS) + TIERS.index(window) << 40) + steps[window] // STEP
                steps[window] += window
                offset = 0
                for doc, start, length in pieces:
                    crc = zlib.crc32(ids[doc][start:start + length].tobytes())
                    rows.append((doc, start, length, crc, len(ids[doc]), sequence, offset, window, group))
                    offset += length
                sequence += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            out["doc_id"] = batch["doc_id"].array[out["doc_id"].to_numpy(int)]
            yield out
    return run


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Pack every whole text into windows of 2048, 1024, 512 or 256 ids.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer; it travels with the tasks. One
    row per piece: its document, first id, length and CRC-32, its window's number and length, its
    place there, and the step group, which holds as many tokens for every window length. Null
    texts count as empty and are one end id long. Repeated rows are packed each time, a null
    doc_id stays null, other columns are ignored, an empty table gives an empty result. Each
    input split is packed alone, so nothing is shuffled and a task that runs again gives the
    same windows.
    """
    return documents.select("doc_id", "text").mapInPandas(_packer(vocabulary), PIECES)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer's JSON text from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences."""
    return pack_documents(read_documents(spark, data_dir), read_vocabulary())
