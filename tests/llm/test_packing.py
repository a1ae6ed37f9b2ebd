import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.packing import pack, pack_documents, read_vocabulary

from .rows import documents, odd_rows, prose, with_clashing_columns


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_every_id_lies_in_one_piece_and_windows_are_full(spark, tokenizer):
    texts = {i: prose(i, (i * 37) % 700, "fr") for i in range(300)} | {500: prose(9, 9000), 501: None, 502: "", 503: "a <|endoftext|> b'll  \r\n\t 12345 😀 x "}
    found = pack_documents(documents(spark, [(i, t, None, None) for i, t in texts.items()]).coalesce(2), read_vocabulary()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for doc_id, text in texts.items():
        ids, at = tokenizer(text), 0
        for row in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(np.array(ids[row["start"]:at], "<u4").tobytes())
        assert at == len(ids)
    used = padded = 0
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= rows[0]["window"] <= 2048
        used, padded = used + at, padded + (at if at & (at - 1) == 0 else 2048)
    assert used >= 0.97 * padded
    assert {r["window"] for r in found} > {2048}


def test_pieces_of_any_sizes_fit():
    for sizes in ([], [1], [2048], [2049], [5000, 1, 1, 300], [255] * 30, list(range(1, 400))):
        seen = [0] * len(sizes)
        for window, pieces in pack(sizes):
            assert 0 < sum(length for *_, length in pieces) <= window
            for doc, _, length in pieces:
                seen[doc] += length
        assert seen == sizes


def test_odd_rows_and_empty_tables(spark, tokenizer):
    rows = with_clashing_columns(documents(spark, odd_rows()))
    found = pack_documents(rows, read_vocabulary()).collect()
    assert sum(r["length"] for r in found) == sum(len(tokenizer(r[1])) for r in odd_rows())
    assert pack_documents(rows.limit(0), read_vocabulary()).count() == 0
