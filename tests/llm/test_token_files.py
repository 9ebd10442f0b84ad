"""Token files: what is read back equals the library's own encoding of whole texts, in order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedyard.llm import token_files

# Made up for the test: nulls, repeated ids, unusual white space, control strings, composed letters.
TEXTS = [(3, "Hello, World's end x y\x1cz"), (1, None), (2, ""), (5, "é café 가 ΑΣ Σ"),
         (4, "<|endoftext|> a<|startoftext|>b"), (None, "no id"), (7, "long " * 9000), (7, "again"), (7, "again")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, scratch, name):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    rows = [(r.doc_id + 10, r.text) for r in docs.collect()] + TEXTS
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    index = token_files.write_token_files(table, token_files.tokenizer_file(name), scratch, length=64)
    got = sorted(map(tuple, token_files.read_token_files(index).collect()), key=lambda r: r[1])

    tokenizer = Tokenizer.from_str(token_files.tokenizer_file(name))
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string, at long")
    index = token_files.write_token_files(empty, token_files.tokenizer_file(), scratch)
    assert token_files.read_token_files(index).count() == 0


def test_sequences_have_masks_and_equal_lengths(scratch):
    writer = token_files.SequenceWriter(f"{scratch}/x.arrow", np.dtype("<u2"), 8)
    for n in (5, 3000, 6):
        writer.add(np.arange(n, dtype="<u2"))
    writer.close()
    reader = token_files.SequenceReader(f"{scratch}/x.arrow")
    table = reader.file.read_all()
    mask = table["mask"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    assert len(mask) % 8 == 0 and mask.sum() == 3011 and mask[:3011].all()
    assert (reader[5:3005] == np.arange(3000)).all() and (reader[3005:3011] == np.arange(6)).all()
