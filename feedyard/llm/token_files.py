"""Token-ID output: documents are encoded and packed into equal-length sequences in Arrow IPC files.

Each file holds record batches of two fixed-size-list columns, ``ids`` and ``mask`` (false where the last
sequence is padded), so any sequence is found by arithmetic and read from a memory map without a
copy. Files follow the order of document ids: one file per partition of a range-partitioned table.

A task writes to a file name of its own and lists its documents in an index. Only the index of
a task that ended well is kept by Spark, so files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedyard.llm.text import chunks, read_corpus
from feedyard.session import stage, work_dir

END_ID = 1
SEQUENCE = 2048
BATCH_SEQUENCES = 256
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 8
CHUNK_BYTES = 8_000_000
INDEX_SCHEMA = "part long, file string, doc_id long, at long, n_tokens long"


def _file_system(uri: str):
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


class Encoder:
    """Encodes texts to ids of ``dtype``.

    If the tokenizer drops white space, a text's ids are those of its words, and words repeat: a chunk's distinct
    words are encoded once and their ids put in the words' places. Words of up to ``LONGEST_KNOWN`` characters, which
    come again most, are remembered for the next chunks. Signs behind a word are words of their own if the tokenizer
    parts them anyway. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        marks = [(i, token.content) for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special]
        self.mark, mark = marks[0] if marks else (None, "")
        self.between = f" {mark} "
        whole, a, b = self._encode([" a\n\t b ", "a", "b"])
        self.by_word = whole == a + b
        parted = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: [(text, (0, 0))]
        self.signs = "".join(c for c in ".,!?;:#$%&*" if parted(f"ab{c}{c}")[0][1] == (0, 2))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.dtype.char, e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in rows of 500 with a special token between them, which costs less than one by one."""
        if self.mark is None:
            return self._encode(words)
        rows, out = [words[i:i + 500] for i in range(0, len(words), 500)], []
        for row, ids in zip(rows, self._encode([self.between.join(row) for row in rows])):
            stops = (np.flatnonzero(np.frombuffer(ids, self.dtype) == self.mark) * self.dtype.itemsize).tolist()
            if len(stops) != len(row) - 1:  # a word says the special token itself
                out += self._encode(row)
                continue
            starts = [0, *(stop + self.dtype.itemsize for stop in stops)]
            out += [ids[start:stop] for start, stop in zip(starts, [*stops, len(ids)])]
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.by_word:
            if self.signs:
                texts = pc.replace_substring_regex(texts, rf"([A-Za-z])([{re.escape(self.signs)}])", r"\1 \2")
            words = pc.ascii_split_whitespace(texts)
            coded = words.flatten().dictionary_encode()
            distinct, use = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            new = [w for w in distinct if w not in self.known]
            if len(self.known) > KNOWN_WORDS:
                self.known, new = {}, distinct
            fresh = dict(zip(new, self._encode_words(new)))
            found = [fresh[w] if w in fresh else self.known[w] for w in distinct]
            self.known.update((w, ids) for w, ids in fresh.items() if len(w) <= LONGEST_KNOWN)
            ends = np.cumsum(words.value_lengths().to_numpy())
        else:
            found = self._encode(texts.to_pylist())
            use, ends = np.arange(len(found)), np.arange(1, len(found) + 1)
        ids = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.array([len(f) // self.dtype.itemsize for f in found], np.int64)
        start, counts = (np.cumsum(sizes) - sizes)[use], sizes[use]
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(start - before[:-1], counts) + np.arange(before[-1])
        return ids[places], np.diff(before[ends], prepend=0)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, kept from task to task together with the words it knows."""
    return Encoder(tokenizer_json)


class SequenceWriter:
    """Packs ids into sequences and writes them in batches of ``BATCH_SEQUENCES``."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        system, path = _file_system(uri)
        self.length, self.dtype, self.pending, self.waiting = length, dtype, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._write(self.length * BATCH_SEQUENCES)

    def _write(self, step: int) -> None:
        ids = np.concatenate(self.pending)
        full = len(ids) // step * step
        for at in range(0, full, step):
            self._batch(ids[at:at + step], step)
        self.pending, self.waiting = [ids[full:].copy()], len(ids) - full

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            ids = np.concatenate(self.pending)
            self._batch(np.concatenate([ids, np.zeros(-len(ids) % self.length, self.dtype)]), len(ids))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of a token file."""

    def __init__(self, uri: str):
        system, path = _file_system(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.step = self.file.schema.field("ids").type.list_size * BATCH_SEQUENCES
        self.at, self.ids = -1, None

    def _batch(self, at: int) -> np.ndarray:
        if at != self.at:
            self.at, self.ids = at, self.file.get_batch(at).column(0).flatten().to_numpy()
        return self.ids

    def __getitem__(self, span: slice) -> np.ndarray:
        """Ids ``span.start`` to ``span.stop``: a view of the file unless they lie in several batches."""
        parts = []
        for at in range(span.start // self.step, -(-span.stop // self.step)):
            first = at * self.step
            parts.append(self._batch(at)[max(span.start - first, 0):span.stop - first])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, length: int = SEQUENCE) -> DataFrame:
    """Encode every document, append ``end_id`` to each, and write the ids in the order of document ids.

    Returns the index of the files: ``doc_id, file, at`` (where the document begins in its file),
    ``start`` (ids of all documents before it) and ``n_tokens`` (its end id included). Null texts count
    as empty and give the end id only; rows without an id come first, rows that share one follow each
    other, sorted by text. An empty table writes no ids. Other columns are ignored.

    The table is range-partitioned by id and each partition streams through its task: memory holds
    a few megabytes of text, one batch of sequences and a bounded set of known words.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        encoder = encoder_for(shipped.value)
        part, file = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.arrow"
        writer, at = None, 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            writer = writer or SequenceWriter(file, encoder.dtype, length)
            sizes = []
            for a, b in chunks(pc.binary_length(texts).to_pylist(), CHUNK_BYTES):
                tokens, counts = encoder(texts.slice(a, b - a))
                writer.add(np.insert(tokens, np.cumsum(counts), end_id))
                sizes += (counts + 1).tolist()
            starts = at + np.cumsum([0, *sizes])
            at = int(starts[-1])
            yield pa.record_batch(
                [pa.array([part] * len(sizes), pa.int64()), pa.array([file] * len(sizes)), ids,
                 pa.array(starts[:-1], pa.int64()), pa.array(sizes, pa.int64())],
                names=["part", "file", "doc_id", "at", "n_tokens"])
        if writer:
            writer.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = stage(ordered.mapInArrow(encode, INDEX_SCHEMA), "token-index")
    # One row per file: small enough for a window without partitions.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return index.join(files, "part").select("doc_id", "file", "at", (F.col("_before") + F.col("at")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``index``, read from its file. The
    checksum is that of the ids as little-endian unsigned 32-bit integers."""

    def read(batches):
        name, reader = None, None
        for rows in batches:
            sums = []
            for file, at, n in zip(rows["file"], rows["at"], rows["n_tokens"]):
                if file != name:
                    name, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader[at:at + n].astype("<u4").tobytes()))
            yield rows[["doc_id", "start", "n_tokens"]].assign(ids_crc32=sums)

    return index.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files in a fresh shared folder and describe them as read back."""
    folder = work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file(), folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids: where each begins, how many it has, and their checksum."""
    return encode_documents(read_corpus(spark, folder, "documents"))
