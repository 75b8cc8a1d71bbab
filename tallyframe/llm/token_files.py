"""Token ids of a corpus as Arrow files of equal-length sequences.

The documents' ids, each closed by an end id, follow one another in the order of
``doc_id`` and are cut into sequences of one length. A file holds record batches of

* ``ids``: fixed-size list, 16 bits an id where the vocabulary allows it, else 32;
* ``mask``: fixed-size list of booleans, false where the last sequence is filled up;
* ``ends``: the same, true at the last id of each document.

All batches but the last have the same number of sequences, so sequence ``i`` is
found without a search, and on a local disk its arrays are views of the mapped file.
Each batch names the documents that end in it, so a file needs no index beside it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import LOWER, SPACE, documents, per_text, runs, slices, spread, utf8
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
LENGTH = 2048
BATCH_SEQUENCES = 64
# Texts are encoded in slices of this many bytes, each of their distinct pieces once.
SLICE_BYTES = 4 << 20
# Remembered text of pieces, over a million of usual length; beyond it, a process starts anew.
KNOWN_BYTES = 24 << 20

# How the vocabulary's tokenizer takes words apart, and the same by kinds of bytes: two
# neighbours are cut only where no match can reach over them, whatever stands around.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
UNSURE, LETTER, DIGIT, SIGN, QUOTE = range(5)
KIND = np.full(256, UNSURE, np.uint8)
KIND[:128] = SIGN
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
KIND[ord("'")] = QUOTE  # may belong to the letters after it
KIND[ord("|")] = UNSURE  # marks such as <|endoftext|> stay whole
APART = np.zeros((5, 5), bool)
APART[LETTER, [DIGIT, SIGN, QUOTE]] = APART[DIGIT, [LETTER, DIGIT, SIGN, QUOTE]] = True
APART[SIGN, [LETTER, DIGIT]] = APART[QUOTE, DIGIT] = True
# First bytes of two-byte letters: accented Latin and Cyrillic.
LETTER_LEAD = np.zeros(256, bool)
LETTER_LEAD[[0xC3, 0xD0, 0xD1]] = True


class SequenceWriter:
    """Writes documents' ids to an Arrow file, batch by batch."""

    def __init__(self, path: str, length: int, ids: np.dtype) -> None:
        self.length, self.size = length, length * BATCH_SEQUENCES
        flags = pa.list_(pa.bool_(), length)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(ids), length)), ("mask", flags), ("ends", flags)])
        fs, path = pafs.FileSystem.from_uri(path)
        self.sink = fs.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.ids, self.ends = np.zeros(0, ids), np.zeros(0, bool)
        self.waiting: list[int | None] = []  # documents whose end is not yet written
        self.documents = self.tokens = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> None:
        """The ids of some documents, one after another, and how many each has (one or more)."""
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum(sizes) - 1] = True
        self.waiting += doc_ids
        self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        self.ends = np.concatenate([self.ends, ends])
        self.documents, self.tokens = self.documents + len(sizes), self.tokens + len(ids)
        whole = len(self.ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._write(self.ids[start : start + self.size], self.ends[start : start + self.size])
        self.ids, self.ends = self.ids[whole:].copy(), self.ends[whole:].copy()

    def close(self) -> None:
        if len(self.ids):
            self._write(self.ids, self.ends)
        self.file.close()
        self.sink.close()

    def _write(self, ids: np.ndarray, ends: np.ndarray) -> None:
        fill = (0, -len(ids) % self.length)
        columns = [np.pad(x, fill) for x in (ids, np.ones(len(ids), bool), ends)]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in columns]
        count = int(np.count_nonzero(ends))
        named, self.waiting = json.dumps(self.waiting[:count]), self.waiting[count:]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema), custom_metadata={"documents": named})


class SequenceFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, path: str) -> None:
        fs, path = pafs.FileSystem.from_uri(path)
        local = isinstance(fs, pafs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else fs.open_input_file(path))
        self.batches = self.file.num_record_batches

    def __len__(self) -> int:
        last = self.file.get_batch(self.batches - 1).num_rows if self.batches else 0
        return max(0, self.batches - 1) * BATCH_SEQUENCES + last

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray, pa.BooleanArray]:
        """Ids, mask and document ends of sequence ``i``, all views of the file."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // BATCH_SEQUENCES)
        ids, mask, ends = (column[i % BATCH_SEQUENCES].values for column in batch.columns)
        return ids.to_numpy(zero_copy_only=True), mask, ends

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, in the order of the file."""
        parts = []
        for i in range(self.batches):
            batch, metadata = self.file.get_batch_with_custom_metadata(i)
            ids, mask, ends = (column.values for column in batch.columns)
            ids, start = ids.to_numpy(zero_copy_only=True)[: mask.true_count], 0
            stops = np.flatnonzero(ends.to_numpy(zero_copy_only=False)) + 1
            for doc_id, stop in zip(json.loads(metadata[b"documents"]), stops.tolist(), strict=True):
                yield doc_id, np.concatenate([*parts, ids[start:stop]])
                parts, start = [], stop
            parts.append(ids[start:])


class Encoder:
    """Token ids of texts; remembers the pieces met so far.

    The tokenizer drops white space and never joins what it separates, so a word
    has the same ids wherever it stands. Where it also takes letters, digits and
    other signs apart (``PIECES``), so do we: there are far fewer distinct pieces
    than words, and only those new to this process are given to the tokenizer.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        settings = json.loads(vocabulary)
        steps = json.dumps([settings["normalizer"], settings["pre_tokenizer"]])
        marks = [token["content"] for token in settings["added_tokens"]]
        self.cuts_words = json.dumps(PIECES) in steps and "Lowercase" in steps and all(re.fullmatch(r"<\|[a-z]+\|>", x) for x in marks)
        self._forget()

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and how many each has."""
        data, starts, offsets = self._pieces(*utf8(texts))
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
        if self.known.nbytes > KNOWN_BYTES:
            self._forget()
        at = pc.index_in(pieces.dictionary, self.known)
        new, before = at.is_null(), len(self.known)
        self._learn(pieces.dictionary.filter(new))
        at = at.fill_null(0).to_numpy().copy()
        at[new.to_numpy(zero_copy_only=False)] = np.arange(before, len(self.known))
        which = at[pieces.indices.to_numpy()]
        counts = self.sizes[which]
        sizes = per_text(counts, starts, offsets)
        ids = self.ids[spread((np.cumsum(self.sizes) - self.sizes)[which], counts)]
        return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts without white space, where each piece starts in them, and where each text does."""
        inside = ~SPACE[data]
        first = np.zeros(len(data), bool)
        first[runs(inside, offsets)[0]] = True
        first, data = first[inside], data[inside]
        offsets = np.concatenate([[0], np.cumsum(inside)])[offsets]
        if self.cuts_words and len(data):
            kind = KIND[data]
            lead = np.flatnonzero(LETTER_LEAD[data])
            lead = lead[(data[lead] != 0xC3) | (data[lead + 1] & 0xDF != 0x97)]  # not the signs for times and divided by
            kind[lead] = kind[lead + 1] = LETTER
            first[1:] |= APART[kind[:-1], kind[1:]]
            # Case makes no difference to the ids, but some accents join the small letter alone.
            capitals = np.flatnonzero(first & (np.append(data[1:], 0) < 0x80))
            data[capitals] = LOWER[data[capitals]]
        return data, np.flatnonzero(first), offsets

    def _learn(self, new: pa.Array) -> None:
        made = [(self.ids, self.sizes)]
        for i in range(0, len(new), 20_000):
            # One call for many pieces: each id comes with the number of its piece.
            some = new[i : i + 20_000].to_pylist()
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            made.append((np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(some))))
        self.ids, self.sizes = (np.concatenate(x) for x in zip(*made, strict=True))
        self.known = pa.concat_arrays([self.known, new])

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a process, so that later tasks know the pieces of earlier ones."""
    return Encoder(vocabulary)


def write_sequences(docs: DataFrame, folder: str, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write their ids to Arrow files in ``folder``; one row ``(part, file, first, documents, tokens)`` a file.

    Files follow one another in the order of ``doc_id`` (nulls first, equal ids by
    text); ``first`` counts the ids in earlier files. Null and empty texts have the
    end id alone; an empty table makes no file. ``vocabulary`` is a file of the
    tokenizers library; it is read here and sent to the tasks. Each attempt of a task
    writes its own file, and only those of finished tasks are listed.
    """
    with open(vocabulary, encoding="utf-8") as stream:
        shared = docs.sparkSession.sparkContext.broadcast(stream.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        narrow = encode.tokenizer.get_vocab_size() <= 1 << 16
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer = None
        for batch in batches:
            for piece in slices(batch, SLICE_BYTES):
                writer = writer or SequenceWriter(path, length, np.dtype(np.uint16 if narrow else np.uint32))
                writer.add(piece.column("doc_id").to_pylist(), *encode(piece.column("text"), end_id))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": path, "documents": writer.documents, "tokens": writer.tokens}])

    pafs_folder, path = pafs.FileSystem.from_uri(folder)
    pafs_folder.create_dir(path, recursive=True)
    ordered = documents(docs).withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
    ordered = ordered.sortWithinPartitions("doc_id", "tie", "text").select("doc_id", "text")
    ordered.mapInArrow(write, "part bigint, file string, documents bigint, tokens bigint").write.parquet(f"{folder}/files")
    files = docs.sparkSession.read.parquet(f"{folder}/files")
    # One row a file, so that a running sum in a single task stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("tokens").over(before), F.lit(0))
    return files.select("part", "file", first.alias("first"), "documents", "tokens")


def read_sequences(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the listed files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    32-bit integers, the end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids"]
        for batch in batches:
            for row in batch.to_pylist():
                rows, start, held = [], row["first"], 0
                for doc_id, ids in SequenceFile(row["file"]).documents():
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 20:
                        yield made(rows, names)
                        rows, held = [], 0
                if rows:
                    yield made(rows, names)

    def made(rows: list[tuple[int | None, int, bytes]], names: list[str]) -> pa.RecordBatch:
        doc_id, start, ids = zip(*rows, strict=True)
        return pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())], names)

    return files.select("file", "first").repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: where each starts, its size and a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    files = write_sequences(docs, fresh_folder(spark, "tokens"), vocabulary_path())
    size = F.expr("cast(octet_length(ids) div 4 as bigint)")
    return read_sequences(files).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
