"""Token ids in flat binary files that readers map into memory.

A folder holds, per part, the ids of its documents one after another as flat
little-endian unsigned integers (``.ids``: 16 bits where the vocabulary fits,
else 32), the positions of the documents in them as 64-bit integers
(``.offsets``, one more than documents) and the documents' keys as 64-bit
integers (``.keys``).  ``manifest`` is a small Parquet table of the parts in
key order with ``base``, the number of ids before each part: the prefix sum of
the parts' totals.  Only files that the manifest names belong to the result, so
a task that is repeated after a lost executor leaves at most unused files.

Defined cases: a null or empty text holds only the end id; repeated keys are
kept, in the order of their texts; a null key is refused; an empty table gives
a manifest without parts; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clearfee.llm.batches import limit_batches
from clearfee.llm.split_pattern import LONGEST_REMEMBERED, MOST_REMEMBERED, split_pattern
from clearfee.session import shared_folder
from clearfee.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

PART_SCHEMA = "part int, name string, n_docs long, n_tokens long"
MANIFEST_SCHEMA = f"{PART_SCHEMA}, base long, width int"
DOCUMENT_SCHEMA = "doc_id long, start long, token_ids binary"


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes stand for themselves, the others for the letters from 256 on.

    The byte 255 does not occur in UTF-8 and becomes a line break, which no
    letter is, so it can separate words.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)} | {255: ord("\n")}


BYTE_LETTERS = byte_letters()


class Encoder(dict):
    """Encodes texts with a tokenizer; as a dict, remembers the ids of short matches
    of the split pattern.

    The tokenizer's model merges each match once, whatever stands beside it.
    Vocabularies that cut texts in other ways encode whole texts instead.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype(id_type(self.tokenizer.get_vocab_size()))
        setup = json.loads(definition)
        first = setup.get("pre_tokenizer") or {}
        self.cuts = (setup.get("normalizer") is None and first.get("type") == "ByteLevel"
                     and first.get("use_regex", True) and not first.get("add_prefix_space")
                     and all(token["special"] for token in setup.get("added_tokens", [])))
        self.split = split_pattern().findall
        self.model = self.tokenizer.model
        largest = max(self.tokenizer.get_vocab().values())
        self.raw = [np.array(i, self.dtype).tobytes() for i in range(largest + 1)]

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def merge(self, matches: list[str]) -> Iterator[bytes]:
        """Ids of single matches of the split pattern."""
        raw, tokenize = self.raw, self.model.tokenize
        spelled = b"\xff".join(map(str.encode, matches)).decode("latin-1").translate(BYTE_LETTERS)
        for match in spelled.split("\n"):
            yield b"".join([raw[token.id] for token in tokenize(match)])

    def __missing__(self, match: str) -> bytes:
        return next(self.merge([match]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as flat integers."""
        if not self.cuts:
            yield from (ids.tobytes() for ids in self.whole(texts))
            return
        if len(self) > MOST_REMEMBERED:
            self.clear()
        cut = [self.split(t) for t in texts]
        new = [m for m in set().union(*cut) if m not in self and len(m) <= LONGEST_REMEMBERED]
        self.update(zip(new, self.merge(new)))
        for matches in cut:
            yield b"".join(map(self.__getitem__, matches))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, shared by its tasks."""
    return Encoder(definition)


def id_type(vocabulary_size: int) -> str:
    """The narrowest of the two integer widths that holds every id."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def part_writer(definition: str, folder: str, end_id: int) -> Callable:
    """Writes the documents of one task, in their order, as one part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        keys, offsets, at = [], [0], 0
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(f"{path}/{name}.ids")
            keys.append(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
            for ids in encoder.encode([t or "" for t in batch.column(1).to_pylist()]):
                out.write(ids + end)
                at += len(ids) // encoder.dtype.itemsize + 1
                offsets.append(at)
        if out is None:
            return
        out.close()
        for kind, values in (("offsets", np.array(offsets, "<i8")), ("keys", np.concatenate(keys))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "name": [name],
             "n_docs": [len(offsets) - 1], "n_tokens": [at]})
    return run


def write_token_files(documents: DataFrame, definition: str, folder: str, end_id: int = END_ID,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``documents`` into ``folder`` in ascending key order; returns the manifest.

    ``definition`` is the content of a tokenizer file; ``folder`` is the URI of
    a new folder that all executors reach.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered = (documents
               .select(F.coalesce(F.col(key), F.raise_error(F.lit("a document has no key")))
                       .cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    # One row per part: bounded by the number of tasks, not by documents.
    parts = sorted(ordered.mapInArrow(part_writer(definition, folder, end_id), PART_SCHEMA)
                   .collect())
    bases = accumulate((p.n_tokens for p in parts), initial=0)
    width = np.dtype(worker_encoder(definition).dtype).itemsize
    manifest = spark.createDataFrame([(*p, base, width) for p, base in zip(parts, bases)],
                                     MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def open_flat(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat integer file: mapped into memory where it is a local file."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Key, global start and ids (little-endian unsigned 32-bit) of every document."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    parts = manifest.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            file = f"{path}/{part['name']}"
            ids = open_flat(store, f"{file}.ids", f"<u{part['width']}")
            offsets = open_flat(store, f"{file}.offsets", "<i8")
            keys = open_flat(store, f"{file}.keys", "<i8")
            for at in range(0, len(keys), 500):
                ends = offsets[at:at + 501]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.array(keys[at:at + 500]),
                    "start": part["base"] + ends[:-1],
                    "token_ids": [ids[a:b].astype("<u4").tobytes()
                                  for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]})

    return manifest.repartition(max(parts, 1), "part").mapInArrow(run, DOCUMENT_SCHEMA)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files and describe them as read back."""
    folder = f"{shared_folder(spark, 'token_files')}/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    write_token_files(read_table(spark, root, "documents"), read_tokenizer(), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
