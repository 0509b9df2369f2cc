"""From raw documents to token ids for training, in five stages.

Repetitive documents go, one document of each group of near-duplicates stays,
personal data is replaced by its kind, the sources are interleaved by target
weights, and the texts become token ids.  Every stage is written as Parquet
under the session's shared folder and read again by the next one, so a lost
executor never sends the work back past a stage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.llm.byte_bpe import encode_texts, read_rank_file
from clearfee.llm.near_duplicates import drop_near_duplicates
from clearfee.llm.personal_data import find_personal_data, redact
from clearfee.llm.repetition_quality import drop_repetitive
from clearfee.llm.source_mixing import sort_by_mix
from clearfee.session import shared_folder
from clearfee.sources.tables import read_table


def keep_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or mostly repetition."""
    return drop_repetitive(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose five-word shingles agree to 80 %."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    _, spans = find_personal_data(docs)
    redacted = docs.withColumn("text", redact(F.col("text"), spans))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def place_in_files() -> Column:
    """A number that grows in the order in which rows were written to Parquet files.

    File names tell the number of the task and of the file within the task;
    2**10 files of a task and 2**30 rows of a file have room.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    file = F.regexp_extract(name, r"-c(\d+)\.", 1).cast("long")
    return F.shiftleft(task, 40) + F.shiftleft(file, 30) + F.col("_metadata.row_index")


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that follows the sources' target weights."""
    return sort_by_mix(docs)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers.

    ``docs`` are read from the mixed files.  Readers take files in any order, so
    each row carries its place in the mix: sorting by ``mix_place`` restores it.
    """
    placed = docs.withColumn("mix_place", place_in_files())
    encoded = encode_texts(placed, read_rank_file(), keep=("mix_place",))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_by_quality),
    ("near-duplicates", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("source mixing", interleave_sources),
    ("byte-level BPE", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a corpus folder."""
    folder = f"{shared_folder(spark, 'corpus')}/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{re.sub('[^a-z]+', '_', name.lower())}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
