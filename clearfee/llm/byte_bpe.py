"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

The merges of a vocabulary are compiled into a transducer that reads one byte
at a time.  A segmentation of a text is what BPE yields exactly when each pair
of neighbouring tokens is what BPE yields for the pair's bytes, so the
transducer guesses token ends, and a guess survives while its pairs hold.  At
every byte one guess ends there; the others have an unfinished token.  The set
of live guesses is one deterministic state, built when a text first needs it
and then kept (lazy determinisation).  A token is emitted once all live guesses
agree on it, which takes at most the longest token's length of lookahead.

Decoding turns ids into bytes and feeds them chunk by chunk to an incremental
UTF-8 state machine, so characters that tokens or chunks cut in two come out
whole and no text has to be in memory twice.

Defined cases: a null or empty text has no tokens and decodes to the empty
string; repeated rows are encoded alike; other columns are ignored.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from clearfee.llm.batches import map_texts
from clearfee.llm.split_pattern import LONGEST_REMEMBERED, MOST_REMEMBERED, split_pattern
from clearfee.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# States a worker keeps before it starts afresh, which bounds their memory.
MOST_STATES = 200_000

# Tokens decoded in one step of the streaming decoder.
DECODE_CHUNK = 65_536

ROOT = 0


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file's content."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines()) if token}


class Transducer:
    """Encodes one match of the split pattern at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        # Prefix tree of the tokens: children by byte, and the token that ends there.
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int | None] = [None]
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][byte]
            self.ends[node] = rank
        self.forget()

    def forget(self) -> None:
        """Drop every state but the first."""
        start = ((None, ROOT, ()),)
        self.numbers = {start: 0}
        self.states = [start]
        # By state * 256 + byte: the next state, or that and the tokens emitted.
        self.steps: dict[int, int | tuple[int, bytes]] = {}
        self.rests = [b""]

    def merge(self, text: bytes) -> list[int]:
        """BPE by definition: join the neighbours of lowest rank, leftmost first."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min((self.ranks.get(a + b, len(self.ranks)), i)
                       for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[best[1]] + parts[best[1] + 1] not in self.ranks:
                break
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, left: int | None, right: int) -> bool:
        """Whether BPE leaves ``right`` as a token after ``left``."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MOST_REMEMBERED:
                self.pairs.clear()
            both = [right] if left is None else [left, right]
            known = self.merge(b"".join(self.tokens[t] for t in both)) == both
            self.pairs[left, right] = known
        return known

    def step(self, number: int, byte: int) -> int | tuple[int, bytes]:
        """Build the transition of a state on a byte."""
        live = []
        for last, node, pending in self.states[number]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            if self.children[child]:
                live.append((last, child, pending))
            token = self.ends[child]
            if token is not None and self.follows(last, token):
                live.append((token, ROOT, (*pending, token)))
        agreed = os.path.commonprefix([pending for _, _, pending in live])
        cut = len(agreed)
        state = tuple(sorted(((last, node, pending[cut:]) for last, node, pending in live),
                             key=lambda guess: guess[1]))
        following = self.numbers.get(state)
        if following is None:
            following = self.numbers[state] = len(self.states)
            self.states.append(state)
            rest = next(pending for _, node, pending in state if node == ROOT)
            self.rests.append(pack(f"<{len(rest)}I", *rest))
        move = (following, pack(f"<{cut}I", *agreed)) if cut else following
        self.steps[number << 8 | byte] = move
        return move

    def encode(self, piece: bytes) -> bytes:
        """Ids of one match of the split pattern, as little-endian 32-bit integers."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return pack("<I", whole)
        if len(self.states) > MOST_STATES:
            self.forget()
        state, out, steps = 0, [], self.steps
        for byte in piece:
            move = steps.get(state << 8 | byte) or self.step(state, byte)
            if move.__class__ is tuple:
                state, emitted = move
                out.append(emitted)
            else:
                state = move
        out.append(self.rests[state])
        return b"".join(out)


class Encoder(dict):
    """Encodes texts; as a dict, remembers the ids of short matches of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = split_pattern().findall

    def __missing__(self, match: str) -> bytes:
        ids = self.transducer.encode(match.encode())
        if len(match) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))


def stream_text(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 that arrives in chunks cut anywhere, as far as it is complete."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(chunk)
    yield machine.decode(b"", final=True)


def token_bytes(ids: bytes, tokens: list[bytes]) -> Iterator[bytes]:
    """Bytes of the tokens with these ids, in chunks."""
    numbers = np.frombuffer(ids, "<u4")
    for at in range(0, len(numbers), DECODE_CHUNK):
        yield b"".join(map(tokens.__getitem__, numbers[at:at + DECODE_CHUNK].tolist()))


@lru_cache(maxsize=1)
def worker_encoder(rank_file: bytes) -> Encoder:
    """The encoder of this Python worker, shared by its tasks."""
    return Encoder(read_ranks(rank_file))


@lru_cache(maxsize=1)
def worker_tokens(rank_file: bytes) -> list[bytes]:
    """Token bytes by id, shared by this Python worker's tasks."""
    ranks = read_ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(documents: DataFrame, rank_file: bytes, key: str = "doc_id",
                 text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``key``, ``keep`` and ``token_ids``: little-endian unsigned 32-bit integers.

    ``rank_file`` is the content of a rank file (about a megabyte), which goes
    to the workers with the job.
    """
    def start() -> Callable[[str], tuple]:
        encode = worker_encoder(rank_file).encode
        return lambda value: (encode(value),)

    return map_texts(documents, [key, *keep], text, [StructField("token_ids", BinaryType())], start)


def decode_tokens(encoded: DataFrame, rank_file: bytes, keep: list[str],
                  ids: str = "token_ids") -> DataFrame:
    """Columns ``keep`` and ``decoded``, the text of the token ids in ``ids``."""
    def start() -> Callable[[bytes], tuple]:
        tokens = worker_tokens(rank_file)
        return lambda value: ("".join(stream_text(token_bytes(value or b"", tokens))),)

    return map_texts(encoded, keep, ids, [StructField("decoded", StringType())], start)


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    rank_file = read_rank_file()
    encoded = encode_texts(read_table(spark, root, "documents"), rank_file)
    decoded = decode_tokens(encoded, rank_file, ["doc_id", "token_ids"])
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
