"""Packing of tokenised documents into fixed windows with a controlled source mixture.

Every source is a queue of documents.  Deficit round-robin fills each window:
a source earns its target share of every window as credit, is served while it
has credit, and carries what it is owed, or was given too much, to the next
window.  Documents may be cut anywhere, so windows have no gaps.

The work is spread over lanes, stretches of the packed stream.  The turn of a
token is the length of the stream by the time its source has earned it, and a
lane packs the tokens whose turn falls in it.  So all sources come in their
proportions, a long document is shared out over lanes, and what a source is
owed at the start of a lane follows from its place in the queue.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import materialize

WINDOW = 2048
#: The vocabulary's own token for this text, wherever it occurs.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_TEXT = 1
#: A source is served at least so many tokens at a time, so that small sources come in readable pieces.
LEAST_PIECE = 32
#: Length of the stretch of the packed stream that one lane fills.
LANE_TOKENS = 256 * WINDOW
#: Sources that earn fewer tokens in a lane have their documents packed whole, in the lane that completes them.
LEAST_SLICE = 1024

#: How the byte-level BPE vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


@lru_cache(maxsize=1)
def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The byte-level BPE encoding whose rank file holds ``rank_lines``, with ``SPECIAL_TOKENS``."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(definition)


def token_ids(text: str, rank_lines: bytes, definition: str) -> list[int]:
    """The ids of a text, the same from either encoder.

    The encoder of the rank file is several times as fast, but gives up on
    white space of about a million characters; such texts go to the other one.
    """
    try:
        return load_encoding(rank_lines).encode(text, allowed_special="all")
    except ValueError:
        return load_tokenizer(definition).encode(text, add_special_tokens=False).ids


def tokenize(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(source, id, part, place, n, ids): token ids of every document, closed by ``END_OF_TEXT``.

    ``part`` is the task that read the document and ``place`` the number of its
    source's tokens before it in that task.  ``ids`` are unsigned 16-bit numbers.
    """
    with open(f"{vocabulary}.tiktoken", "rb") as file:
        rank_lines = file.read()
    with open(f"{vocabulary}.json") as file:
        definition = file.read()
    if rank_lines.count(b"\n") > 1 << 16:
        raise ValueError("the vocabulary has more than 65,536 tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filled = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            places, sizes, ids = [], [], []
            for source, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                tokens = np.array([*token_ids(text or "", rank_lines, definition), END_OF_TEXT], np.uint16)
                places.append(filled[source])
                sizes.append(len(tokens))
                ids.append(tokens.tobytes())
                filled[source] += len(tokens)
            columns = [
                batch.column(0), batch.column(1), pa.array([part] * len(ids), pa.int32()),
                pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["source", "id", "part", "place", "n", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    return rows.mapInArrow(encode, f"source string, id {id_type}, part int, place long, n long, ids binary")


def _queues(tokens: DataFrame, targets: dict[str, float] | None) -> DataFrame:
    """(source, part, before, share): tokens of the source ahead of each part, and its share of a window."""
    parts = materialize(tokens.groupBy("source", "part").agg(F.sum("n").alias("n")), "source-parts")
    weight = F.sum("n").cast("double") / F.lit(max(1, parts.agg(F.sum("n")).first()[0] or 0))
    if targets:
        given = F.create_map(*[F.lit(x) for name, w in targets.items() for x in (name, float(w))])
        weight = F.coalesce(F.try_element_at(given, F.col("source")), weight)
    weights = materialize(parts.groupBy("source").agg(weight.alias("weight")), "source-weights")
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    queues = parts.select("source", "part", earlier.alias("before")).join(
        weights.select("source", (F.col("weight") / total).alias("share")), "source"
    )
    return materialize(queues, "source-queues")


def _slices(queued: DataFrame, lane_tokens: int) -> DataFrame:
    """The part of each document that each lane packs, as (lane, turn, source, share, first, id, n, cut, ids).

    ``first`` is its first token's place in the source's queue and ``cut`` the
    same in the document.
    """
    earned = F.col("share") * lane_tokens
    cut_up = earned >= LEAST_SLICE
    whole = F.floor((F.col("first") + F.col("n")) / earned)
    lanes = F.sequence(F.greatest(F.floor(F.col("first") / earned) - 1, F.lit(0)), whole + 1)
    each = queued.withColumn("lane", F.explode(F.when(cut_up, lanes).otherwise(F.array(whole))))
    # Where a lane begins in a queue is worked out alike for both lanes that meet there.
    start = F.when(cut_up, F.greatest(F.ceil(F.col("lane") * earned) - F.col("first"), F.lit(0))).otherwise(0)
    end = F.when(cut_up, F.least(F.ceil((F.col("lane") + 1) * earned) - F.col("first"), F.col("n"))).otherwise(F.col("n"))
    turn = F.when(cut_up, F.col("first") + F.col("cut")).otherwise(F.col("first") + F.col("n")) / F.col("share")
    return each.withColumns({"cut": start, "end": end}).where("end > cut").select(
        "lane", turn.alias("turn"), "source", "share", (F.col("first") + F.col("cut")).alias("first"), "id", "n", "cut",
        F.substring("ids", 2 * F.col("cut") + 1, 2 * (F.col("end") - F.col("cut"))).alias("ids"),
    )


class MixedWindows:
    """Deficit round-robin over the source queues of one lane."""

    def __init__(self) -> None:
        self.share: dict[str, float] = {}
        self.deficit: dict[str, float] = {}
        self.queues: dict[str, deque] = {}
        self.waiting: dict[str, int] = {}
        self.tokens = 0

    def add(self, source: str, share: float, owed: float, document: object, size: int) -> None:
        """Queue a document.  ``owed``: what its source has earned and not received, if this is its first here."""
        if source not in self.queues:
            self.share[source], self.deficit[source] = share, owed
            self.queues[source], self.waiting[source] = deque(), 0
        self.queues[source].append([document, size, 0])
        self.waiting[source] += size
        self.tokens += size

    def fill(self, size: int) -> list[tuple]:
        """(source, document, start, length) of the next ``size`` tokens, the source owed most first."""
        for source, share in self.share.items():
            self.deficit[source] += size * share
        pieces = []
        self.tokens -= size
        while size:
            source = max((s for s, n in self.waiting.items() if n), key=self.deficit.__getitem__)
            turn = max(round(self.deficit[source]), LEAST_PIECE)
            turn = min(turn if size - turn >= LEAST_PIECE else size, self.waiting[source])
            self.deficit[source] -= turn
            self.waiting[source] -= turn
            size -= turn
            queue = self.queues[source]
            while turn:
                document, length, start = queue[0]
                taken = min(turn, length - start)
                pieces.append((source, document, start, taken))
                turn -= taken
                queue[0][2] += taken
                if start + taken == length:
                    queue.popleft()
        return pieces


def pack(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    targets: dict[str, float] | None = None, window: int = WINDOW, lane_tokens: int = LANE_TOKENS,
) -> DataFrame:
    """Pieces of all documents: which token ids of which document lie where in which sequence.

    ``vocabulary`` is the path of the tokenizer's files without their endings:
    its ranks in ``.tiktoken`` and its definition in ``.json``.  ``targets``
    gives the wanted share of sources in every window; a source without one gets its
    share of the corpus.  When a source runs out, the others take its part.
    Only the last sequence of a lane can be shorter than ``window``.  A null
    text is empty and has only its closing id; a null source counts as '';
    repeated rows are packed as often as they occur.
    """
    tokens = materialize(tokenize(docs, vocabulary, id_col, text_col, source_col), "tokens")
    queued = tokens.join(_queues(tokens, targets), ["source", "part"]).withColumn("first", F.col("before") + F.col("place"))
    rows = _slices(queued, lane_tokens).repartition("lane").sortWithinPartitions("lane", "turn", "source", "first")

    def fill_lanes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[tuple] = []
        lane, sequence, windows = None, 0, MixedWindows()

        def write(size: int) -> None:
            nonlocal sequence
            offset = 0
            for source, (id_, n, cut, ids), start, length in windows.fill(size):
                checksum = zlib.crc32(ids[start : start + length].astype("<u4").tobytes())
                pieces.append((id_, cut + start, length, checksum, n, sequence, offset, source))
                offset += length
            sequence += 1

        def finish() -> None:
            while windows.tokens:
                write(min(window, windows.tokens))

        for batch in batches:
            for in_lane, turn, source, share, first, id_, n, cut, ids in batch.itertuples(index=False):
                if in_lane != lane:
                    finish()
                    lane, sequence, windows = in_lane, in_lane * (2 * lane_tokens), MixedWindows()
                    filled_to = in_lane * lane_tokens
                # All documents whose turn lies in the next window are queued by now.
                while windows.tokens >= window and turn >= filled_to + window:
                    write(window)
                    filled_to += window
                ids = np.frombuffer(ids, np.uint16)
                windows.add(source, share, filled_to * share - first, (id_, n, cut, ids), len(ids))
            yield pd.DataFrame(pieces, columns=columns)
            pieces = []
        finish()
        yield pd.DataFrame(pieces, columns=columns)

    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {_PIECE_COLUMNS}"
    columns = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInPandas(fill_lanes, schema)
