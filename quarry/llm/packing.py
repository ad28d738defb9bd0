"""Best-fit packing of token sequences, planned over counts of lengths.

Documents are tokenised once; only texts longer than a sequence are cut. The plan sees nothing but how
many pieces have each length, so its size depends on the sequence length and not on the corpus: it fills
sequences best-fit, longest pieces first, and treats sequences with the same room left as one entry with
a count. Pieces then take the planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text_arrays import document_runs, gathered, same_slices, text_bytes
from quarry.session import fresh_path, materialize, small_batches

SEQUENCE_TOKENS = 2048
#: Documents that reach a Python worker together, and pieces that leave it; with their tokens they take up to some megabytes.
ROWS_AT_ONCE = 1000
#: Text that is encoded together. The tokens don't depend on it; the working arrays take many times as much memory.
ENCODED_BYTES = 1 << 18

#: Pre-tokens of a byte-level BPE: contractions, words and numbers with the space before them, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES = np.array([c in b"\t\n\v\f\r " for c in range(256)])
#: Unicode's other white space, as UTF-8 that ends the text before a possible cut.
_WIDE_SPACES = tuple(chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))


class ByteTokenizer:
    """Byte-level BPE from a rank file (a token in base64 and its id on each line)."""

    def __init__(self, ranks: bytes, special_tokens: dict[str, int]) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special_tokens)
        self.sizes = np.zeros(max([*tokens.values(), *special_tokens.values()]) + 1, np.int64)
        for token, rank in [*tokens.items(), *((t.encode(), i) for t, i in special_tokens.items())]:
            self.sizes[rank] = len(token)

    def _run_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut the texts before white space that follows a word, which no pre-token crosses; encode different chunks once."""
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        white = _SPACES[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = white[1:] & ~white[:-1]
        raw = data.tobytes()
        wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 0x80)) + 1
        cut[wide[[raw.endswith(_WIDE_SPACES, max(0, i - 3), i) for i in wide.tolist()]] if len(wide) else wide] = False
        cut[offsets] = True
        ends = np.flatnonzero(cut)
        which, first = same_slices(data, ends)
        # Chunks that begin with a space and end with a word can be encoded in one string; a text's first or last may not.
        loose = ~white[ends[first]] | white[ends[first + 1] - 1] | np.isin(ends[first + 1], offsets)
        order = np.argsort(loose, kind="stable")
        which = np.argsort(order)[which]
        distinct, distinct_ends = gathered(data, ends, first[order])
        raw, split = distinct.tobytes(), distinct_ends[len(first) - loose.sum() :].tolist()
        parts = [raw[: split[0]], *(raw[i:j] for i, j in zip(split, split[1:]))]
        ids = np.concatenate([self.encoding.encode_to_numpy(part.decode("utf-8", "replace"), allowed_special="all") for part in parts])
        id_ends = np.searchsorted(np.r_[0, np.cumsum(self.sizes[ids])], distinct_ends)
        out, chunk_ends = gathered(ids, id_ends, which)
        return out, chunk_ends[np.searchsorted(ends, offsets)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        data, offsets = text_bytes(texts)
        for a, b in document_runs(offsets, ENCODED_BYTES):
            ids, bounds = self._run_ids(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            yield from (ids[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True))


@cache
def _tokenizer(ranks: bytes, special_tokens: tuple[tuple[str, int], ...]) -> ByteTokenizer:
    return ByteTokenizer(ranks, dict(special_tokens))


def token_pieces(docs: DataFrame, ranks: bytes, special_tokens: dict[str, int] | None = None, limit: int = SEQUENCE_TOKENS, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``limit`` tokens; each document ends with ``end_id``, and null texts are empty.

    ``ranks`` is the content of the tokenizer's rank file. The first piece of a long document takes the
    remainder, so all others are full. ``run`` and ``run_rank`` number the pieces
    of one length within a task. ``keep_ids`` adds the tokens themselves. Columns of ``docs`` other than
    ``doc_id`` and ``text`` are ignored.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, seen, tokenizer = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64), _tokenizer(ranks, special)
        out = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                ends = list(range(len(ids), 0, -limit))[::-1]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    own = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own), run, int(seen[end - start])) + ((own.astype(np.int32),) if keep_ids else ()))
                    seen[end - start] += 1
                if len(rows) >= ROWS_AT_ONCE:
                    yield out(rows)
                    rows = []
            if rows:
                yield out(rows)

    special = tuple(sorted((special_tokens or {}).items()))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "run", "run_rank"] + ["ids"] * keep_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, run int, run_rank long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs ``(length, first_rank, count, first_sequence, offset)``: pieces of that length with the
    ranks from ``first_rank`` on go to consecutive sequences, all at ``offset``.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, count)
    out, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = next((r for r in range(length, limit + 1) if open_runs.get(r)), None)
            if room is None:
                # New sequences take as many pieces of this length as fit, so only as many open as are needed.
                room, first, n = limit, sequences, -(-left // (limit // length))
                sequences += n
            else:
                first, n = open_runs[room].pop()
            used = min(n, left)
            out.append((length, rank, used, first, limit - room))
            if used < n:
                open_runs.setdefault(room, []).append((first + used, n - used))
            if room > length:
                open_runs.setdefault(room - length, []).append((first, used))
            left, rank = left - used, rank + used
    return out


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``pieces`` must be a stored table, as it is read again.

    A piece's rank is its rank within its task plus the pieces of its length in earlier tasks. A run of the
    plan is cut where a task's ranks begin, so that each piece joins exactly one slot row by equality.
    """
    spark = pieces.sparkSession
    by_run = pieces.groupBy("length", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_run.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for length, rank, _, first, offset in plan_sequences(counts, limit):
        runs.setdefault(length, []).append((rank, first, offset))
    # An Arrow table goes straight to Spark; a list of tuples would start further Python workers to read it.
    slot = pa.struct([(name, pa.int64()) for name in ("rank", "first", "offset")])
    slots = spark.createDataFrame(pa.table({
        "length": pa.array(list(runs), pa.int64()),
        "slots": pa.array([[dict(zip(slot.names, s)) for s in own] for own in runs.values()], pa.list_(slot)),
    }))

    ranked = pieces.join(bases, ["length", "run"]).withColumn("rank", F.col("run_rank") + F.col("base"))
    # At most one row for each length up to the limit.
    placed = ranked.join(F.broadcast(slots), "length").withColumn("slot", F.expr("element_at(filter(slots, s -> s.rank <= rank), -1)"))
    own = [c for c in pieces.columns if c not in ("run", "run_rank")]
    return placed.select(*own, (F.col("slot.first") + F.col("rank") - F.col("slot.rank")).alias("sequence_id"), F.col("slot.offset").alias("offset"))


def pack_documents(docs: DataFrame, ranks: bytes, special_tokens: dict[str, int] | None = None, limit: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece with its sequence and offset, and with ``keep_ids`` its tokens.

    An empty table gives no rows.
    """
    pieces = token_pieces(docs, ranks, special_tokens, limit, keep_ids=keep_ids)
    with small_batches(docs.sparkSession, ROWS_AT_ONCE):
        stored = materialize(pieces, fresh_path(docs.sparkSession, "token-pieces"))
    return pack(stored, limit)
