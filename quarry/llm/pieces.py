"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut where no piece of the vocabulary can reach across, and each different fragment of some
megabytes of text is encoded once. All fragments' symbols lie in flat arrays. In each round every fragment
merges the leftmost of its best-ranked pairs, all fragments at once; the arrays are then compacted, and
fragments without a mergeable pair leave. That is the library's own merge order, so the ids are the same.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from quarry.llm.text_arrays import RUN_BYTES, code_points, document_runs, gathered, same_slices, text_bytes

SPACE = "▁"
#: Bytes of text, about, in which each different fragment is encoded once.
SHARED_BYTES = 1 << 23
_NO_PAIR = np.int64(1) << 62


def _strings(codes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The slices of code points that ``bounds`` delimits as Arrow strings."""
    text = codes.astype("<u4").tobytes().decode("utf-32-le")
    sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.r_[0, np.cumsum(sizes)][bounds]), pa.py_buffer(text.encode()))


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts one after another, and the offsets of their slices."""
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(bounds) for _, bounds in parts)])
    return np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)]), np.cumsum(sizes)


class PieceVocabulary:
    """A BPE model's pieces and merges as arrays. Texts aren't normalised but for the space put in front."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, [p.type for p in proto.pieces]
        if proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces or 4 in kinds or 5 in kinds:
            raise ValueError("only BPE models without normalisation, user-defined and unused pieces are supported")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        self.fallback = np.array([pieces_id for _, pieces_id in sorted((int(p.piece[3:5], 16), i) for i, p in enumerate(proto.pieces) if p.type == 6)])
        if len(self.fallback) != 256:
            raise ValueError("only models with byte fallback are supported")
        # Symbols are the pieces' ids, then letters that only occur inside longer pieces.
        self.symbols = dict(pieces)
        for letter in sorted({c for p in pieces for c in p} - pieces.keys()):
            self.symbols[letter] = len(kinds) + len(self.symbols)
        self.count = max(self.symbols.values(), default=0) + 1
        self.n_ids = len(kinds)
        merges = sorted(
            (self.symbols[p[:k]] * self.count + self.symbols[p[k:]], -proto.pieces[i].score, i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        )
        self.pairs = np.array([m[0] for m in merges] + [_NO_PAIR], np.int64)
        scores = {s: r for r, s in enumerate(sorted({m[1] for m in merges}))}
        self.ranks = np.array([scores[m[1]] for m in merges] + [0], np.int64)
        self.merged = np.array([m[2] for m in merges] + [0], np.int64)
        # A merge is steady if no pair with its result ranks as high: then all its places can merge in one round.
        left, right = np.divmod(self.pairs[:-1], self.count)
        highest = np.full(self.count, _NO_PAIR)
        np.minimum.at(highest, left, self.ranks[:-1])
        np.minimum.at(highest, right, self.ranks[:-1])
        own = np.full(self.count, _NO_PAIR)
        np.minimum.at(own, self.merged[:-1], self.ranks[:-1])
        self.steady = highest > own
        self.letters = np.full(0x110000, -1, np.int64)
        for symbol, at in self.symbols.items():
            if len(symbol) == 1:
                self.letters[ord(symbol)] = at
        joined = {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}
        self.words_end_at_spaces = not any(b == SPACE != a for a, b in joined)
        codes = np.array(sorted(ord(a) << 21 | ord(b) for a, b in joined), np.int64)
        self.neighbours = np.r_[codes, _NO_PAIR]
        texts = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type == 3 else b" \xe2\x81\x87 " if p.type == 2 else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.bytes, self.byte_bounds = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left >= 0) & (right >= 0), left * self.count + right, -1)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.ranks[at], _NO_PAIR), self.merged[at]

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge until no pair is left. Returns symbols, the place of each one's first letter, and its fragment."""
        fragment, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(symbols))
        following = lambda x, fill: np.r_[x[1:], fill]
        linked = lambda f: following(f, -1) == f
        rank, merged = self._ranked(symbols, np.where(linked(fragment), following(symbols, -1), -1))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])
            best = np.minimum.reduceat(rank, starts)
            n = np.diff(np.r_[starts, len(symbols)])
            live = np.repeat(best < _NO_PAIR, n)
            if not live.all():
                done.append((symbols[~live], place[~live], fragment[~live]))
                symbols, place, fragment, rank, merged = (x[live] for x in (symbols, place, fragment, rank, merged))
                best, n = best[best < _NO_PAIR], n[best < _NO_PAIR]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, n))
            first = np.r_[True, fragment[hits[1:]] != fragment[hits[:-1]]]
            run = np.flatnonzero(first | np.r_[True, np.diff(hits) > 1])  # of places next to each other every second one merges
            every_second = (np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))) % 2 == 0
            hits = hits[first | every_second & self.steady[merged[hits]]]
            symbols[hits] = merged[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            changed = hits - np.arange(len(hits))  # their places after compaction
            symbols, place, fragment, rank, merged = (x[keep] for x in (symbols, place, fragment, rank, merged))
            before = changed[(changed > 0) & (fragment[changed - 1] == fragment[changed])] - 1
            again = np.concatenate([changed, before])
            right = np.minimum(again + 1, len(symbols) - 1)
            beside = (again + 1 < len(symbols)) & (fragment[right] == fragment[again])
            rank[again], merged[again] = self._ranked(symbols[again], np.where(beside, symbols[right], -1))
        out = [np.concatenate(x) for x in zip(*done, strict=True)] if done else [symbols, place, fragment]
        order = np.argsort(out[1], kind="stable")
        return out[0][order], out[1][order], out[2][order]

    def _encode_fragments(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all fragments one after another, and the fragments' offsets among them."""
        symbols, place, fragment = self._merge(self.letters[codes], sizes)
        unknown = np.flatnonzero((symbols < 0) | (symbols >= self.n_ids))
        if len(unknown):
            raw = [chr(c).encode("utf-8", "replace") for c in codes[place[unknown]].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[unknown] = [len(r) for r in raw]
            first = np.cumsum(times) - times
            symbols, fragment = np.repeat(symbols, times), np.repeat(fragment, times)
            at, _ = gathered(np.arange(len(symbols)), np.r_[first, len(symbols)], unknown)
            symbols[at] = self.fallback[np.frombuffer(b"".join(raw), np.uint8)]
        return symbols.astype(np.int32), np.searchsorted(fragment, np.arange(len(sizes) + 1))

    def _fragments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """A run's different fragments, the number of the one at each place, and the texts' offsets among the places."""
        codes, bounds = code_points(data, offsets)
        codes = np.where(codes == 32, ord(SPACE), codes).astype(np.int64)
        if self.prefix:
            full = np.flatnonzero(np.diff(bounds))
            codes = np.insert(codes, bounds[full], ord(SPACE))
            bounds = bounds + np.r_[0, np.cumsum(np.diff(bounds) > 0)]
        if not len(codes):
            return pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.ones(len(codes) + 1, bool)
        spaces = codes == ord(SPACE)
        # Words end before a space. Only long words are searched for further places that no piece crosses.
        cut[1:-1] = self.words_end_at_spaces & spaces[1:] & ~spaces[:-1]
        cut[bounds] = True
        ends = np.flatnonzero(cut)
        long = np.flatnonzero(np.repeat(np.diff(ends) > 24, np.diff(ends))[:-1])
        pair = codes[long] << 21 | codes[long + 1]
        cut[long[self.neighbours[np.searchsorted(self.neighbours, pair)] != pair] + 1] = True
        ends = np.flatnonzero(cut)
        which, first = same_slices(codes, ends)
        letters, letter_bounds = gathered(codes, ends, first)
        return _strings(letters, letter_bounds), which.astype(np.int32), np.searchsorted(ends, bounds)

    def _encode_runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = [self._fragments(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in document_runs(offsets)]
        # Most fragments of a run occur in other runs too.
        numbered = pa.concat_arrays([found for found, _, _ in runs]).dictionary_encode()
        letters, letter_bounds = text_bytes(numbered.dictionary)
        encoded = []
        for a, b in document_runs(letter_bounds, RUN_BYTES // 2):  # merging takes more memory for each letter than cutting
            codes, bounds = code_points(letters[letter_bounds[a] : letter_bounds[b]], letter_bounds[a : b + 1] - letter_bounds[a])
            encoded.append(self._encode_fragments(codes, np.diff(bounds)))
        ids, id_bounds = _joined(encoded)
        numbers, first, out = numbered.indices.to_numpy(), 0, []
        for found, which, bounds in runs:
            run_ids, ends = gathered(ids, id_bounds, numbers[first + which])
            out.append((run_ids, ends[bounds]))
            first += len(found)
        return _joined(out)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the texts' offsets among them; nulls have none."""
        data, offsets = text_bytes(texts)
        return _joined([self._encode_runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in document_runs(offsets, SHARED_BYTES)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of the id sequences that ``bounds`` delimits; bytes that aren't UTF-8 become U+FFFD."""
        skip, out = len(self.prefix), []
        for first, last in document_runs(bounds, 1 << 18):
            data, at = gathered(self.bytes, self.byte_bounds, ids[bounds[first] : bounds[last]])
            raw, ends = data.tobytes(), at[bounds[first : last + 1] - bounds[first]].tolist()
            out += [raw[a + skip * (raw[a : a + 1] == b" ") : b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return out


@cache
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def encoded(text: str | Column, model: bytes) -> Column:
    """Array of the text's ids; null texts count as empty and have none. ``model`` is the model file's content."""

    def encoded(texts: pa.Array) -> pa.Array:
        ids, bounds = _vocabulary(model).encode(texts)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))

    return F.arrow_udf(encoded, ArrayType(IntegerType()))(text)


def decoded(ids: str | Column, model: bytes, with_ids: bool = False) -> Column:
    """Text of an array of ids; null and empty arrays give the empty text.

    ``with_ids`` gives a struct of ``ids`` and ``text``. A query that needs both takes them from there: Spark
    runs a Python function again for each other function that it is nested in.
    """

    def decoded(lists: pa.Array) -> pa.Array:
        sizes = np.nan_to_num(np.array(lists.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32, copy=False)
        texts = pa.array(_vocabulary(model).decode(flat, np.r_[0, np.cumsum(sizes)]), pa.string())
        return pa.StructArray.from_arrays([lists, texts], ["ids", "text"]) if with_ids else texts

    return F.arrow_udf(decoded, "ids array<int>, text string" if with_ids else StringType())(ids)
