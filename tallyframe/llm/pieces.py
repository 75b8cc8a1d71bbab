"""SentencePiece encoding with seeded merge-dropout, and its lossless decoding.

Each word's possible merges wait in an agenda, best score first. A hash of the
seed, the document, the word's place in it and the merge decides whether a merge
is skipped, so a word varies from place to place, while one seed always gives
the same segmentation and other seeds give other ones. The vocabulary is
an existing merge-type (BPE) model; nothing is trained.
"""

from __future__ import annotations

import heapq
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.text import documents, map_slices, mix, spread, utf8
from tallyframe.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# Words are kept by length, up to these; longer ones are merged one by one.
WIDTHS = np.array([8, 16, 32])
# Merges remembered in a worker, over all widths; more are forgotten after a slice of text.
REMEMBERED_BYTES = 48 << 20
SLICE_BYTES = 1 << 20


class Pieces:
    """Pieces of a SentencePiece BPE model with byte fallback, and which two pieces merge into which."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids: dict[str, int] = {}
        self.bytes: list[int] = [0] * 256
        self.texts: list[bytes] = []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                ids[piece] = i
                self.texts.append(piece.replace("▁", " ").encode())
        scores = np.array([model.get_score(i) for i in range(len(self.texts))])
        self.rank = np.empty(len(scores), np.int64)
        self.rank[np.argsort(-scores, kind="stable")] = np.arange(len(scores))
        # Symbol of every character: its piece, or minus the code point where it has none. A real
        # U+2581 in a text is not the space mark: it has none either, and is written as bytes.
        self.symbols = -np.arange(0x110000, dtype=np.int64)
        self.symbols[0] = -0x110000  # 0 stands for no symbol
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[32], self.symbols[0x2581] = ids["▁"], -0x2581
        merges = {
            ids[left] << 32 | ids[right]: i
            for piece, i in ids.items()
            for k in range(1, len(piece))
            if (left := piece[:k]) in ids and (right := piece[k:]) in ids
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[x] for x in self.pairs.tolist()], np.int64)

        self.sizes = np.array([len(x) for x in self.texts])
        self.letters = np.frombuffer(b"".join(self.texts), np.uint8)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or -1."""
        pair = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left > 0) & (right > 0), self.merged[at], -1)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The UTF-8 bytes of the pieces, with the space that encoding puts before a text."""
        return self.letters[spread((np.cumsum(self.sizes) - self.sizes)[ids], self.sizes[ids])]


def skipped(draw: np.ndarray, at: np.ndarray, merged: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge into ``merged`` at character ``at`` is left out, by the draw of the word's place."""
    h = mix(mix(draw ^ (at.astype(np.uint64) << np.uint64(20) ^ merged.astype(np.uint64))))
    return (h >> np.uint64(32)) < np.uint64(int(dropout * 2**32))


def spelled(symbols: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows of symbols, one row after another, and how many each has."""
    values, kept = symbols[symbols != 0].astype(np.int64), (symbols != 0).sum(axis=1)
    if len(unknown := np.flatnonzero(values < 0)):
        letters = [[pieces.bytes[b] for b in chr(-x % 0x110000).encode()] for x in values[unknown].tolist()]
        sizes = np.ones(len(values), np.int64)
        sizes[unknown] = [len(x) for x in letters]
        kept = np.bincount(np.repeat(np.arange(len(kept)), kept), sizes, len(kept)).astype(np.int64)
        at = np.cumsum(sizes) - sizes
        values = np.repeat(values, sizes)
        values[spread(at[unknown], sizes[unknown])] = list(chain.from_iterable(letters))
    return values.astype(np.int32), kept


class Merges:
    """Partly merged words of up to ``width`` characters, and what follows from each.

    The best waiting merge of such a node is done or left out, and either leads to
    another node. None of this depends on the dropout: a word's nodes serve every
    place where it stands. A merged symbol stands at its first character.
    """

    def __init__(self, pieces: Pieces, width: int) -> None:
        self.pieces, self.width = pieces, width
        self.never, self.by_rank = len(pieces.texts), np.append(np.argsort(pieces.rank), 0)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 1  # node 0 stands for one not made yet
        self.symbols, self.waiting = (np.zeros((1024, self.width), np.int32) for _ in range(2))
        self.at, self.merged = (np.zeros(1024, np.int32) for _ in range(2))
        self.after = np.zeros((1024, 2), np.int32)

    def held(self) -> int:
        """Bytes that the nodes take."""
        return sum(x.nbytes for x in (self.symbols, self.waiting, self.at, self.merged, self.after))

    def roots(self, words: list[str]) -> np.ndarray:
        """The nodes of the unmerged words."""
        new = [w for w in words if w not in self.known]
        if new:
            text = "".join([w.ljust(self.width, "\0") for w in new])
            symbols = self.pieces.symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)].reshape(-1, self.width)
            symbols[np.arange(self.width) >= np.array([len(w) for w in new])[:, None]] = 0
            waiting = np.full(symbols.shape, self.never)
            waiting[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
            self.known.update(zip(new, self._add(symbols, waiting).tolist(), strict=True))
        return np.array([self.known[w] for w in words], np.int64)

    def walk(self, node: np.ndarray, draw: np.ndarray, dropout: float) -> np.ndarray:
        """The node where nothing is left to merge, for each word's first node and the draw of its place."""
        going = np.flatnonzero(self.at[node] >= 0)
        while len(going):
            now = node[going]
            out = skipped(draw[going], self.at[now], self.merged[now], dropout).astype(np.int64)
            after = self.after[now, out]
            if len(new := np.unique((now * 2 + out)[after == 0])):
                self._grow(new >> 1, new & 1)
                after = self.after[now, out]
            node[going] = after
            going = going[self.at[after] >= 0]
        return node

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        made = self.pieces.merge(left.astype(np.int64), right.astype(np.int64))
        return np.where(made < 0, self.never, self.pieces.rank[made])

    def _add(self, symbols: np.ndarray, waiting: np.ndarray) -> np.ndarray:
        nodes = np.arange(self.size, self.size + len(symbols))
        self.size += len(symbols)
        while self.size > len(self.at):
            for name in ("symbols", "waiting", "at", "merged", "after"):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, np.zeros_like(old)]))
        at = waiting.argmin(axis=1)
        best = waiting[np.arange(len(at)), at]
        self.symbols[nodes], self.waiting[nodes] = symbols, waiting
        self.at[nodes], self.merged[nodes] = np.where(best < self.never, at, -1), self.by_rank[best]
        return nodes

    def _grow(self, node: np.ndarray, out: np.ndarray) -> None:
        """Make the nodes that follow when the next merge is done (0) or left out (1)."""
        symbols, waiting, at = self.symbols[node], self.waiting[node], self.at[node].astype(np.int64)
        waiting[np.arange(len(node)), at] = self.never
        rows = np.flatnonzero(out == 0)
        at, column, own = at[rows], np.arange(self.width), symbols[rows]
        each = np.arange(len(rows))
        later = (column > at[:, None]) & (own != 0)
        right = later.argmax(axis=1)
        own[each, at], own[each, right], later[each, right] = self.merged[node[rows]], 0, False
        waiting[rows, right] = self.never
        right = later.argmax(axis=1)
        waiting[rows, at] = np.where(later.any(axis=1), self._rank(own[each, at], own[each, right]), self.never)
        earlier = (column < at[:, None]) & (own != 0)
        has = np.flatnonzero(earlier.any(axis=1))
        left = self.width - 1 - earlier[has, ::-1].argmax(axis=1)
        waiting[rows[has], left] = self._rank(own[has, left], own[has, at[has]])
        symbols[rows] = own
        self.after[node, out] = self._add(symbols, waiting)


def _segment_long(word: str, draw: np.uint64, pieces: Pieces, dropout: float) -> np.ndarray:
    """The same merges for one long word, whose agenda is a heap."""
    symbols = pieces.symbols[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
    n = len(symbols)
    made = pieces.merge(symbols[:-1], symbols[1:])
    ok = np.flatnonzero((made >= 0) & ~skipped(draw, np.arange(n - 1), made, dropout))
    agenda = list(zip(pieces.rank[made[ok]].tolist(), ok.tolist(), made[ok].tolist(), strict=True))
    heapq.heapify(agenda)
    now, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    expected = dict(zip(ok.tolist(), made[ok].tolist(), strict=True))
    while agenda:
        _, left, merged = heapq.heappop(agenda)
        if expected.get(left) != merged:
            continue
        right = after[left]
        now[left], now[right] = merged, 0
        expected.pop(right, None)
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a < 0:
                continue
            expected.pop(a, None)
            if b < n:
                pair = pieces.merge(np.array([now[a]]), np.array([now[b]]))
                if pair[0] >= 0 and not skipped(draw, np.array([a]), pair, dropout)[0]:
                    expected[a] = int(pair[0])
                    heapq.heappush(agenda, (int(pieces.rank[pair[0]]), a, int(pair[0])))
    return np.array(now)


class Segmented:
    """Pieces of words at their places; keeps the merges of the words met so far."""

    def __init__(self, pieces: Pieces, dropout: float) -> None:
        self.pieces, self.dropout = pieces, dropout
        self.merges = [Merges(pieces, width) for width in WIDTHS.tolist()]

    def __call__(self, words: list[str], which: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words at all places, in order, and how many each has; ``which`` is each place's word."""
        width = np.searchsorted(WIDTHS, np.array([len(w) for w in words], np.int64))
        starts, counts = np.zeros(len(which), np.int64), np.zeros(len(which), np.int64)
        flat, total = [], 0
        for i, merges in enumerate(self.merges):
            own, here = np.flatnonzero(width == i), np.flatnonzero(width[which] == i)
            root = np.zeros(len(words), np.int64)
            root[own] = merges.roots([words[k] for k in own.tolist()])
            leaf, at = np.unique(merges.walk(root[which[here]], draws[here], self.dropout), return_inverse=True)
            values, kept = spelled(merges.symbols[leaf], self.pieces)
            starts[here], counts[here] = (total + np.cumsum(kept) - kept)[at], kept[at]
            flat.append(values)
            total += len(values)
        for k in np.flatnonzero(width[which] == len(WIDTHS)).tolist():
            values, _ = spelled(_segment_long(words[which[k]], draws[k], self.pieces, self.dropout)[None], self.pieces)
            starts[k], counts[k] = total, len(values)
            flat.append(values)
            total += len(values)
        if sum(merges.held() for merges in self.merges) > REMEMBERED_BYTES:
            for merges in self.merges:
                merges.forget()
        return np.concatenate(flat)[spread(starts, counts)], counts


def encode_texts(texts: pa.Array, keys: np.ndarray, words: Segmented) -> tuple[pa.ListArray, np.ndarray]:
    """The pieces of each text under its dropout key, and whether they decode to exactly that text."""
    marked = pc.binary_join_element_wise(pa.scalar(" "), texts, "")
    data, offsets = utf8(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked))
    if not len(data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32())), np.ones(len(texts), bool)
    # A unit is a word with the spaces before it, a line break, or spaces before a break or the end.
    space, line = data == 32, data == 10
    first = line | (space & ~np.roll(space, 1)) | np.roll(line, 1)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    units = np.flatnonzero(first)
    ends = pa.py_buffer(np.append(units, len(data)).astype(np.int64))
    spans = pa.LargeStringArray.from_buffers(len(units), ends, pa.py_buffer(np.ascontiguousarray(data)))
    coded = spans.dictionary_encode()
    text = np.searchsorted(offsets, units, "right") - 1
    draws = mix(keys[text] + (units - offsets[text]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ids, counts = words(coded.dictionary.to_pylist(), coded.indices.to_numpy(), draws)
    sizes = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(units, offsets)]
    back = words.pieces.decode(ids)
    wrong = np.flatnonzero(back != data) if len(back) == len(data) else np.arange(len(data))
    lossless = np.diff(np.searchsorted(wrong, offsets)) == 0
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(ids)), lossless


def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``(doc_id, pieces, lossless)`` for every row.

    Each merge is left out with the chance ``dropout``, drawn anew for every word
    of every document from ``seed``. ``lossless`` says that decoding the pieces
    gives back exactly the text, which holds for every text. Null and empty texts
    have no pieces. ``model`` is read here, once, and sent to the tasks.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model))
    words: list[Segmented] = []

    def one_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not words:
            words.append(Segmented(pieces.value, dropout))
        keys = np.array([xxhash.xxh64_intdigest(f"{seed}:{x}") for x in batch.column("doc_id").to_pylist()], np.uint64)
        lists, lossless = encode_texts(batch.column("text"), keys, words[0])
        return pa.record_batch([batch.column("doc_id"), lists, pa.array(lossless)], ["doc_id", "pieces", "lossless"])

    return map_slices(documents(docs), one_slice, "doc_id bigint, pieces array<int>, lossless boolean", SLICE_BYTES)


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents under a dropout of one merge in ten."""
    return encode(read_table(spark, tables_dir, "documents"), model_path())
