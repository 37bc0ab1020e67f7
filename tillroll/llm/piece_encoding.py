"""SentencePiece encoding and decoding that runs on many words at once.

Texts are cut in front of white space.  Each different word of a batch is
encoded once, together with all words of its length; the hashes of substrings
are looked up among the sorted hashes of the pieces.  Unigram models take the
segmentation of the highest total score: a Viterbi search keeps the best last
piece of every position as a back-pointer.  In byte-pair models a score is only
the order of merging, so their words are merged step by step instead, long
runs without white space by themselves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import table, unused_name
from tillroll.llm.words import byte_hashes, pieces, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
BATCH_BYTES = 2 << 20
# Bytes of words searched at once; bounds the table of matches.
BLOCK_BYTES = 200_000
# Words beyond this many bytes are merged one by one, in time that follows their length.
LONG_WORD = 200


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs, one after the other."""
    begin = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - begin, sizes)


class PieceModel:
    """The pieces of a SentencePiece model with byte fallback, as numpy tables."""

    def __init__(self, texts: list[bytes], scores: np.ndarray, ordinary: np.ndarray, byte_ids: np.ndarray) -> None:
        """``texts`` are the pieces' bytes with spaces for space marks; ``ordinary`` pieces take part in the search."""
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.scores = scores.astype(np.float64)
        # A byte on its own costs more than any piece.
        self.scores[byte_ids] = self.scores[ordinary].min() * 2 - 1
        self.byte_ids, self.longest = byte_ids, int(self.sizes[ordinary].max())
        hashes = byte_hashes(self.data, self.starts[ordinary], self.starts[ordinary] + self.sizes[ordinary])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], ordinary[order]
        # Byte-pair models number nearly all pieces in the order of merging: 0, -1, -2 and so on.
        self.merges = bool(np.mean(self.scores[ordinary] == -np.arange(len(ordinary))) > 0.9)
        self.ranks = {texts[k]: -float(self.scores[k]) for k in ordinary} if self.merges else {}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        texts, ordinary, byte_ids = [], [], np.full(256, -1)
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                byte_ids[int(piece[3:5], 16)] = k
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                texts.append(b"")
            else:
                ordinary.append(k)
                texts.append(piece.replace(SPACE_MARK, " ").encode())
        if (byte_ids < 0).any():
            raise ValueError("the model has no pieces for single bytes, so not every text can be restored")
        return cls(texts, np.array([model.get_score(k) for k in range(len(texts))]), np.array(ordinary), byte_ids)

    def _search(self, data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of equally long words end to end, and how many each word has."""
        n, most = len(starts), min(self.longest, length)
        place = starts[:, None] + np.arange(length)
        match = np.full((n, length, most), -1, dtype=np.int32)
        match[:, :, 0] = self.byte_ids[data[place]]
        for size in range(1, most + 1):
            at = place[:, : length - size + 1]
            found = self._lookup(data, at.reshape(-1), np.full(at.size, size)).reshape(at.shape)
            match[:, : length - size + 1, size - 1][found >= 0] = found[found >= 0]
        gain = np.where(match >= 0, self.scores[match], -np.inf)
        best = np.zeros((n, length + 1))
        back = np.zeros((n, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(most, end) + 1)
            total = best[:, end - sizes] + gain[:, end - sizes, sizes - 1]
            back[:, end] = total.argmax(axis=1) + 1
            best[:, end] = total.max(axis=1)
        line, end, steps = np.arange(n), np.full(n, length), []
        while len(line):
            size = back[line, end[line]]
            end[line] -= size
            steps.append((line, match[line, end[line], size - 1]))
            line = line[end[line] > 0]
        words, ids = (np.concatenate([s[k] for s in steps[::-1]]) for k in (0, 1))
        order = np.argsort(words, kind="stable")
        return ids[order], np.bincount(words, minlength=n)

    def _lookup(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces that equal the given substrings, else -1."""
        hashes = byte_hashes(data, starts, starts + sizes)
        k = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[k] == hashes, self.ids[k], -1)

    def _merge(self, data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``_search``, by merging neighbours: always the pair whose joint piece has the best score, the left one of equals."""
        n = len(starts)
        if length > LONG_WORD:
            parts = [self._merge_long(data[start : start + length].tobytes()) for start in starts]
            word = np.repeat(np.arange(n), [len(at) for at in parts])
            at = np.concatenate(parts)
            size = np.where(np.append(word[1:] == word[:-1], False), np.append(at[1:], 0), length) - at
            return self._numbered(data, starts, word, at, size)
        line = np.arange(n)
        # Characters to begin with: for each start its size, and the start before it.
        opens = (data[starts[:, None] + np.arange(length)] & 0xC0) != 0x80
        opens[:, 0] = True
        sizes, before = np.zeros((n, length + 1), dtype=np.int64), np.full((n, length + 1), -1)
        word, at = np.nonzero(opens)
        same = word[1:] == word[:-1]
        sizes[word, at] = np.where(np.append(same, False), np.append(at[1:], 0), length) - at
        before[word[1:][same], at[1:][same]] = at[:-1][same]
        gain = np.full((n, length + 1), -np.inf)

        def weigh(word: np.ndarray, at: np.ndarray) -> None:
            """Score of joining each part with the next one."""
            after = at + sizes[word, at]
            some = after < length
            gain[word[~some], at[~some]] = -np.inf
            word, at, after = word[some], at[some], after[some]
            joint = self._lookup(data, starts[word] + at, sizes[word, at] + sizes[word, after])
            gain[word, at] = np.where(joint >= 0, self.scores[joint], -np.inf)

        weigh(word, at)
        while len(line):
            at = gain[line].argmax(axis=1)
            good = gain[line, at] > -np.inf
            line, at = line[good], at[good]
            after = at + sizes[line, at]
            sizes[line, at] += sizes[line, after]
            sizes[line, after], gain[line, after] = 0, -np.inf
            beyond = at + sizes[line, at]
            before[line, beyond] = at
            weigh(line, at)
            left = before[line, at]
            weigh(line[left >= 0], left[left >= 0])

        word, at = np.nonzero(sizes[:, :length])
        return self._numbered(data, starts, word, at, sizes[word, at])

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Where the parts of one long word begin after merging; a heap holds the pairs that could be joined."""
        end = len(word)
        opens = [0, *(k for k in range(1, end) if word[k] & 0xC0 != 0x80)]
        # For the start of each part where the next one begins, and the part before it.
        after, before = dict(zip(opens, [*opens[1:], end], strict=True)), dict(zip(opens[1:], opens, strict=False))

        def joined(at: int) -> tuple[float, int, int] | None:
            stop = after.get(after[at])
            rank = None if stop is None else self.ranks.get(word[at:stop])
            return None if rank is None else (rank, at, stop)

        heap = [pair for pair in map(joined, opens) if pair]
        heapify(heap)
        while heap:
            _, at, stop = heappop(heap)
            # Parts only grow, so a pair that still ends at the same place is the one that was weighed.
            if at not in after or after.get(after[at]) != stop:
                continue
            del after[after[at]]
            after[at], before[stop] = stop, at
            for pair in (joined(at), joined(before[at]) if at else None):
                if pair:
                    heappush(heap, pair)
        return np.array(sorted(after))

    def _numbered(self, data: np.ndarray, starts: np.ndarray, word: np.ndarray, at: np.ndarray, size: np.ndarray):
        """Piece numbers of the words' parts; characters without a piece become single bytes."""
        ids = self._lookup(data, starts[word] + at, size)
        count = np.where(ids < 0, size, 1)
        single = self.byte_ids[data[_ragged(starts[word] + at, count)]]
        counts = np.bincount(word, count, len(starts)).astype(np.int64)
        return np.where(np.repeat(ids < 0, count), single, np.repeat(ids, count)), counts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts end to end, and where each text's begin. Null counts as empty."""
        source, offsets = text_bytes(column)
        some = np.diff(offsets) > 0
        # A space goes in front of each text that is not empty, as in front of any other word.
        data = np.insert(source, offsets[:-1][some], 0x20)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        text_at = offsets + np.concatenate(([0], np.cumsum(some)))
        blank = (data == 0x20) | (data == 0x0A)
        cut = blank & np.concatenate(([True], (data[1:] == 0x0A) | ~blank[:-1]))
        cut[text_at[:-1][some]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(byte_hashes(data, starts, ends), return_index=True, return_inverse=True)
        length = (ends - starts)[first]
        order = np.argsort(length, kind="stable")
        search = self._merge if self.merges else self._search
        found, sizes, at = [], np.zeros(len(first), dtype=np.int64), 0
        while at < len(order):
            size = int(length[order[at]])
            same = int(np.searchsorted(length[order], size, side="right"))
            stop = min(same, at + max(1, BLOCK_BYTES // size))
            ids, counts = search(data, starts[first[order[at:stop]]], size)
            found.append(ids)
            sizes[order[at:stop]] = counts
            at = stop
        begin = np.zeros(len(first), dtype=np.int64)
        begin[order] = np.cumsum(sizes[order]) - sizes[order]
        ids = np.concatenate(found)[_ragged(begin[which], sizes[which])]
        ends_at = np.concatenate(([0], np.cumsum(sizes[which])))
        return ids, ends_at[np.searchsorted(starts, text_at)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of lists of piece numbers, without the space in front."""
        sizes = self.sizes[ids]
        data = self.data[_ragged(self.starts[ids], sizes)]
        offsets = np.concatenate(([0], np.cumsum(sizes)))[first]
        some = np.diff(offsets) > 0
        data = np.delete(data, offsets[:-1][some])
        offsets = offsets - np.concatenate(([0], np.cumsum(some)))
        return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces(docs: DataFrame, model_path: str | None = None, text_col: str = "text", name: str = "piece_ids") -> DataFrame:
    """The documents with a column ``name``: the piece numbers of their texts.

    ``model_path`` is read by the driver; by default it is the 32k model in
    the folder that TOKENIZER_DIR names.  Every text is encoded in full and
    ``decode_pieces`` restores it exactly, characters without a piece and
    literal space marks included.  Null and empty texts have no pieces.  If
    the documents have a column ``name``, underscores are added to the new one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(PieceModel.load(_model_path(model_path)))
    name = unused_name(docs, name)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_col, BATCH_BYTES):
                ids, first = sent.value.encode(piece.column(text_col))
                yield piece.append_column(name, pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32))))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(encode, f"{fields}, `{name}` array<int>")


def decode_pieces(encoded: DataFrame, model_path: str | None = None, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """The rows with a column ``name``: the text of their piece numbers; null lists give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(PieceModel.load(_model_path(model_path)))
    name = unused_name(encoded, name)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(ids_col)
                sizes = np.array([0, *(len(x) if x.is_valid else 0 for x in ids)])
                yield part.append_column(name, sent.value.decode(ids.flatten().to_numpy(), np.cumsum(sizes)).cast(pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, `{name}` string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece numbers, their count, and whether decoding them restores the text."""
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"))
    decoded = decode_pieces(encoded)
    return decoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
