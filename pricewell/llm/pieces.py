"""SentencePiece encoding with seeded merge-dropout, and decoding.

A text is cut before each run of spaces: no piece goes on from another
character to a space, so each such word is segmented alone. Its characters are
merged pair by pair, best score first and leftmost on ties. A candidate merge is
skipped if the hash of seed, document, copy, word place and merge is under the
dropout share, so that each occurrence of a word is cut on its own; without
dropout the pieces are those of the tokenizer. Pieces always decode to the exact text:
characters without a piece, and the piece alphabet's own sign for a space, are
given as bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.words import map_batches, numbered
from pricewell.sources.tables import table_path

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(" +[^ ]*")
CELLS = 1 << 18  # symbols merged at once
NEVER = np.iinfo(np.int32).max


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(model: str) -> tuple[list[tuple[int, str, float]], np.ndarray, int]:
    """(id, text, score) of the ordinary pieces, the id of each byte, and the number of ids."""
    p = sentencepiece.SentencePieceProcessor(model_file=model)
    special = lambda i: p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)
    pieces = [(i, p.id_to_piece(i).replace(SPACE, " "), p.get_score(i)) for i in range(p.get_piece_size()) if not special(i)]
    if any(re.search("[^ ] ", text) for _, text, _ in pieces):
        raise ValueError("pieces that go on over a space can't be merged word by word")
    return pieces, np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32), p.get_piece_size()


def mixed_hash(*parts) -> np.ndarray:
    """A 64-bit hash of integers, element by element."""
    out = np.array([0x243F6A8885A308D3], np.uint64)
    for x in parts:
        out = (out ^ np.asarray(x).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def skipped(dropout: float, *merge) -> np.ndarray:
    """Whether dropout skips merges, given as the word's key, the piece made, its start and its middle."""
    return mixed_hash(*merge) < np.uint64(int(dropout * (2**64 - 1)))


class MergeTables:
    """Merges of a byte-pair model as sorted arrays, small enough to go along with each task."""

    def __init__(self, model: str):
        pieces, self.byte_ids, n = read_pieces(model)
        ids = {text: i for i, text, _ in pieces}
        self.texts = [b""] * n
        for i, text, _ in pieces:
            self.texts[i] = text.encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.chars = [(ord(text), i) for i, text, _ in pieces if len(text) == 1]
        _, rank = np.unique([-score for _, _, score in pieces], return_inverse=True)
        merges = [(ids[text[:k]] << 32 | ids[text[k:]], r, i) for (i, text, _), r in zip(pieces, rank) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
        self.pairs, self.ranks, self.merged = np.array(sorted(merges), np.int64).T.copy()

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all characters, and how many each word has."""
        table = np.full(0x110000, -1, np.int32)
        for char, i in self.chars:
            table[char] = i
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ids = table[points]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        new = ids < 0
        if new.any():
            width = np.where(new, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), 1)
            raw = np.frombuffer(points[new].tobytes().decode("utf-32-le").encode(), np.uint8)
            ids, word, new = (np.repeat(x, width) for x in (ids, word, new))
            ids[new] = self.byte_ids[raw]
        return ids, np.bincount(word, minlength=len(words))

    def segment(self, words: list[str], keys: np.ndarray | None = None, dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all words, one after another, the number of each word's pieces, and the merges made.

        ``keys`` tell the words apart for dropout; then merges aren't listed.
        They are columns of the word's place, the piece made, its start and its
        middle, word by word.
        """
        ids, sizes = self.symbols(words)
        start = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        out, counts, at = np.empty_like(ids), np.zeros(len(words), np.int64), 0
        made = [np.empty((4, 0), np.int32)]
        while at < len(order):
            # as many words as fit, of about one length
            long = np.maximum.accumulate(sizes[order[at : at + CELLS]])
            n = max(1, int(np.searchsorted(long * np.arange(1, len(long) + 1), CELLS)))
            rows = order[at : at + n]
            at += n
            grid = np.full((len(rows), int(sizes[rows].max()) + 1), -1, np.int64)
            filled = np.arange(grid.shape[1]) < sizes[rows, None]
            grid[filled] = ids[(start[rows, None] + np.arange(grid.shape[1]))[filled]]
            for row, *merge in self._merge(grid, None if keys is None else keys[rows], dropout):
                if keys is None:
                    made.append(np.array([rows[row], *merge], np.int32))
            left = grid >= 0
            counts[rows] = left.sum(1)
            row, place = np.nonzero(left)
            out[start[rows[row]] + (np.cumsum(left, 1) - 1)[row, place]] = grid[row, place]
        merges = np.concatenate(made, 1)
        return (out[np.arange(len(out)) - np.repeat(start, sizes) < np.repeat(counts, sizes)], counts,
                merges[:, np.argsort(merges[0], kind="stable")])

    def _merge(self, grid: np.ndarray, keys: np.ndarray | None, dropout: float) -> Iterator[tuple[np.ndarray, ...]]:
        """Merge each row's symbols in place; a merged symbol stays at its start, -1 at the rest.

        Gives the rows, pieces, starts and middles of each step's merges.
        """
        rows, width = grid.shape
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        agenda, into = np.full((rows, width), NEVER, np.int32), np.zeros((rows, width), np.int32)

        def look(r: np.ndarray, a: np.ndarray) -> None:
            """Put the pairs that begin at a on the agenda, unless they are no piece or dropped."""
            b = np.minimum(after[r, a], width - 1)
            left, right = grid[r, a], grid[r, b]
            pair = left << 32 | right
            k = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            ok = (left >= 0) & (right >= 0) & (self.pairs[k] == pair)
            if dropout:
                ok &= ~skipped(dropout, keys[r], self.merged[k], a, b)
            agenda[r, a] = np.where(ok, self.ranks[k], NEVER)
            into[r, a] = self.merged[k]

        look(*(x.ravel() for x in np.indices((rows, width - 1))))
        live = np.arange(rows)
        while len(live):
            a = agenda[live].argmin(1)
            more = agenda[live, a] < NEVER
            live, a = live[more], a[more]
            b = after[live, a]
            c = after[live, b]
            yield live, into[live, a], a, b
            grid[live, a], grid[live, b] = into[live, a], -1
            agenda[live, b] = NEVER
            after[live, a] = c
            inner = c < width
            before[live[inner], c[inner]] = a[inner]
            look(live, a)
            left = before[live, a]
            look(live[left >= 0], left[left >= 0])

    def encode(self, texts: list[str | None], keys: np.ndarray, seed: int, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and the number of each text's pieces.

        Equal words share a segmentation where dropout skips none of its
        merges: then it is what they would get on their own.
        """
        words = [WORD.findall(f" {text}") if text else [] for text in texts]
        n = np.fromiter(map(len, words), np.int64, len(words))
        if not n.sum():
            return np.empty(0, np.int32), n
        which, distinct = numbered(chain.from_iterable(words))
        ids, sizes, merges = self.segment(distinct)
        if dropout:
            place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            keys = mixed_hash(seed, np.repeat(keys, n), place)
            steps = np.bincount(merges[0], minlength=len(distinct))
            varied = self._varied(which, steps, merges, keys, dropout)
            more, counts, _ = self.segment([distinct[i] for i in which[varied]], keys[varied], dropout)
            which[varied] = len(distinct) + np.arange(len(varied))
            ids, sizes = np.concatenate([ids, more]), np.concatenate([sizes, counts])
        size = sizes[which]
        end = np.cumsum(size)
        at = np.arange(end[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - (end - size), size)
        return ids[at], np.diff(np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(n)])])

    @staticmethod
    def _varied(which: np.ndarray, steps: np.ndarray, merges: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Places of the words of which dropout skips a merge, looked at in blocks of about CELLS merges."""
        first, own = np.cumsum(steps) - steps, steps[which]
        total = np.cumsum(own)
        edges = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], CELLS)), len(which)))
        out = [np.empty(0, np.int64)]
        for a, b in zip(edges, edges[1:]):
            n = own[a:b]
            word = np.repeat(np.arange(a, b), n)
            at = np.arange(len(word)) + np.repeat(first[which[a:b]] - (np.cumsum(n) - n), n)
            out.append(np.unique(word[skipped(dropout, keys[word], *merges[1:, at])]))
        return np.concatenate(out)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of piece ids."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode()


def encoded(documents: DataFrame, model: str | None = None, seed: int = 0, dropout: float = 0.1, copy: str | None = None) -> DataFrame:
    """``documents`` (doc_id, text and any others) with piece_ids and lossless.

    ``lossless`` says that decoding piece_ids gave the text again. A null text
    has null piece_ids, an empty one none. Rows of equal doc_id and text get
    equal pieces with one seed, unless their numbers in the column ``copy``
    differ. Existing columns of the added names are replaced.
    """
    tables = MergeTables(model or default_model())
    kept = documents.drop("piece_ids", "lossless")
    names = kept.columns
    at = names.index("text")

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            texts = batch.column(at).to_pylist()
            keys = batch.column(len(names)).to_numpy()
            ids, n = tables.encode(texts, keys, seed, dropout)
            ends = np.concatenate([[0], np.cumsum(n)])
            same = [None if t is None else tables.decode(ids[a:b].tolist()) == t for t, a, b in zip(texts, ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()), mask=batch.column(at).is_null())
            return {c: batch.column(i) for i, c in enumerate(names)} | {"piece_ids": lists, "lossless": pa.array(same, pa.bool_())}
        return step

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    key = F.xxhash64("doc_id", "text", *filter(None, [copy]))
    return map_batches(kept.withColumn("_key", key), build, f"{fields}, piece_ids array<int>, lossless boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document under merge-dropout, checked by decoding."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.col("text").cast("string"))
    out = encoded(documents)
    return out.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "lossless")
