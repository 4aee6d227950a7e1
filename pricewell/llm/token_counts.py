"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at each
character of a word. Going through them, the best score and the number of its
pieces are carried from character to character; that is all a count needs. As
in the tokenizer, only a strictly better score replaces an earlier one, so on a
tie the piece that begins first wins. No piece goes on from another character
to a space, so words are counted alone, and once per worker while cached.
"""

from __future__ import annotations

from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.pieces import WORD, default_model, read_pieces
from pricewell.llm.words import CACHED_WORDS, map_batches
from pricewell.sources.tables import table_path

UNKNOWN = 10.0  # a character without a piece scores this much less than the worst piece
STANDINS = "﷐﷑﷒﷓"  # for characters without a piece, by their bytes in UTF-8


class WordCounts(dict):
    """Number of pieces of each word (with its leading spaces)."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.single = {text for text, _ in pieces if len(text) == 1} - set(STANDINS)
        self.automaton = ahocorasick.Automaton()
        for text, score in pieces:
            self.automaton.add_word(text, (len(text), score, 1))
        worst = min(score for _, score in pieces) - UNKNOWN
        for n, char in enumerate(STANDINS, 1):
            self.automaton.add_word(char, (1, worst, n))  # one piece for each byte
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        text = word
        if new := set(word) - self.single:
            text = word.translate({ord(c): STANDINS[len(c.encode()) - 1] for c in new})
        best, count = [0.0] + [-inf] * len(text), [0] * (len(text) + 1)
        for end, (length, score, n) in self.automaton.iter(text):  # by end, the longest first
            start = end + 1 - length
            if (total := best[start] + score) > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[start] + n
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; 0 for null and empty ones."""
        return sum(map(self.__getitem__, WORD.findall(f" {text}"))) if text else 0


def counted(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_chars and n_tokens of every row of ``documents`` (doc_id, text)."""
    pieces = [(text, score) for _, text, score in read_pieces(model or default_model())[0]]

    def build():
        counts = WordCounts(pieces)

        def step(batch: pa.RecordBatch) -> dict:
            texts = batch.column(1).to_pylist()
            return {"doc_id": batch.column(0), "n_chars": pa.array([len(t or "") for t in texts], pa.int64()), "n_tokens": pa.array(map(counts.count, texts), pa.int64())}
        return step

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), build, "doc_id long, n_chars long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    return counted(spark.read.parquet(table_path(data_dir, "documents")))
