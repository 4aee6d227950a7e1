"""Fill-in-the-middle training texts by block rotation.

A text is cut into prefix, middle and suffix between tokens (a run of A-Z and a-z,
or any other single character). In the UTF-8 bytes of the text each part gets its
sentinel in front; then neighbouring blocks are exchanged in place, by reversing
each of the two and then both together. The same exchange, with the lengths
turned round, gives the text back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.words import map_batches
from pricewell.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"  # each begins with a character that none has further on


def starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Of each byte, whether a character starts there, and whether a token does."""
    raw = np.frombuffer(text, np.uint8)
    character = (raw & 0xC0) != 0x80
    letter = ((raw | 32) - np.uint8(97)) < 26
    token = character.copy()
    token[1:] &= ~(letter[1:] & letter[:-1])
    return character, token


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks start to middle and middle to end in place, by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two bytes, as prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def put_back(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    suffix, middle, end = output.index(SUFFIX), output.index(MIDDLE), len(output)
    if form == "psm":
        exchange(buffer, suffix, middle, end)
        middle, suffix = suffix, suffix + end - middle
    else:
        prefix = output.index(PREFIX)
        exchange(buffer, 0, prefix, end)
        middle, suffix = middle - prefix, end - prefix
    for at, sentinel in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def filled_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``documents`` (doc_id, text and any others) with n, form, prefix_chars, middle_chars and output.

    n counts the text's tokens. ``percent`` % of the documents are rearranged, of
    these ``suffix_first`` % in the form spm, the others in psm. The rest stay
    plain, with null lengths; so do texts that are empty or hold a sentinel. Cuts
    and form depend on doc_id and ``seed`` alone. A null text counts as empty, a
    null doc_id as an id of its own; repeated rows get equal results. Existing
    columns of the added names are replaced.
    """
    kept = documents.drop("n", "form", "prefix_chars", "middle_chars", "output")
    names = kept.columns
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)))
    rows = kept.select("*", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("_text"), draws.alias("_draws"))

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            out = []
            for text, (one, two, rest, order) in zip(batch.column(len(names)).to_pylist(), batch.column(len(names) + 1).to_pylist()):
                character, token = starts(text)
                at = np.append(np.flatnonzero(token), len(text))
                n = len(at) - 1
                if not n or rest % 100 >= percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                    out.append((n, "plain", None, None, text))
                    continue
                first, second = at[sorted((one % (n + 1), two % (n + 1)))].tolist()
                form = "spm" if order % 100 < suffix_first else "psm"
                out.append((n, form, np.count_nonzero(character[:first]), np.count_nonzero(character[first:second]), rearranged(text, first, second, form)))
            n, form, prefix, middle, output = zip(*out)
            return {c: batch.column(i) for i, c in enumerate(names)} | {
                "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()), "prefix_chars": pa.array(prefix, pa.int64()),
                "middle_chars": pa.array(middle, pa.int64()), "output": pa.array(output, pa.binary()).cast(pa.string())}
        return step

    return map_batches(rows, build, f"{_fields(kept)}n long, form string, prefix_chars long, middle_chars long, output string")


def restored(examples: DataFrame) -> DataFrame:
    """``examples`` (form, output and any others) with restored, the text before it was rearranged.

    Null where form or output is; an existing column of that name is replaced.
    """
    kept = examples.drop("restored")
    names = kept.columns
    form, output = names.index("form"), names.index("output")

    def build():
        def step(batch: pa.RecordBatch) -> dict:
            pairs = zip(batch.column(output).cast(pa.binary()).to_pylist(), batch.column(form).to_pylist())
            texts = [None if None in (o, f) else put_back(o, f) for o, f in pairs]
            return {c: batch.column(i) for i, c in enumerate(names)} | {"restored": pa.array(texts, pa.binary()).cast(pa.string())}
        return step

    return map_batches(kept, build, f"{_fields(kept)}restored string")


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, checked by putting it back."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    out = restored(filled_in_middle(documents).drop("text"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
