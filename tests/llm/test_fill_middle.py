"""Fill-in-the-middle texts against a plain version that slices and joins."""

from __future__ import annotations

import hashlib
import re

from pricewell.llm.fill_middle import filled_in_middle, restored


def plain(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, rest, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or rest % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if order % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_put_back(spark):
    texts = ["ab cd, ef!", "", None, " ", "x", "éa中b 😀😀c\n\n", "a<P>b", "<S", "<", "ab<", "P>", "S><M", "\x00z", "word " * 30_000, "y" * 100_000]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(150)]
    rows += [(None, "no id", None), rows[5], (-3, "negative", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    out = restored(filled_in_middle(df)).collect()
    assert len(out) == len(rows) and {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert restored(filled_in_middle(df.where("false"))).count() == 0
