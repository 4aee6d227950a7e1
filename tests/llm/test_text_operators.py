"""Each text operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from pricewell.llm import jaccard, language, mixing, pieces, quality, secrets, token_counts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n: int, seed: int = 1) -> list[tuple]:
    """Invented documents: random words, near and exact copies, and odd rows."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("aeinorst", k=r.randint(1, 9))) for _ in range(400)] + ["Ünï", "中文", "▁", "a b", "😀"]
    rows = []
    for i in range(n):
        words = r.choices(vocabulary, k=r.choice([1, 2, 3, 8, 12, 40, 150]))
        if rows and r.random() < 0.5:  # a copy with a few words changed
            words = (r.choice(rows)[1] or "").split(" ")
            for _ in range(r.randint(0, 1 + len(words) // 20)):
                words[r.randrange(len(words))] = r.choice(vocabulary)
        rows.append((i, " ".join(words), r.choice(["en", "de"]), r.choice(["a", "a", "b", "c", None]), 0))
    odd = ["", " ", None, "\n\t  \n", "  two  spaces ", "x" * 3000, "THE the The", "a b", "tab\tand\x0bmore\x0c\r\n end", "a b\u0085c"]
    return rows + [(n + i, t, None, None, None) for i, t in enumerate(odd)] + [rows[0], (None, rows[1][1], "en", "a", 0)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = made_up(150)
    return rows, spark.createDataFrame(rows, DOCUMENTS).withColumn("key", F.lit("clash")).withColumn("component", F.lit(1)).repartition(5)


def plain_components(rows, size, percent):
    sets = []
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[j : j + size]) for j in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets.append((i, frozenset(runs)))
    label = {i: i for i, _ in sets if i is not None}
    links = [(i, j) for i, a in sets for j, b in sets if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b)]
    while any(label[i] != label[j] for i, j in links):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return sets, label


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_are_the_components_of_all_links(documents, size, percent):
    rows, df = documents
    sets, label = plain_components(rows, size, percent)
    got = Counter(map(tuple, jaccard.near_duplicates(df, size, percent).collect()))
    copied = label[rows[1][0]]  # of the row without doc_id
    assert got == Counter((i, len(s), copied if i is None else label[i]) for i, s in sets)


def test_rows_without_id_go_with_their_near_duplicates(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a)] * 20 + [(7, a), (9, a), (None, a + " more")] + [(None, b)] * 20 + [(3, c), (3, c), (-4, "of its own")]
    left = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([(7, a), (None, b), (3, c), (-4, "of its own")])


def test_near_duplicates_of_nothing(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_groups_stay_whole_after_a_join_that_becomes_a_broadcast(spark, tmp_path):
    shingles = np.arange(50, dtype=np.uint64)
    rows = [(g, i, i, 50, jaccard.bitmap(shingles), 0, 0, 0) for g in range(6) for i in range(40)]
    spark.createDataFrame(rows, "grp long, doc_id long, component long, n_shingles long, bitmap binary, earlier0 long, earlier1 long, earlier2 long") \
         .repartition(8, "doc_id").write.parquet(str(tmp_path / "members"))
    spark.range(6).toDF("grp").write.parquet(str(tmp_path / "some"))
    # the plan begins with a shuffled join, which turns out to be small
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        members = spark.read.parquet(str(tmp_path / "members")).join(spark.read.parquet(str(tmp_path / "some")), "grp", "left_semi")
        found = jaccard.candidates(members, 90, spanning=False).groupBy("grp").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert {r["grp"]: r["count"] for r in found} == {g: 40 * 39 // 2 for g in range(6)}


def test_blocks_of_large_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 8)
    r = random.Random(3)
    base = [str(r.random()) for _ in range(60)]
    rows = [(i, " ".join(base[:k] + [f"new{i}"] + base[k + 1 :])) for i, k in enumerate(r.choices(range(60), k=60))]
    _, label = plain_components(rows, 1, 90)
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 90).collect()}
    assert got == label


def test_pieces_without_dropout_are_the_tokenizers():
    model = pieces.default_model()
    p, tables = sentencepiece.SentencePieceProcessor(model_file=model), pieces.MergeTables(model)
    texts = [t for _, t, *_ in made_up(60) if t and "▁" not in t] + ["   leading", "end   ", "a\nb", "é" * 50, "\x00"]
    ids, n = tables.encode(texts, np.arange(len(texts)), 0, 0.0)
    ends = np.cumsum(n)
    assert [ids[a:b].tolist() for a, b in zip(ends - n, ends)] == p.encode(texts)


def test_merge_dropout_varies_pieces_and_decodes(documents):
    rows, df = documents
    first, again = (pieces.encoded(df, dropout=0.2, seed=7).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert all(r.lossless or r.text is None for r in first) and len(first) == len(rows)
    assert sorted(map(str, pieces.encoded(df, dropout=0.2, seed=8).collect())) != sorted(map(str, first))
    many = pieces.encoded(df.sparkSession.createDataFrame([(1, "transformation " * 200)], "doc_id long, text string"), dropout=0.3).first()
    assert len(set(many.piece_ids)) > 6  # one word, cut in many ways


def test_merge_dropout_is_drawn_for_each_occurrence():
    tables = pieces.MergeTables(pieces.default_model())
    words, docs = ["transformation", "of", "the"] * 500, np.arange(20)
    ids, n = tables.encode([" ".join(words)] * 20, docs, 5, 0.1)
    keys = pieces.mixed_hash(5, np.repeat(docs, len(words)), np.tile(np.arange(len(words)), 20))
    alone, sizes, _ = tables.segment([f" {w}" for w in words] * 20, keys, 0.1)
    assert ids.tolist() == alone.tolist() and n.sum() == sizes.sum()
    cuts = Counter(tuple(x) for x in np.split(alone, np.cumsum(sizes)[:-1]))
    assert sum(tables.decode(list(x)) == "transformation" for x in cuts) > 30
    whole = {tables.decode(list(x)): m for x, m in cuts.items() if len(x) == 1}
    # " o" then " of"; or, if the first is skipped, "of" then " of": each merge is skipped one time in ten
    assert abs(whole["of"] / 10000 - (0.9**2 + 0.1 * 0.9**2)) < 0.015


def test_copies_of_a_document_are_cut_anew(spark):
    rows = [(1, "the transformation of words " * 20, i) for i in (1, 2, 2)]
    a, b, c = pieces.encoded(spark.createDataFrame(rows, "doc_id long, text string, copy_no int"), copy="copy_no").orderBy("copy_no").collect()
    assert a.piece_ids != b.piece_ids == c.piece_ids and a.lossless and b.lossless


def test_token_counts_are_a_unigram_tokenizers(documents):
    rows, df = documents
    found, byte_ids, n = pieces.read_pieces(pieces.default_model())
    vocabulary = [("<unk>", -1e9)] + [(f"<0x{b:02X}>", -1e9) for b in range(256)] + [(t, s) for _, t, s in found]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    got = {r.doc_id: r.n_tokens for r in token_counts.counted(df).where("doc_id is not null").collect()}
    for i, text, *_ in rows:
        if i is not None and "x" * 3000 != text:
            assert got[i] == (len(tokenizer.encode(" " + text).ids) if text else 0), text


def test_quality_counts(documents):
    def plain(text):
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)
    texts = [t for _, t, *_ in documents[0]] + ["a b c a b c a b", "a a a a", "x\nx\n\n\nx y\nx y", "#a| <b>\n#a| <b>"]
    for text in texts:
        assert quality.text_counts(text.encode() if text is not None else None)[:5] == plain(text), text


def test_quality_cutoffs_hold_their_risk(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("aeinorst", k=6))
    rows = [(i, " ".join(word() + ("##" if i % 10 == 0 else "") for _ in range(60)), "en") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0), 0) for i, *_ in rows], "doc_id long, quality int, toxic int")
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in got)
    assert quality.at_most(2, 10, 0.3) == pytest.approx(0.3827827864)
    few = quality.quality_verdicts(spark.createDataFrame(rows[:100], "doc_id long, text string, lang string"), labels).collect()
    assert all(r.kept for r in few)  # too few labels to show anything
    assert not quality.quality_verdicts(spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string"), labels).first().kept


def test_languages_of_held_out_texts(spark, sf):
    rows = language.document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows) > 100


def test_language_costs_are_those_of_a_context_tree(spark):
    trees = language.learn(spark.createDataFrame([(1, "ab ab ac", "x"), (2, "zz", "y"), (3, None, "x"), (None, "q", "x")], DOCUMENTS.split(", lang")[0] + ", lang string"))
    assert trees.langs == ["x", "y"]
    gram = language.grams([b"ab"])[0]
    # after " a": b twice and c once, so 2 of 3 + 2 kinds
    assert 2 ** -trees.bits(gram)[2, 0] == pytest.approx(2 / 5)
    # d never followed: an escape of 2 / 5 there, in the context "a" and of 1 / 3 .. in the empty one, then 1 / 256
    new = trees.bits(language.grams([b"ad"])[0])[2, 0]
    empty = 4 / (9 + 4)  # bytes: space, a, b, c
    assert 2**-new == pytest.approx((2 / 5) ** 3 * empty / 256)
    assert trees.predict([None, "", "12 34", "ab", "ZZ"])[0] == ["und", "und", "und", "x", "y"]


def test_language_without_anything_learned(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    one = spark.createDataFrame([(1, "text", None, None, 0)], DOCUMENTS)
    assert language.identify(one, language.learn(empty)).first().lang_pred == "und"


def test_mix_fills_its_targets(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(1, 80), r.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)] + [(9000, None, "b"), (9001, "", "zz"), (9002, "one", "zzz")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got, again = mixing.mix(df).collect(), mixing.mix(df.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    total = sum(r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 80 and own[0].target <= 3 * own[0].source_size
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)
    assert max(r.copies for r in got) <= 3
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_secrets_made_up_for_this_test(spark):
    r = random.Random(4)
    key = lambda chars, n: "".join(r.choices(chars, k=n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f'é Password = "{key(base64, 9)}" then', f"AKIA{key('ABCXYZ0123', 16)} AKIASHORT", f"x {key('0123456789abcdef', 40)}", "api_key:abc", None, "",
             f"plain {key(base64, 48)} words", "user_name_2024_of_the_first_department_of_history_1"] + ["chapter_one_section_two_paragraph_three_1"] * 200
    rows = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [[(texts[i][s.start : s.stop], secrets.ORDER[s.kind]) for s in row.found] for i, row in enumerate(rows)]
    assert [[k for _, k in x] for x in spans[:8]] == [["assign"], ["access"], ["hex"], [], [], [], ["random"], []]
    assert spans[0][0][0] == texts[0][2:-6] and not any(spans[8:])
    clean = secrets.redacted(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert clean[6].text == "plain [secret] words" and clean[4].text is None and clean[7].text == texts[7]


def test_keys_of_letters_alone_are_found_and_long_words_are_not(spark):
    # The keys are made up for this test.
    r = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(r.choices(chars, k=n)) for chars in (letters, letters.upper(), letters + letters.upper()) for n in (20, 28, 40)]
    words = ["internationalization", "counterrevolutionaries", "Geschwindigkeitsbegrenzung", "anticonstitutionnellement", "desproporcionadamente",
             "state-of-the-art-technology", "telecommunications_company", "MAXIMUM_CONNECTION_COUNT", "electroencephalograph"]
    df = spark.createDataFrame(list(enumerate(f"a {x} b" for x in keys + words * 20)), "doc_id long, text string")
    clean = [x.text for x in secrets.redacted(df).orderBy("doc_id").collect()]
    assert clean == ["a [secret] b"] * len(keys) + [f"a {x} b" for x in words * 20]


def test_secret_digest(spark, tmp_path):
    spark.createDataFrame([(1, "token=abcdef123 x"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    a, b = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert a.base_sha256 == hashlib.sha256(b"assign:0:15").hexdigest() and a.spans == "assign:0:15" and a.n_assign == 1
    assert b.base_sha256 == hashlib.sha256(b"").hexdigest() and b.spans == ""


def test_known_forms_are_counted_by_kind(spark, tmp_path):
    # keys made up for this test
    texts = ["deadbeef" * 3, "AKIA" + "A7" * 8, "token=abcdef1 secret: abcdef2", "token=abcdef1 " + "deadbeef" * 3 + " x " + "AKIA" + "A7" * 8, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(0, 0, 1), (0, 1, 0), (2, 0, 0), (1, 1, 1), (0, 0, 0)]
