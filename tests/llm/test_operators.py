"""Corpus operators against brute force, public tokenizers and planted cases.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regional_sales.llm import exact_dedup, license_scan, line_rules, lm_difference, near_dedup, packing, pieces
from regional_sales.llm import token_counts, toxicity, weak_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
LETTERS = " '  \n\tsrevlmdtaA1é中!?😀x"


def words(rng, n):
    return " ".join("".join(rng.choice("abdeilnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_texts():
    rng = random.Random(5)
    body = words(rng, 300)
    return [None, "", " ", "one", "'", "it's we'll 'r' a<|endoftext|>b", "a b c a b c\n\nx\nx\n", body, body,
            body.replace(body.split()[50], "changed", 1), words(rng, 30_000),
            *("".join(rng.choice(LETTERS) for _ in range(80)) for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "host" if i % 3 else None, None) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[8], (None, "lost", None, None, 1)], SCHEMA).withColumns(
        {"score": F.lit("own"), "kept": F.lit(1), "node": F.lit(2)})


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_text_counts_match_brute_force(docs):
    found = by_id(line_rules.line_rules(docs))
    for i, text in enumerate(odd_texts()):
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(split, split[1:], split[2:], strict=False))
        covered = {i + k for i in range(len(split) - 2) if seen[tuple(split[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(split), sum(map(len, split)), len(lines) - len(set(lines)), len(covered))


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    rng = random.Random(1)
    menu, article = words(rng, 60), "\n".join(words(rng, 40) for _ in range(5))
    rows = [(i, menu + "\n" + words(rng, 600), "en", "shop", 0) for i in range(40)]
    rows += [(50 + i, menu + "\n" + words(rng, 10), "en", "shop", 0) for i in range(10)]
    rows += [(100 + i, article, "en", "shop", 0) for i in range(40)]
    found = by_id(line_rules.line_rules(spark.createDataFrame(rows, SCHEMA), max_documents=20))
    assert {i for i, row in found.items() if row.depleted} == set(range(50, 60))
    assert all(found[i].words_left == 600 for i in range(40))


@pytest.mark.parametrize("copies", [60, 600])
def test_stubs_go_and_an_edited_article_stays_however_often_it_is_copied(spark, copies):
    rng = random.Random(3)
    menu, article = [words(rng, 20) for _ in range(4)], [words(rng, 40) for _ in range(6)]
    rows = [(i, "\n".join([*menu, words(rng, 20)]), "en", "shop", 0) for i in range(50)]
    for i in range(copies):
        edited = list(article)
        line = rng.randrange(6)
        edited[line] = edited[line].replace(edited[line].split()[20], f"edit{rng.random()}", 1)
        rows.append((1000 + i, "\n".join(edited), "en", "shop", 0))
    rows.append((900, "\n".join([menu[0].upper() + " ", "", *article[:2], words(rng, 300)]), "en", "shop", 0))
    kept = by_id(line_rules.drop_poor(spark.createDataFrame(rows, SCHEMA), max_documents=20))
    assert kept[900].text == rows[-1][1].split("\n", 1)[1]
    assert {i: row.text for i, row in kept.items() if i != 900} == {i: text for i, text, *_ in rows if i >= 1000}


def test_verdict_matches_brute_force(spark):
    rng = random.Random(4)
    pool = [words(rng, rng.randint(5, 30)) for _ in range(30)]
    rows = []
    for i in range(300):
        lines = rng.sample(pool, rng.randint(0, 6)) + [words(rng, rng.randint(1, 60)) for _ in range(rng.randint(0, 3))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines) if i else None, "en", rng.choice(["a", "a", "b", None]), 0))
    documents = {}
    for _, text, _, host, _ in rows:
        for line in set((text or "").split("\n")):
            documents.setdefault((host, line), set()).add(text)
    found = by_id(line_rules.with_verdict(line_rules.line_rules(spark.createDataFrame(rows, SCHEMA), max_documents=15)))
    for i, text, _, host, _ in rows:
        split = (text or "").split()
        seen = Counter(zip(split, split[1:], split[2:], strict=False))
        repeated = {k + j for k in range(len(split) - 2) if seen[tuple(split[k:k + 3])] > 1 for j in range(3)}
        left = sum(len(x.split()) for x in (text or "").split("\n") if len(documents[host, x]) <= 15)
        failed = len(split) < 50 or 2 * len(repeated) > len(split)
        assert (found[i].words_left, found[i].base_failed, found[i].kept) == (
            left, failed, not failed and left >= 0.3 * len(split))


def test_exact_groups(docs):
    found = by_id(exact_dedup.exact_groups(docs))
    assert (found[0].keep_id, found[1].group_size, found[1].kept) == (1, 2, True)
    assert (found[7].keep_id, found[7].group_size) == (8, 3)
    assert exact_dedup.drop_copies(docs).count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(2)
    one = np.repeat(rng.integers(0, 2**63, 200).astype(np.uint64), rng.integers(1, 9, 200))
    for changed in (50, 200, 500):
        other = np.concatenate([one[changed:], rng.integers(0, 2**63, changed).astype(np.uint64)])
        signed = near_dedup.signatures([one, other], 4096)
        assert abs((signed[0] == signed[1]).mean() - near_dedup.overlap(np.sort(one), np.sort(other))) < 0.05


def test_near_groups(docs):
    found = by_id(near_dedup.near_groups(docs))
    assert found[7].class_id == found[8].class_id == found[9].class_id == 9 and found[7].class_size == 4
    assert found[10].class_size == 1 and found[10].kept
    assert near_dedup.drop_near_copies(docs).where("doc_id in (7, 8, 9)").count() == 1


def test_form_letters_match_brute_force(spark):
    rng = random.Random(7)
    fixed = [words(rng, 24) for _ in range(5)]
    values = [[words(rng, 3) for _ in range(40)] for _ in range(4)]
    texts = [" ".join(x for k in range(5) for x in (fixed[k], *(rng.choice(v) for v in values[k:k + 1])))
             for _ in range(1200)]
    sets = [set(near_dedup.shingles(x).tolist()) for x in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if group[i] != group[j] and shared >= near_dedup.SIMILARITY * (len(one) + len(sets[j]) - shared):
                group = [group[i] if x == group[j] else x for x in group]
    largest = {x: i for i, x in enumerate(group)}
    found = by_id(near_dedup.near_groups(spark.createDataFrame([(i, x, "", "", 0) for i, x in enumerate(texts)], SCHEMA)))
    assert [found[i].class_id for i in range(len(texts))] == [largest[x] for x in group]


def test_packed_pieces_hold_every_token_once(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack(docs.where("doc_id <> 8"), VOCABULARY).collect()
    for i, text in enumerate(odd_texts()):
        if i != 8:
            own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
            ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024


def test_token_counts_match_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = by_id(token_counts.token_counts(docs, VOCABULARY))
    for i, text in enumerate(odd_texts()):
        assert found[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_pieces_match_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = by_id(pieces.encode_pieces(docs, PIECES))
    for i, text in enumerate(odd_texts()):
        assert found[i].piece_ids == model.encode(text or "") and found[i].restored


def test_most_pieces_are_tried_once(monkeypatch):
    """Encoding looks at few pieces besides those it returns."""
    tried, codec = [], pieces.PieceCodec(PIECES)
    follows = codec.follows
    monkeypatch.setattr(codec, "follows", lambda last, piece: tried.append(len(piece)) or follows(last, piece))
    texts = [words(random.Random(1), 20_000)]
    found = codec.encode(pa.array(texts))
    assert found.to_pylist() == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(texts)
    assert 0 < sum(tried) < 2 * len(found[0])


def test_pieces_of_long_words_and_runs_of_spaces():
    codec, rng = pieces.PieceCodec(PIECES), random.Random(2)
    texts = ["", *(" " * n + rng.choice(["x", "é", "\0", "the", ""]) + " " * (n % 7) + "1" for n in range(60)), " " * 50,
             words(rng, 5_000).replace(" ", ""), *("".join(rng.choice(LETTERS) for _ in range(300)) for _ in range(99)), ""]
    found = codec.encode(pa.array(texts))
    assert found.to_pylist() == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(texts)
    assert [x.decode() for x in codec.decode(found).to_pylist()] == texts


def test_licenses(spark):
    notice = license_scan.TEMPLATES[2][1].replace("source and", "source or and")
    rows = [(1, "see the MIT License and the mit license", "", "", 0), (2, "x " + notice + " y", "", "", 0),
            (3, None, "", "", 0), (4, "a license", "", "", 0)]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 2, 6, "mit")
    assert (found[2].base_labels, found[2].labels) == ("", "bsd")
    assert (found[3].n_words, found[4].labels, found[4].score) == (0, "", 0)


def test_word_counts_are_stored_in_few_bytes():
    counts = np.append(np.random.default_rng(1).poisson(1, 10_000) + 1, 1 << 40)
    data = lm_difference.packed(counts)
    assert len(data) < len(counts)
    assert lm_difference.unpacked(data).tolist() == counts.tolist()


def test_loss_difference_matches_brute_force(docs, monkeypatch):
    monkeypatch.setattr(lm_difference, "BLOCK_BYTES", 400)
    target = docs.where("doc_id % 3 = 1").select("doc_id")
    found = by_id(lm_difference.score_difference(docs, target))
    texts = [*enumerate(odd_texts()), (8, odd_texts()[8]), (None, "lost")]
    split = [(i, re.findall(r"\w+|[^\w\s]+", (text or "").lower())) for i, text in texts]
    size = len({word for _, tokens in split for word in tokens})
    for number, (i, tokens) in enumerate(split[:40]):
        if i in (8, 10):        # repeated row; long text
            continue
        loss = []
        for chosen in (lambda _: True, lambda x: x is not None and x % 3 == 1):
            others = [x for k, (j, x) in enumerate(split) if k != number and chosen(j)]
            one, two = Counter(w for x in others for w in x), Counter(p for x in others for p in zip(x, x[1:], strict=False))
            chance = [(one[w] + 0.5) / (one.total() + 0.5 * size) for w in tokens]
            before = [None, *tokens[:-1]]
            loss.append([-np.log((two[b, w] + 2 * c) / (one[b] + 2) / 2 + c / 2)
                         for b, w, c in zip(before, tokens, chance, strict=False)])
        assert found[i].n_tokens == len(tokens)
        assert found[i].score == pytest.approx(np.mean(np.subtract(*loss)) if tokens else 0, abs=1e-9)


def test_classifiers_on_held_out_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels.where("doc_id % 4 <> 0"))
    weights = weak_quality.fit_quality(documents)
    scores = {"toxic": toxicity.score_toxicity(documents, model).where("doc_id % 4 = 0"),
              "quality": weak_quality.score_quality(documents, weights)}
    cases = [*scores.items(), ("quality", lm_difference.score_difference(documents, labels.where("quality = 1")))]
    for label, scored in cases:
        found = scored.join(labels, "doc_id").select("score", label).toPandas()
        ranks, yes = found["score"].rank(), found[label] == 1
        n, m = yes.sum(), (~yes).sum()
        assert (ranks[yes].sum() - n * (n + 1) / 2) / n / m > 0.75


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made-up words: one mark of toxic texts occurs in a few texts only, last in the order of hashed ids."""
    ids = spark.range(8000).withColumnRenamed("id", "doc_id").withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    rare = [row.doc_id for row in ids.where("toxic = 1").orderBy(F.desc(F.xxhash64("doc_id"))).limit(60).collect()]
    mark = F.when(F.col("toxic") == 0, "plain").when(F.col("doc_id").isin(rare), "vexilo").otherwise("grubbish")
    documents = ids.select("doc_id", F.concat(F.lit("these are some words "), mark).alias("text"), F.lit("en").alias("lang"))
    model = toxicity.fit_toxicity(documents, ids)
    new = spark.createDataFrame([(1, "these are some words vexilo"), (2, "these are some words plain")], "doc_id long, text string")
    found = {row.doc_id: row.score for row in toxicity.score_toxicity(new, model).collect()}
    assert found[1] >= 0.5 > found[2]


def test_empty_tables(spark):
    empty, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [line_rules.line_rules(empty), exact_dedup.exact_groups(empty), near_dedup.near_groups(empty),
               packing.pack(empty, VOCABULARY), license_scan.scan_licenses(empty),
               toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
               weak_quality.score_quality(empty, weak_quality.fit_quality(empty)),
               lm_difference.score_difference(empty, empty)]
    assert [x.count() for x in results] == [0] * len(results)


def test_documents_keep_columns_of_any_name(spark):
    rng = random.Random(9)
    own = {"_id": "i", "_digest": "d", "_text": "t", "_rejected_id": 4, "digest": "e", "key": "k", "document": "o", "id": 7}
    text = words(rng, 80)
    docs = spark.createDataFrame([(i, text, "en", "host", 0) for i in range(3)], SCHEMA).withColumns(
        {name: F.lit(value) for name, value in own.items()})
    for stage in (exact_dedup.drop_copies, near_dedup.drop_near_copies, line_rules.drop_poor):
        kept = [row.asDict() for row in stage(docs).collect()]
        assert len(kept) == (3 if stage is line_rules.drop_poor else 1)
        assert all(row == {"doc_id": row["doc_id"], "text": text, "lang": "en", "source": "host", "n_chars": 0} | own for row in kept)


def test_packing_takes_very_long_gaps(spark):
    texts = ["a" + gap * 1_500_000 + "b" for gap in (" ", "\n")]
    docs = spark.createDataFrame([(i, x, "", "", 0) for i, x in enumerate(texts)], SCHEMA)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for row in packing.pack(docs, VOCABULARY).groupBy("doc_id").agg(F.sum("length").alias("n")).collect():
        assert row.n == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids) + 1


def test_filtering_stages_keep_columns(spark, docs, odd):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns, name
