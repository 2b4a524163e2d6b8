"""Languages, leaks, passages and sampling on made-up documents, odd rows among them."""

import random
from itertools import combinations

from pyspark.sql import functions as F
from rows import SCHEMA, frame, prose, sentence

from panelforge.llm import decontamination, language, passages, resampling

ODD = [None, "", "  \n", "7 %", "word " * 50_000]


def test_masks_survive_any_replacements():
    runs = [{at + i for i in mask} for mask in decontamination.MASKS for at in range(decontamination.WINDOW - decontamination.SPAN + 1)]
    assert all(any(not run & set(gone) for run in runs)
               for gone in combinations(range(decontamination.WINDOW), decontamination.MOST_REPLACED))


def test_leaks_with_replaced_words_are_found(spark):
    rnd = random.Random(2)
    items = [sentence(rnd, words=25) for _ in range(8)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "the of and"), (3, items[3])], "item_id long, text string")
    texts, want = [prose(rnd) for _ in range(30)] + ODD, set()
    for item, text in enumerate(items):
        words = text.upper().split()
        for at in (5, 13):
            words[at] = "replaced"
        want.add((len(texts), item))
        texts.append(f"{prose(rnd)} {' ,'.join(words)} {prose(rnd)}")
    got = {(row["doc_id"], row["item_id"]) for row in decontamination.benchmark_overlaps(frame(spark, texts), benchmark).collect()}
    assert got == want
    assert decontamination.benchmark_overlaps(frame(spark, []), benchmark).collect() == []
    assert decontamination.benchmark_overlaps(frame(spark, texts), benchmark.limit(0)).collect() == []


def test_short_items_are_found_as_a_whole(spark):
    rnd = random.Random(3)
    items = [sentence(rnd, words=n) for n in (7, 8, 9, 10, 11, 12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"one {item[:-1]} two {prose(rnd)}" for item in items] + items + [f"other {item.split(' ', 2)[2]}" for item in items[:4]]
    got = {(row["doc_id"], row["item_id"]): (row["first_word"], row["last_word"]) for row in decontamination.benchmark_overlaps(frame(spark, texts), benchmark).collect()}
    assert got == {(i, i): (1, i + 7) for i in range(1, 6)} | {(i + 6, i): (0, i + 6) for i in range(1, 6)}


def test_languages_of_documents_not_learned_from(spark):
    rnd = random.Random(4)
    rows = [(i, prose(rnd, rnd.randint(1, 9), lang), lang, "x", 1) for i in range(200) for lang in [rnd.choice(["en", "de"])]]
    odd = [(1000 + i, text, None, "x", 1) for i, text in enumerate([*ODD[:4], "½ ² Ⅳ", ODD[4]])]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = {row["doc_id"]: row for row in language.document_languages(docs).collect()}
    assert len(got) == 206 and all(0 <= row["score"] <= 1 for row in got.values())
    held = [(got[doc]["lang_pred"], lang) for doc, _, lang, _, _ in rows if got[doc]["held_out"]]
    assert len(held) > 30 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert [got[1000 + i]["lang_pred"] for i in range(5)] == ["und"] * 5
    unlabelled = language.document_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row["lang_pred"] for row in unlabelled.collect()} == {"und"}
    assert language.document_languages(frame(spark, [])).collect() == []


def test_repeated_passages_keep_the_first(spark):
    rnd = random.Random(6)
    passage, line = " ".join(sentence(rnd, words=13) for _ in range(5)), "Short line."
    texts = [f"{prose(rnd)}\n{line}", f"{prose(rnd)} {passage} {prose(rnd)}", f"{line}\n{passage.upper()}\n{prose(rnd)}",
             f"{prose(rnd)}\n{passage}", *ODD]
    docs = frame(spark, texts)
    found = passages.repeated_passages(docs)
    spans = {row["doc_id"]: texts[row["doc_id"]][row["start"]:row["end"]] for row in found.collect()}
    # the line and the passage have not met before, and the line alone is short
    assert spans == {2: passage.upper(), 3: passage}
    left = {row["doc_id"]: row["text"] for row in passages.without_passages(docs, found).collect()}
    assert left == dict(enumerate(texts)) | {doc: texts[doc].replace(span, "") for doc, span in spans.items()}
    assert passages.repeated_passages(frame(spark, [])).collect() == []


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    rnd = random.Random(7)
    whole, line = f"{sentence(rnd, words=9)} {sentence(rnd, words=9)}", sentence(rnd, words=16)
    passage = f"{sentence(rnd)} {whole} {sentence(rnd, words=20)[:-1]}"
    texts = [f"{prose(rnd)} {own} {passage} {own} {prose(rnd)}\n{line}\n{prose(rnd)}" for own in ("one", "another")]
    found = passages.repeated_passages(frame(spark, texts)).orderBy("start").collect()
    assert [(row["doc_id"], texts[1][row["start"]:row["end"]]) for row in found] == [(1, whole), (1, line)]


def test_repeated_sentences_of_different_documents_are_no_passage(spark):
    rnd = random.Random(5)
    one, other, third = (sentence(rnd, words=8) for _ in range(3))
    texts = [f"{prose(rnd)} {one} {prose(rnd)}", f"{prose(rnd)} {other} {third} {prose(rnd)}", f"{prose(rnd)} {one} {other} {prose(rnd)}",
             f"{prose(rnd)} {one} {other} {third} {prose(rnd)}"]
    found = passages.repeated_passages(frame(spark, texts)).collect()
    assert [(row["doc_id"], texts[row["doc_id"]][row["start"]:row["end"]]) for row in found] == [(3, f"{one} {other} {third}")]


def test_sample_prefers_the_target_and_has_its_size(spark):
    rnd = random.Random(8)
    texts = [prose(rnd, lang="en" if i % 2 else "de") for i in range(200)] + ODD
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    docs = frame(spark, texts)
    got = [row["doc_id"] for row in resampling.resample(docs, target, 0.4).collect()]
    assert len(got) == round(0.4 * len(texts)) == len(set(got))
    assert sum(doc % 2 for doc in got if doc < 200) > 0.95 * len(got)
    assert len(resampling.resample(docs, target.limit(0), 0.4).collect()) == len(got)
    assert resampling.resample(frame(spark, []), target, 0.4).collect() == []


def test_sample_leaves_out_documents_with_telling_words(spark):
    """Invented texts and labels: a few rude words in long texts mark the toxic ones."""
    rnd = random.Random(9)
    toxic = [i % 3 == 0 for i in range(600)]
    texts = [f"{prose(rnd, 20)} {rnd.choice(['scoundrel', 'nitwit'])} {prose(rnd, 20)} nitwit" if bad else prose(rnd, 40) for bad in toxic]
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(300)], "doc_id long, quality int, toxic int")
    got = {row["doc_id"] for row in resampling.sample_documents(frame(spark, texts), labels).collect()}
    assert len(got) == 400
    assert sum(toxic[doc] for doc in got) < 0.15 * sum(toxic)
    assert resampling.sample_documents(frame(spark, texts), labels.limit(0)).count() == 600
