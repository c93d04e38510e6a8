"""Corpus operators on small invented documents: planted cases, brute force, and odd rows."""

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from armature.llm import (
    article,
    decontamination,
    domain_score,
    language,
    licenses,
    line_runs,
    mixing,
    near_duplicates,
    nearest,
    surrogates,
)
from armature.llm.words import shingles, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts, lang=None, source="s"):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "own") for i, t in enumerate(texts)], SCHEMA)


def odd_rows(spark):
    """Missing ids, texts and sources, empty and blank texts, and a repeated row."""
    rows = [(None, None, None, None, None), (1, None, "en", "a", ""), (2, "", "en", None, ""), (3, " \n\t ", None, "a", ""),
            (4, "one two three four five six", "en", "b", ""), (4, "one two three four five six", "en", "b", "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rows = [(i, " ".join(words(i, 30, "aeioln" if i % 2 else "krtszu")), "xx" if i % 2 else "yy", "s", "") for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train(docs.where("doc_id < 80"))
    found = language.identified(docs.where("doc_id >= 80"), model).collect()
    assert all(r["language"]["name"] == r["lang"] and r["language"]["accepted"] for r in found)
    assert not language.identified(documents(spark, ["ъыэ щжю ъыщ жюэ"]), model).first()["language"]["accepted"]
    odd = language.identified(odd_rows(spark), model).where("text is null or trim(text) = '' or text rlike '^\\\\s*$'")
    assert {(r["language"]["name"], r["language"]["score"]) for r in odd.collect()} == {("und", 0.0)}
    assert language.train(docs.limit(0)).predict("abc") == ("und", 0.0, False)


def test_unknown_languages_are_rejected(spark, data_root):
    """Each language left out of training in turn: its texts go, and those of the others stay."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("text is not null and lang is not null")
    for left_out in ("en", "fr"):
        model = language.train(docs.where((F.col("lang") != left_out) & ~language.held_out()))
        found = language.identified(docs.where(language.held_out()), model).groupBy((F.col("lang") == left_out).alias("unknown")).agg(
            F.avg(F.col("language.accepted").cast("int")).alias("accepted"))
        accepted = {r["unknown"]: r["accepted"] for r in found.collect()}
        assert accepted[True] <= 0.05 and accepted[False] >= 0.99


def test_mix_meets_targets_to_the_word(spark):
    texts = [" ".join(words(i, 5 + i % 90)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, None, [None, "a", "b", "c"][min(i % 9, 3)], "") for i, t in enumerate(texts)], SCHEMA)
    mix = mixing.mixed(docs).toPandas()
    sizes = mix.groupby("source", dropna=False)["size"].sum()
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True))
    want, left, open_ = {}, 1.5 * sizes.sum(), dict(weights)
    limit = {k: 2 * mix[mix["source"].isna() if k is None else mix["source"] == k]["size"].sum() for k in weights}
    while open_:  # brute force: clamp, share out again
        level = left / sum(open_.values())
        full = [k for k, w in open_.items() if level * w >= limit[k]]
        for k in full or list(open_):
            want[k] = limit[k] if full else level * open_[k]
            open_.pop(k)
        left = 1.5 * sizes.sum() - sum(want.values())
    for k in weights:
        part = mix[mix["source"].isna() if k is None else mix["source"] == k]
        assert part["target"].iloc[0] == pytest.approx(want[k]) and abs(part["taken"].sum() - want[k]) <= 1
    assert (mix["taken"] <= 2 * mix["size"]).all()
    drawn = mixing.drawn(mixing.mixed(docs)).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert drawn == mix["taken"].sum()
    assert mixing.mixed(odd_rows(spark)).count() == 6
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_repeated_lines_go_and_first_ones_stay(spark):
    line = [" ".join(words(100 + i, 6)) for i in range(8)]
    docs = documents(spark, [f"{line[0]}\nYes.\n{line[1]}", f"{line[2]}\nYes.\n{line[3]}", f"{line[4]}\n{line[0]}\nYes.\n{line[1]}\n{line[5]}",
                             f"Yes.\n{line[6]}", f"{line[7]}\n\n\t {line[7]}\r"])
    got = {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in line_runs.without_repeats(docs).collect()}
    assert got[2] == (f"{line[4]}\n{line[5]}", 3)  # the short line goes as part of a longer run
    assert got[3] == (f"Yes.\n{line[6]}", 0) and got[1][1] == 0 and got[0][1] == 0
    assert got[4] == (f"{line[7]}\n", 1)
    odd = line_runs.without_repeats(odd_rows(spark))
    assert sorted(map(str, odd.select("text").collect())) == sorted(map(str, odd_rows(spark).select("text").collect()))
    assert line_runs.without_repeats(docs.limit(0)).count() == 0


def test_columns_named_like_helpers_stay(spark):
    text = " ".join(words(1, 12))
    docs = documents(spark, [text, " ".join(words(2, 12)), text]).withColumnRenamed("row", "_row").withColumnRenamed("lang", "_repeated")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    for found, rows in ((line_runs.without_repeats(docs).drop("deleted_lines"), 3), (near_duplicates.one_per_group(docs), 2),
                        (decontamination.decontaminated(docs, benchmark), 1)):
        assert found.columns == docs.columns and [r["_row"] for r in found.collect()] == ["own"] * rows


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(1), []
    for group in range(12):
        base = words(group, 120)
        for _ in range(group):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["same short text", "Same short text!", None, "", "other"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    grams = [set(shingles(word_hashes(t), 5).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if grams[a] and grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert [got[i] for i in range(len(texts))] == root
    assert near_duplicates.one_per_group(docs).count() == len(set(root))
    assert near_duplicates.one_per_group(odd_rows(spark)).count() == 5  # the repeated row once
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_in_a_crowd_with_much_text_in_common(spark):
    """300 pairs share 80% of their text with all others; only the two of a pair are similar enough."""
    common, texts = words(0, 400), []
    for pair in range(300):
        own = words(1000 + pair, 100)
        for side in range(2):
            texts.append(" ".join(common + own[:50] + words(5000 + 2 * pair + side, 40) + own[50:]))
    docs = documents(spark, texts)
    grams = [set(shingles(word_hashes(t), 5).tolist()) for t in texts[:4]]
    assert len(grams[0] & grams[1]) >= 0.8 * len(grams[0] | grams[1]) and len(grams[0] & grams[2]) < 0.8 * len(grams[0] | grams[2])
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_benchmark_passages_are_found_in_any_order(spark):
    item, other = words(1, 40), words(2, 40)
    noise = words(3, 300)
    texts = [" ".join(noise[:100] + item + noise[100:]), " ".join(noise[:50] + item[20:] + noise[50:90] + item[:20]),
             " ".join(noise), " ".join(noise[:80] + item[:8]), None, ""]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "a b")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(0, 7, 1.0), (1, 7, 1.0)]
    assert [len(r["tiles"]) for r in sorted(found)] == [1, 2]
    kept = decontamination.decontaminated(documents(spark, texts), benchmark, block_words=30)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5]
    assert decontamination.contaminated(odd_rows(spark), benchmark.limit(0)).count() == 0


def plain_tiles(document, item, length):
    """Greedy tiling by comparing every pair of positions."""
    marked, found = (set(), set()), []
    while True:
        best = (0, 0, 0)
        for i in range(len(document)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(document) and j + n < len(item) and document[i + n] == item[j + n]
                       and i + n not in marked[0] and j + n not in marked[1]):
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        if best[2] < length:
            return found
        found.append(best)
        marked[0].update(range(best[0], best[0] + best[2]))
        marked[1].update(range(best[1], best[1] + best[2]))


def test_tiles_equal_brute_force():
    rng = np.random.default_rng(9)
    for _ in range(60):
        document, item = (rng.integers(0, 3, rng.integers(1, 40)).astype(np.uint64) for _ in range(2))
        assert decontamination.tiles(document, item, 3) == plain_tiles(document.tolist(), item.tolist(), 3)


def test_repetitive_text_needs_little_memory():
    index = decontamination.Index(pd.DataFrame({"item_id": [1, 2], "text": ["again " * 200, "short item"]}), 4)
    tracemalloc.start()
    found = list(index.matches("again " * 200_000 + "a short item", 0.5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted((i, covered) for i, covered, _ in found) == [(1, 1.0), (2, 1.0)] and peak < 100e6


def test_nearest_vectors_and_unusable_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16))
    vectors[5] = vectors[6]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(-1, None), (-2, []), (-3, [0.0] * 16), (-4, [float("nan")] * 16), (-5, [None] + [1.0] * 15), (None, [1.0] * 16), rows[6]]
    usable = nearest.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert usable.count() == 3000
    found = nearest.neighbours(usable.where("vec_id % 50 = 0"), usable, shard_rows=1500).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(part["vec_id"]))
        assert list(part.sort_values("rank")["score"]) == sorted(part["score"], reverse=True)
        assert np.allclose(part["score"], scores[part["vec_id"]])
    assert hits >= 0.9 * len(found) and len(found) == 60 * 20
    few = usable.where("vec_id < 4")
    assert nearest.neighbours(few, few).count() == 12
    assert nearest.neighbours(few.limit(0), few.limit(0)).count() == 0


def test_search_scores_candidates_without_copying_them():
    """Made-up vectors, some of them equal: the same rows as scoring each query's candidates apart, in less memory than a copy of them."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((4000, 64))
    vectors[3000:3030] = vectors[7]
    forest = nearest.Forest(vectors, 8, 16, 3)
    forest.search(vectors[:1], 5, 1.2, 200)
    tracemalloc.start()
    found = forest.search(vectors[:40], 5, 9, 200)  # so that every row is a candidate
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 0.8 * vectors.nbytes
    for query, (rows, scores) in zip(vectors[:40], found, strict=True):
        every = vectors @ query
        assert rows.tolist() == np.flatnonzero(every >= np.sort(every)[-5] - 1e-9).tolist()
        assert np.allclose(scores, every[rows])
    assert len(found[7][0]) == 31 and len(set(found[7][1])) == 1
    few = nearest.Forest(vectors[:3], 8, 16, 3).search(vectors[:20], 5, 1.2, 200)
    assert all(rows.tolist() == [0, 1, 2] for rows, _ in few)


PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="sidebar">side words here</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld   text of some length here.</p>
<div class="ad">Buy now</div><p>Second&nbsp;one, with a few more words.</p><form>Name</form></article>
<div id="comments"><p>Reader says hello to all of you</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, "u", PAGE.replace("article>", "div>")), (5, "u", "a <b")],
                                  "page_id long, url string, html string")
    want = "A & B First bold text of some length here. Second one, with a few more words."
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in article.extracted(pages, article.learn_weights(pages)).collect()}
    assert got[1] == (want, len(want)) and got[2] == got[3] == ("", 0) and got[5] == ("a", 1)
    assert got[4][0] == want  # the same page without its article mark
    assert article.best_stretch([-1, 2, -1, 3, -9, 4]) == (1, 4)
    assert article.extracted(pages.limit(0), article.Weights()).count() == 0


BODY = "<p>First paragraph with a few words.</p><p>Second one, with some more of them.</p>"
BODY_TEXT = "First paragraph with a few words. Second one, with some more of them."


@pytest.mark.parametrize(("page", "want"), [
    (f"<body><nav>Home</nav><h1 class='article-title'>What the title says</h1><div>{BODY}</div><footer>c</footer></body>", f"What the title says {BODY_TEXT}"),
    (f"<div class='page has-sidebar'><article>{BODY}</article><div class='sidebar'>Side words</div></div>", BODY_TEXT),
    (f"<div class='post no-comments'>{BODY}</div><div class='comments'>A reader says a word</div>", BODY_TEXT),
    (f"<div class='sidebar layout'><article>{BODY}</article></div>", BODY_TEXT),
    (f"<div class='teaserbox'>Ten more stories that you may like to read today</div><div>{BODY}</div>", BODY_TEXT),
])
def test_main_text_without_plain_article_marks(spark, page, want):
    """Names of tags and classes are learned from other pages, and no name hides an element that holds the article."""
    marked = f"<body><div class='teaserbox'>One two three four five six</div><article><h1>Title</h1><div>{BODY}</div>{BODY}</article></body>"
    known = spark.createDataFrame([(i, "u", marked) for i in range(20)], "page_id long, url string, html string")
    assert article.main_text(page, article.learn_weights(known)) == want


def test_wanted_texts_score_lower(spark):
    texts = [" ".join(random.Random(i).choices(words(1 + i % 2, 30), k=60)) for i in range(60)] + [None, "", "?"]
    docs = documents(spark, texts)
    wanted = docs.where("doc_id % 2 = 0 and doc_id < 40")
    got = {r["doc_id"]: r["loss"] for r in domain_score.scored(docs, domain_score.fit(docs, wanted)).collect()}
    assert max(got[i]["difference"] for i in range(40, 60, 2)) < min(got[i]["difference"] for i in range(41, 60, 2))
    assert all(tuple(got[i]) == (0, 0.0, 0.0, 0.0) for i in (60, 61, 62))
    assert domain_score.scored(docs, domain_score.fit(docs.limit(0), wanted)).first()["loss"]["target"] == 0.0


def test_losses_count_rare_words_in_a_large_corpus(spark):
    # Twice in 30 million characters is enough to be in the vocabulary.
    texts = ["seldom seen words", "seldom seen words", *["filler " * 430_000] * 10, "only once"]
    docs = documents(spark, texts)
    models = domain_score.fit(docs, docs.where("doc_id = 0"))
    got = {r["doc_id"]: r["loss"] for r in domain_score.scored(docs, models).collect()}
    assert models.size == 4 and models.totals[1] == 3 and models.unknown[1] == 0
    alone = 2 / (3 + 5)  # three words, each pair as frequent as its words
    assert got[1]["target"] == pytest.approx(-(np.log(alone) + 2 * np.log((1 + 50 * alone) / (1 + 50))) / 3)


def test_losses_equal_models_of_the_other_texts(spark):
    """Each document against plain counts of the texts that each model learned from, itself left out."""
    pool = words(5, 40)
    texts = [" ".join(random.Random(i).choices(pool, k=5 + i % 40) + [f"rare{i // 2}"] * (i % 3)) for i in range(80)]
    docs = documents(spark, texts).withColumnRenamed("row", "loss")
    models = domain_score.fit(docs, docs.where("doc_id % 3 = 0"))
    got = {r["doc_id"]: r["loss"] for r in domain_score.scored(docs, models).collect()}
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row")).orderBy("doc_id").toPandas()["row"].to_numpy()
    drawn = np.flatnonzero(domain_score._drawn(rows, models.share)).tolist()
    assert 10 < len(drawn) < 50
    split = [t.lower().split() for t in texts]
    often = {g for g, n in Counter(g for t in split for g in [*t, *pairwise(t)]).items() if n > 1}
    size = sum(isinstance(g, str) for g in often)
    for i, text in enumerate(split):
        for name, learned in (("target", range(0, 80, 3)), ("background", drawn)):
            others = [split[j] for j in learned if j != i]
            counts = Counter(g for t in others for g in [*t, *pairwise(t)] if g in often)
            total = sum(map(len, others))
            rare = total - sum(n for g, n in counts.items() if isinstance(g, str))
            loss = 0
            for before, word in zip([None, *text], text, strict=False):
                p = ((counts[word] if word in often else rare) + 1) / (total + size + 1)
                loss -= np.log(p if before is None else (counts[before, word] + 50 * p) / (counts[before] + 50))
            assert got[i][name] == pytest.approx(loss / len(text))


def test_labels_alone_do_not_change_scores(spark):
    """Texts from one distribution score alike, whether the target model has seen them or not."""
    pool = words(8, 300)
    docs = documents(spark, [" ".join(random.Random(i).choices(pool, k=80)) for i in range(400)])
    found = domain_score.scored(docs, domain_score.fit(docs, docs.where("doc_id % 4 = 0"))).select("doc_id", "loss.difference").toPandas()
    labelled = found["doc_id"] % 4 == 0
    good, others = found[labelled]["difference"], found[~labelled]["difference"]
    assert abs(good.mean() - others.mean()) < 0.3 * others.std() and abs(others.mean()) < 0.1


def test_surrogates_keep_form_and_identity(spark):
    # The people, numbers and addresses are made up for the test.
    texts = ["Mail a.b@mail.org or A.B@mail.org. Call +1 (017) 555-7713, that is +1 017 555 7713.", "a.b@mail.org and c.d@mail.org",
             "Mrs. Anna Miller, Госпожа Иванова, 10.0.0.1", "Nothing here in 2024, version 3.", None, ""]
    got = {r["doc_id"]: r["text"] for r in surrogates.pseudonymised(documents(spark, texts), "k").collect()}
    mail = got[0].split()[1]
    assert mail.endswith(".org") and got[0].split()[3].lower() == mail + "." and got[1].split()[0] == mail != got[1].split()[2]
    digits = ["".join(c for c in part if c.isdigit()) for part in got[0].split("Call")[1].split("that")]
    assert digits[0] == digits[1] != "10175557713"
    assert got[2].startswith("Mrs. ") and got[2].split()[1] in surrogates.GIVEN["latin", "f"] and "Иванова" not in got[2]
    assert [got[3], got[4], got[5]] == texts[3:]
    other = surrogates.pseudonymised(documents(spark, texts), "another").where("doc_id = 1").first()["text"]
    assert other != got[1]
    assert surrogates.pseudonymised(documents(spark, texts).limit(0), "k").count() == 0


def test_a_person_keeps_one_family_name(spark):
    # The people and numbers are made up for the test; the card and the account have valid check digits.
    texts = ["Mr Smith came. Mr. Smith said that Mr John Smith left, and so did John Smith and SMITH. Smith's dog stayed, the smith too.",
             "Ms O'Brien met Mary Smith", "Call 030 1234567, pay from DE89 3704 0044 0532 0130 00 or 4539-1488-0343-6467.",
             "Anna Ivanova, Елена Иванова and Κυρία Παππά", "Mr President, Miss Smith-Jones and Miss Smith"]
    docs = documents(spark, texts).withColumnRenamed("row", "_row")
    found = surrogates.pseudonymised(docs, "k")
    assert found.columns == [*docs.columns, "replaced"] and {r["_row"] for r in found.collect()} == {"own"}
    got = {r["doc_id"]: r["text"] for r in found.collect()}
    family, given = got[0].split()[1], got[0].split()[8]
    assert got[0] == (f"Mr {family} came. Mr. {family} said that Mr {given} {family} left, and so did {given} {family} and {family.upper()}. "
                      f"{family}'s dog stayed, the smith too.") and "Smith" not in got[0] and "John" not in got[0]
    assert got[1].endswith(f" {family}") and "O'Brien" not in got[1] and "Mary" not in got[1]
    assert not {"Anna", "Ivanova", "Елена", "Иванова", "Παππά"} & set(got[3].split()) and got[3].split()[3].endswith("ва")
    assert got[4].startswith("Mr President, Miss ") and got[4].endswith(f"and Miss {family}") and "Jones" not in got[4]
    phone, account, card = got[2][5:16], got[2].split("from ")[1][:27], got[2][-20:-1]
    assert phone[0] == "0" and phone != "030 1234567" and account != texts[2].split("from ")[1][:27] and card[0] == "4" and card != texts[2][-20:-1]
    plain = account.replace(" ", "")
    assert plain[:2] == "DE" and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    with pytest.raises(ValueError):
        surrogates.pseudonymised(docs, "")


def test_ten_thousand_names_stay_distinct(spark):
    """Family names, made up of letters for the test, in three ways of writing each."""
    names = ["".join(chr(97 + n // 26**k % 26) for k in range(4)).capitalize() for n in range(0, 450_000, 45)]
    texts = [f"{title} {name}" for name in names for title in ("Mr", "Mr.", "Mr John")]
    got = [r["text"].split()[-1] for r in surrogates.pseudonymised(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert got[::3] == got[1::3] == got[2::3] and len(set(got)) == len(names) == 10_000


def test_licence_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.",
             "He renewed his driver's license after the accident.", None, "", "No cue"]
    found = licenses.licences(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["family"]) for r in found) == [(0, 1, "mit"), (1, 0, "apache-2.0")]
    assert licenses.licences(documents(spark, texts).limit(0)).count() == 0


def test_short_licence_notices(spark):
    texts = ["Some text.\nAll rights reserved.", "Released under GPLv3", "CC BY-SA 4.0", "Every citizen has rights.\nThe following conditions were published."]
    found = licenses.licences(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["family"]) for r in found) == [(0, 1, "proprietary"), (1, 0, "gpl"), (2, 0, "cc-by-sa")]


def test_licence_notices_over_several_lines(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:")
    texts = [f"A title\n\n{gpl}\n\nMore text.", f"Some words.\n{bsd}", "A title\nReleased under the MIT License.\nAll rights reserved.",
             "of the people and the city in a list of words without an end\nLicensed under CC BY-NC 4.0."]
    found = licenses.licences(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["family"]) for r in found) == [
        (0, 2, "gpl"), (1, 1, "bsd"), (2, 1, "mit"), (2, 2, "proprietary"), (3, 1, "cc-by-nc")]


def test_unlike_texts_of_a_crowd_are_not_compared(spark):
    """Made-up texts that all share a sketch and two thirds of their symbols; only the first two are near copies."""
    draw = np.random.default_rng(5)
    texts = [draw.choice(200, 165, replace=False) for _ in range(30)]
    texts[1] = np.append(texts[0][:-1], 999)
    shared = spark.createDataFrame([(7, t, 30) for t in range(30)], "key long, text_key long, n long")
    content = spark.createDataFrame([(t, bytearray(x.astype(np.uint32).tobytes())) for t, x in enumerate(texts)], "text_key long, symbols binary")
    roots = spark.createDataFrame([], "node long, root long")
    pairs = [tuple(r) for r in near_duplicates._across_groups(shared, roots, content, 0.8).collect()]
    like = {(b, a) for a in range(30) for b in range(a + 1, 30)
            if len(np.intersect1d(texts[a], texts[b])) >= 0.8 * len(np.union1d(texts[a], texts[b]))}
    assert (1, 0) in like and like <= set(pairs)
    assert len(pairs) == len(set(pairs)) < 100  # of 435


def test_lengths_are_summed_without_shuffling_texts(spark):
    rows = [(0, "four"), (1, None), (2, ""), (3, "seven c"), (3, "seven c"), (4, "four"), (None, "four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(0, True), (1, True), (3, True), (9, True)], "doc_id long, wanted boolean").hint("merge")
    found = domain_score._lengths(docs, marks)
    assert tuple(found.first()) == (4 + 7 + 7 + 4 + 4, 4 + 7 + 7)
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput[^\n]*", plan)
    assert len(shuffled) == 3 and not any("text" in x for x in shuffled)


def test_words_and_pairs_are_counted_for_each_model(monkeypatch):
    """Made-up texts, some missing, empty or repeated, counted a few words at a time."""
    monkeypatch.setattr(domain_score, "WORDS_AT_ONCE", 20)
    texts = ["one two one two", None, "", "?", "one two one two", "three", *[" ".join(words(i, 9, "ab")) for i in range(20)]]
    rows, good = np.arange(len(texts)) * 10**17, np.arange(len(texts)) % 3 == 0
    drawn = domain_score._drawn(rows, 0.4)
    assert 0 < drawn.sum() < len(texts)
    found = [Counter(), Counter(), Counter()]
    batch = pd.DataFrame({"text": texts, "wanted": good, "row": rows})
    for part in domain_score._counted(iter([batch[:9], batch[9:9], batch[9:]]), 3, 0.4):
        for r, packed, *counts in part.itertuples(index=False):
            keys = domain_score._unpacked_keys(packed)
            assert (keys >> np.uint64(domain_score.KEY_BITS - 3) == r).all() and len(set(keys)) == len(keys)
            for total, column in zip(found, counts, strict=True):
                total.update(dict(zip(keys.tolist(), domain_score.unpacked(column).tolist(), strict=True)))
    for total, chosen in zip(found, (np.ones(len(texts), bool), drawn, good), strict=True):
        want = Counter(k for t, c in zip(texts, chosen, strict=True) if c for part in domain_score.grams([word_hashes(t)]) for k in part.tolist() if k)
        assert +total == want


def test_packed_counts_take_little_room():
    """Made-up counts, mostly 0 or 1, as single words and pairs have them."""
    counts = np.random.default_rng(5).poisson(0.4, 10_000).astype(np.uint64)
    assert (domain_score.unpacked(domain_score.packed(counts)) == counts).all()
    assert len(domain_score.packed(counts)) < 3_000
