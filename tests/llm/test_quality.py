"""Quality scores, text rules, near copies and benchmark leaks against plain restatements."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from matchlens.llm import count_tree, decontaminate, divergence_rules, near_copies, quality_ranker
from matchlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def test_ranker_tells_held_out_labels_apart(spark, small_dir):
    docs, labels = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranker = quality_ranker.train(docs, labels.where(~held_out))
    rows = quality_ranker.score_quality(docs, ranker).join(labels.where(held_out), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows) > 0


def test_scores_of_odd_rows(spark, texts):
    ranker = quality_ranker.train(texts, spark.createDataFrame([], "doc_id long, quality int"))
    scored = quality_ranker.score_quality(texts, ranker)
    assert scored.columns.count("score") == 1
    assert {r.score for r in scored.collect()} == {0.5} and scored.count() == texts.count()
    assert quality_ranker.score_quality(texts.limit(0), ranker).count() == 0


def _counts(text):
    words = re.findall(WORD, text)
    windows, covered, seen, copies = Counter(zip(words, words[1:], words[2:])), set(), set(), 0
    for i in range(len(words) - 2):
        if windows[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(WORD, line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def test_text_counts_equal_a_plain_count(spark, texts):
    references = divergence_rules.language_references(texts)
    rows = divergence_rules.judge_texts(texts, references).collect()
    assert len(rows) == texts.count()
    for r in rows:
        expected = _counts(r.text or "")
        assert tuple(r[c] for c in divergence_rules.COUNTS) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)
    assert divergence_rules.language_references(texts.limit(0)) == []
    assert divergence_rules.judge_texts(texts.limit(0), []).count() == 0


def test_long_texts_without_common_words_are_dropped(spark):
    rng = random.Random(5)

    def text(n, common):
        # Made-up words of letters only, so that the characters are those of clean texts.
        made = ["".join(rng.choices("aeinorst", k=rng.randint(3, 8))) + "x" for _ in range(n)]
        return " ".join(rng.choice(divergence_rules.COMMON_WORDS["en"]) if rng.random() < common else w for w in made)

    clean = [(i, text(rng.choice([60, 150, 600]), 0.2), "en") for i in range(60)]
    others = [(100, text(400, 0), "en"), (101, text(3000, 0.005), "en"), (102, text(50, 0), "en")]
    docs = spark.createDataFrame(clean + others, "doc_id long, text string, lang string")
    references = divergence_rules.language_references(docs)
    kept = {r.doc_id for r in divergence_rules.keep_natural_texts(docs, references).collect()}
    assert kept == {*range(60), 102}


def _groups(docs, words, percent):
    sets = {}
    for i, text in docs:
        found = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = range(max(1, len(found) - words + 1))
        sets[i] = {tuple(found[k:k + words]) for k in runs} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_all_comparisons(spark, tmp_path):
    rng = random.Random(11)
    docs = [(100, None), (101, ""), (102, "one"), (103, "ONE"), (104, "one two"), (105, " \n")]
    for family in range(6):
        # Made-up words; each copy has some of them replaced.
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 30, 90, 260]))]
        for copy in range(7):
            words = [w if rng.random() > 0.01 * copy else "x" for w in base]
            docs.append((family * 10 + copy, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit(1))
    for words, percent in ((3, 90), (5, 80)):
        got = near_copies.near_copies(table, str(tmp_path / f"near{words}"), words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(docs, words, percent)
    assert near_copies.near_copies(table.limit(0), str(tmp_path / "none")).count() == 0


def test_the_bound_never_hides_shared_elements_of_large_groups():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 600, (40, 8))
    points = np.minimum(counts, 255).astype("u1")
    excess = (counts - points).sum(axis=1)
    i, j = np.triu_indices(40, 1)
    bound = count_tree.most_shared(points[i], points[j], excess[i], excess[j])
    assert (bound >= np.minimum(counts[i], counts[j]).sum(axis=1)).all()
    found = set(zip(*map(np.ndarray.tolist, count_tree.CountTree(points, excess, 60).pairs())))
    sizes = counts.sum(axis=1)
    assert found == {p for p, may in zip(zip(i.tolist(), j.tolist()), count_tree.may_link(bound, sizes[i], sizes[j], 60)) if may}


def test_near_copies_are_searched_in_parts_of_bounded_memory():
    points, excess = np.full((3000, 256), 2, "u1"), np.zeros(3000, np.int64)
    tree = count_tree.CountTree(points, excess, 80)
    tracemalloc.start()
    try:
        assert sum(len(row) for row, _ in tree.near(np.arange(3000))) == 3000 ** 2
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_shuffle_files_go_with_their_query(spark, tmp_path):
    def shuffles():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+", disk.getAllFiles().mkString(" ")))

    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(60)) + f" end{i}") for i in range(9)],
                                 "doc_id long, text string")
    before = shuffles()
    groups = near_copies.near_copies(docs, str(tmp_path / "near"))
    assert not shuffles() - before
    assert groups.count() == 9


def test_frequent_keys_are_totalled_before_the_shuffle(spark, tmp_path, monkeypatch):
    plans, totals = [], near_copies._totals

    def record(*args):
        plans.append(totals(*args))
        return plans[-1]

    monkeypatch.setattr(near_copies, "_totals", record)
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(60)) + f" end{i}") for i in range(9)],
                                 "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copies(docs, str(tmp_path / "near")).collect()} == {0}
    assert len(plans) == 2
    for plan in plans:
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in text and "partial_" in text


def test_leaks_survive_replaced_words(spark, texts):
    rng = random.Random(2)
    item = [f"t{rng.randrange(10**6)}" for _ in range(40)]
    changed = [w if i % 13 else "other" for i, w in enumerate(item)]
    other = [f"u{rng.randrange(10**6)}" for _ in range(300)]
    docs = spark.createDataFrame(
        [(50, " ".join(other[:100] + item + other[100:])), (51, " ".join(other[:77] + changed)),
         (52, " ".join(item[15:]).upper() + " end"), (53, " ".join(other)), (54, " ".join(other + item[:8]))],
        "doc_id long, text string").unionByName(texts.select("doc_id", "text"))
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "the cat"), (None, "x")],
                                  "item_id long, text string")
    leaks = {(r.doc_id, r.item_id): r.at_word for r in decontaminate.find_leaks(docs, tests).collect()}
    assert leaks == {(50, 1): 100, (51, 1): 77, (52, 1): -15}
    assert decontaminate.without_leaks(docs, tests).count() == docs.count() - 3
    assert decontaminate.without_leaks(docs, tests.limit(0)).count() == docs.count()


def test_leaks_are_found_at_every_place(spark):
    # Made-up words: items of nine to thirteen words, with as many of them replaced as the rule allows.
    docs, expected = [], {}
    for n, replaced in ((9, 1), (10, 2), (11, 2), (12, 2), (13, 2)):
        item = [f"i{n}x{k}" for k in range(n)]
        for places in [(), *combinations(range(n), replaced)]:
            for before in (6, 7):
                words = ["other" if k in places else w for k, w in enumerate(item)]
                expected[len(docs), n] = before, n - len(places)
                docs.append((len(docs), " ".join(["start"] * before + words + ["end"])))
    docs.append((len(docs), " ".join(f"i13x{k}" if k not in (2, 6, 10) else "other" for k in range(13))))
    tests = [(n, " ".join(f"i{n}x{k}" for k in range(n))) for n in range(8, 14)]
    # A whole document of eight of an item's ten words.
    expected[len(docs), 10] = -2, 8
    docs.append((len(docs), " ".join(f"i10x{k}" for k in range(2, 10))))
    # The item of eight words counts only whole and unchanged.
    expected[len(docs), 8] = 0, 8
    docs.append((len(docs), tests[0][1]))
    docs.append((len(docs), tests[0][1].replace("i8x3", "other")))
    leaks = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(tests, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.at_word, r.matched_words) for r in leaks} == expected


def test_short_items_count_only_whole(spark):
    docs = spark.createDataFrame([(1, "so a b c D\ne it is"), (2, "a b c d x e"), (3, "b c d e"), (4, "a b"), (5, None)],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b c d e"), (2, "c d e it is"), (3, "a b"), (4, "a b c d e f")],
                                  "item_id long, text string")

    def found(**limits):
        return {(r.doc_id, r.item_id, r.at_word) for r in decontaminate.find_leaks(docs, tests, **limits).collect()}

    assert found() == {(1, 1, 1), (1, 2, 3)}
    assert found(least_words=2) == {(1, 1, 1), (1, 2, 3), (1, 3, 1), (2, 3, 0), (4, 3, 0)}
    assert found(least_words=9) == set()
