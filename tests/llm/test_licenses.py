"""Licence names and notices in texts, against plain search."""

import random

from matchlens.llm import jobs
from matchlens.llm.license_spans import LicenseScanner, SuffixAutomaton, find_licenses, words_of
from matchlens.llm.license_texts import NOTICES, PHRASES


def _runs(words):
    return {tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}


def test_automaton_finds_the_longest_known_run_at_every_word():
    rng = random.Random(3)
    for _ in range(200):
        texts = [[b"abc"[k:k + 1] for k in rng.choices(range(3), k=rng.randint(1, 9))] for _ in range(3)]
        known = set().union(*map(_runs, texts))
        words = [b"abcd"[k:k + 1] for k in rng.choices(range(4), k=30)]
        found = {place: length for place, length, _ in SuffixAutomaton(texts).runs(words)}
        for end in range(len(words)):
            longest = max((n for n in range(1, end + 2) if tuple(words[end + 1 - n:end + 1]) in known), default=0)
            assert found.get(end, 0) == longest


def _scanner():
    return LicenseScanner(NOTICES, PHRASES, 6, 12, 0.5)


def test_every_notice_is_found_whole():
    for label, notice in NOTICES.items():
        spans = _scanner().scan(f"My own words. {notice} More of them.")["spans"]
        assert [(s["label"], s["first_word"], s["share"]) for s in spans] == [(label, 3, 1.0)]


def test_changed_and_repeated_notices_are_found():
    changed = NOTICES["mit"].replace("person", "human being").replace("without limitation", "")
    (span,) = _scanner().scan(changed)["spans"]
    assert span["label"] == "mit" and 0.8 < span["share"] < 1
    twice = _scanner().scan(NOTICES["isc"] + NOTICES["isc"])["spans"]
    assert [s["share"] for s in twice] == [1.0, 1.0]


def test_a_short_quote_or_distant_parts_are_no_notice():
    words = NOTICES["mit"].split()
    assert _scanner().scan(" ".join(words[:30]))["spans"] == []
    apart = " ".join(words[:40]) + " filler" * 50 + " " + " ".join(words[40:])
    assert all(s["share"] < 0.7 for s in _scanner().scan(apart)["spans"])


def test_odd_texts(spark, texts):
    rows = {r.doc_id: r for r in find_licenses(texts.withColumn("labels", texts.lang)).collect()}
    assert (rows[4].n_words, rows[4].mentions, rows[4].spans, rows[4].labels, rows[4].score) == (0, [], [], "", 0.0)
    assert rows[5].n_words == rows[6].n_words == 0
    assert rows[9].n_words == 9000
    assert find_licenses(texts).count() == texts.count()
    assert find_licenses(texts.limit(0)).collect() == []


def test_job_finds_every_place_of_a_name(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    names = {tuple(p.encode().split()): label for p, label in PHRASES.items()}
    for r in jobs.license_labels(spark, small_dir).collect():
        words = words_of(texts.pop(r.doc_id))
        places = [(i, label) for i in range(len(words)) for name, label in names.items()
                  if tuple(words[i:i + len(name)]) == name]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    assert not texts
