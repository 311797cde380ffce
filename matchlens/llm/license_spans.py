"""Find licence notices in texts, whole or with parts changed or missing, and the names of licences.

All notices and names form one suffix automaton of words: its states stand for the word runs that occur
in them.  A text is read word by word; the automaton keeps the longest run of known wording that ends at
the present word.  Long runs that follow each other in a notice are joined into spans of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.license_texts import NOTICES, PHRASES

#: Words of UTF-8 text with A-Z lower-cased: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


class SuffixAutomaton:
    """The word runs of several texts.  State 0 is the empty run; ``length`` is a state's longest run."""

    def __init__(self, texts: list[list[bytes]]):
        self.following: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run ``state`` + ``word``, parted from longer runs that it shared a state with."""
        old = self.following[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._new(dict(self.following[old]), self.link[old], self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.following[state].get(word) == old:
            self.following[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.following[state]:
            return self._split(state, word)
        new, length = self._new({}, 0, self.length[state] + 1), state
        while length >= 0 and word not in self.following[length]:
            self.following[length][word] = new
            length = self.link[length]
        if length >= 0:
            self.link[new] = self._split(length, word)
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """At every word that ends a known run: its place, the length of the longest such run and its state."""
        following, link, lengths = self.following, self.link, self.length
        first, state, length = following[0], 0, 0
        for place, word in enumerate(words):
            if not state and word not in first:
                continue
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            if word in following[state]:
                state, length = following[state][word], length + 1
                yield place, length, state


class LicenseScanner:
    def __init__(self, notices: dict[str, str], phrases: dict[str, str], shortest: int, widest_gap: int, share: float):
        texts = [(label, words_of(text), False) for label, text in notices.items()]
        texts += [(label, words_of(phrase), True) for phrase, label in phrases.items()]
        self.labels = [label for label, _, _ in texts]
        self.sizes = [len(words) for _, words, _ in texts]
        self.shortest, self.widest_gap, self.share = shortest, widest_gap, share
        self.automaton = SuffixAutomaton([words for _, words, _ in texts])
        named = {n for n, (_, _, is_phrase) in enumerate(texts) if is_phrase}
        # A whole phrase ends in a state if it ends there in its own text.
        self.phrases = [[n for n, end in ends if n in named and end == self.sizes[n] - 1]
                        for ends in self._suffix_ends(named)]
        self.places = [sorted((n, end) for n, end in ends if n not in named) for ends in self.automaton.ends]

    def _suffix_ends(self, named: set[int]) -> list[set[tuple[int, int]]]:
        """For every state, the whole phrases that are suffixes of its runs."""
        auto = self.automaton
        whole: list[set[tuple[int, int]]] = [set() for _ in auto.link]
        for n in named:
            for state, ends in enumerate(auto.ends):
                if (n, self.sizes[n] - 1) in ends and auto.length[auto.link[state]] < self.sizes[n] <= auto.length[state]:
                    whole[state].add((n, self.sizes[n] - 1))
        for state in sorted(range(1, len(auto.link)), key=auto.length.__getitem__):
            whole[state] |= whole[auto.link[state]]
        return whole

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        mentions, longest = [], []
        for place, length, state in self.automaton.runs(words):
            for n in self.phrases[state]:
                if self.sizes[n] <= length:
                    mentions.append({"label": self.labels[n], "word": place - self.sizes[n] + 1})
            if length >= self.shortest:
                if longest and longest[-1][0] == place - 1 and longest[-1][1] == length - 1:
                    longest.pop()  # the run goes on
                longest.append((place, length, state))
        return {"n_words": len(words), "mentions": mentions, "spans": self.spans(longest)}

    def spans(self, longest: list[tuple[int, int, int]]) -> list[dict]:
        """Join runs, in text order, that follow each other in a notice; keep what covers enough of it."""
        spans: list[dict] = []
        open_spans: dict[int, list[int]] = {}  # notice: first word, last word, last place in it, words covered

        def close(n: int) -> None:
            first, last, _, covered = open_spans.pop(n)
            if covered >= self.share * self.sizes[n]:
                spans.append({"label": self.labels[n], "first_word": first, "last_word": last,
                              "share": covered / self.sizes[n]})

        for last, length, state in longest:
            for n in sorted({n for n, _ in self.places[state]}):
                ends = [end for m, end in self.places[state] if m == n]
                now = open_spans.get(n)
                if now and last - length - now[1] <= self.widest_gap:
                    new = min(length, last - now[1])  # words not in the span yet
                    ahead = [end for end in ends if end - new >= now[2]]
                    if ahead:
                        open_spans[n] = [now[0], last, ahead[0], now[3] + new]
                        continue
                if now:
                    close(n)
                open_spans[n] = [last - length + 1, last, ends[0], length]
        for n in list(open_spans):
            close(n)
        return sorted(spans, key=lambda s: (s["first_word"], s["label"]))


RESULT = ("n_words long, mentions array<struct<label string, word long>>, "
          "spans array<struct<label string, first_word long, last_word long, share double>>")


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  shortest: int = 6, widest_gap: int = 12, share: float = 0.5) -> DataFrame:
    """Add what each whole text says of licences.

    ``n_words`` counts its words.  ``mentions`` holds every place of a phrase, with its licence and
    first word, counted from 0.  ``spans`` holds every stretch that covers at least ``share`` of a
    notice by runs of ``shortest`` words or more with up to ``widest_gap`` other words between them.
    ``labels`` joins the licences of both, sorted, with commas.  ``score`` is the largest share found of
    any notice, 1 with a mention and 0 with neither.

    A null text counts as empty: no words, no licences.  Repeated rows stay; input columns named like
    a result column are replaced.
    """
    settings = (notices or NOTICES, phrases or PHRASES, shortest, widest_gap, share)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(*settings)
        for texts in batches:
            yield pd.DataFrame([scanner.scan(t) for t in texts], columns=["n_words", "mentions", "spans"])

    found = F.pandas_udf(scan, RESULT)
    others = [c for c in docs.columns if c not in ("n_words", "mentions", "spans", "labels", "score")]
    labels = F.array_sort(F.array_distinct(F.concat("mentions.label", "spans.label")))
    return (docs.select(*others, found("text").alias("_found")).select(*others, "_found.*")
            .withColumn("labels", F.array_join(labels, ","))
            .withColumn("score", F.when(F.size("mentions") > 0, 1.0)
                        .otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0)))))
