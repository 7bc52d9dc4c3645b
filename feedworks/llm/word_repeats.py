"""Removing long word sequences that occur elsewhere, by suffix automata of reference texts.

Different segments that share an anchor are the reference, dealt out in shards of bounded
size.  A shard's suffix automaton recognizes every word sequence in it and knows in how
many texts each occurs.  The shard's texts stream through the automaton, which gives at
each word the longest sequence ending there that occurs in another text too.  Where that
reaches the window's length, the window is a repeat.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.repeated_windows import SPANS, Unit, remove_repeats, words_of

WINDOW, ANCHOR = 35, 10
SHARD_WORDS = 50_000


def word_unit(window: int = WINDOW, anchor: int = ANCHOR) -> Unit:
    return Unit(words_of, lambda data: data.split(), b" ", window, min(anchor, window))


class SuffixAutomaton:
    """Recognizes the word sequences of several texts, and which occur in two texts or more."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.text = [-1]
        self.shared = [False]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.text.append(-1)
        self.shared.append(False)
        return len(self.next) - 1

    def _split(self, state: int, word) -> int:
        """The state for ``word`` after ``state``, of exactly one word more."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.text[copy], self.shared[copy] = self.text[target], self.shared[target]
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list, number: int, copies: int) -> None:
        """Add a text; its sequences are shared with every text added before or after."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            state = last
            while state > 0 and self.text[state] != number and not self.shared[state]:
                self.shared[state] = copies > 1 or self.text[state] >= 0
                self.text[state] = number
                state = self.link[state]

    def shared_lengths(self, words: list) -> list[int]:
        """At each word of an added text, the longest sequence ending there that is shared."""
        state, length, found = 0, 0, []
        for word in words:
            state, length = self.next[state][word], length + 1
            while state and not self.shared[state]:
                state = self.link[state]
                length = self.length[state]
            found.append(length)
        return found


def repeated_windows(texts: list[tuple[list, int]], window: int) -> list[list[dict]]:
    """Runs of windows of each (words, copies) that occur in another text of the list too."""
    automaton = SuffixAutomaton()
    for number, (words, copies) in enumerate(texts):
        automaton.add(words, number, copies)
    spans = []
    for words, _ in texts:
        runs: list[dict] = []
        for end, length in enumerate(automaton.shared_lengths(words), 1):
            if length >= window:
                if runs and runs[-1]["last"] == end - window - 1:
                    runs[-1]["last"] += 1
                else:
                    runs.append({"first": end - window, "last": end - window})
        spans.append(runs)
    return spans


def _search_shards(window: int):
    def search(shard: dict) -> pa.RecordBatch:
        found = [(anchor, content, spans) for ((anchor, content), (_, copies)), spans in zip(
            shard.items(), repeated_windows(list(shard.values()), window)) if spans and copies == 1]
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
             pa.array([f[2] for f in found],
                      pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            ["anchor", "content", "spans"])

    def run(batches):
        shard, n_words, group = {}, 0, None
        for batch in batches:
            columns = ("anchor", "low", "high", "content", "copies", "piece")
            for anchor, low, high, content, copies, piece in zip(
                    *(batch.column(c).to_pylist() for c in columns)):
                if (anchor, low, high) != group and n_words >= SHARD_WORDS:
                    yield search(shard)
                    shard, n_words = {}, 0
                group = (anchor, low, high)
                if (anchor, content) not in shard:
                    words = piece.split()
                    shard[anchor, content] = (words, copies)
                    n_words += len(words)
        if shard:
            yield search(shard)
    return run


def compare_by_automata(unit: Unit):
    def compare(pieces: DataFrame) -> DataFrame:
        return (pieces.repartition("anchor", "low", "high")
                .sortWithinPartitions("anchor", "low", "high")
                .mapInArrow(_search_shards(unit.window),
                            f"anchor bigint, content bigint, spans {SPANS}"))
    return compare


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """(id, n_items, n_removed, n_spans, kept, kept_sha256) for each row of ``docs``.

    Every word covered by a run of ``window`` words that also starts anywhere else, in the
    same text or another, is removed.  Runs are judged on the input.  Items are words, runs
    of anything but ASCII white space; a null text has none.  ``kept`` joins the words left
    by single spaces.  Repeated rows are repeats of each other.
    """
    unit = word_unit(window)
    return remove_repeats(docs, unit, compare_by_automata(unit), id_col, text_col)


def repeated_word_report(spark, folder: str) -> DataFrame:
    """Words removed from every document of a tables folder, with a hash of the rest."""
    found = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_items").alias("n_words"),
                        "n_removed", "kept_sha256")
