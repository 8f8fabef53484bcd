"""Remove passages that an earlier document holds already.

A passage is a run of ``window`` words. It recurs if documents with different ids
hold it, and stays only where the smallest id has it.

1. Every passage is filed under one of its phrases, the one with the smallest
   hash, so that equal passages lie together and hardly one phrase in twenty is
   noted. Only phrases that several documents hold are looked at again.
2. Passages under these phrases are confirmed by their hashes: those with more
   than one document recur, and the smallest id is their source.
3. The sources' passages are compiled into Aho-Corasick automata, one for each
   shard of phrases. The automata find every occurrence in the stretches of all
   documents that hold the same phrases, word by word.

A task holds one automaton of a bounded number of passages. Very frequent phrases
are spread: their stretches over several tasks, and their passages over several
automata.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import bring_together, stored, text_or_empty

PHRASE = 16  # words by which equal passages are brought together
LONGEST = 512  # passages in one stretch
PASSAGES = 10_000  # in one automaton
STRETCHES = 20_000  # that one task searches, about
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
UNKNOWN = "\x01"  # stands for every word that no passage of an automaton has


class _Hashes:
    """Hashes of all runs of words in a text, from sums over its words."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, count: int) -> None:
        if len(self.powers) < count:
            steps = np.ones(2 * count, np.uint64)
            steps[1:] = BASE
            self.powers = np.cumprod(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.inverses = np.cumprod(steps)

    def runs(self, sums: np.ndarray, length: int) -> np.ndarray:
        found = (sums[length:] - sums[:-length]) * self.inverses[:len(sums) - length]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(BASE)
        return found ^ (found >> np.uint64(29))

    def passages(self, words: list[bytes], window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``window`` words its hash, and the smallest one of its phrases."""
        self._reach(len(words) + 1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:len(words)])])
        least, span, width = self.runs(sums, phrase), 1, window - phrase + 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        return self.runs(sums, window).astype(np.int64), least.astype(np.int64)


def _stretches(phrases: np.ndarray) -> Iterator[tuple[int, int]]:
    """Starts and ends of runs of passages that are filed under one phrase."""
    edges = [0, *(np.flatnonzero(phrases[1:] != phrases[:-1]) + 1).tolist(), len(phrases)]
    for start, end in zip(edges[:-1], edges[1:]):
        for at in range(start, end, LONGEST):
            yield at, min(end, at + LONGEST)


def note_phrases(texts: DataFrame, window: int, phrase: int) -> DataFrame:
    """phrase, doc_id and version for each phrase under which a document files passages."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            found, owners = [np.zeros(0, np.int64)], []
            for at, text in enumerate(batch.column("text")):
                words = text.as_py().split()
                if len(words) >= window:
                    _, phrases = hashes.passages(words, window, phrase)
                    found.append(np.unique(phrases[np.flatnonzero(np.diff(phrases, append=phrases[-1] + 1))]))
                    owners.append(np.full(len(found[-1]), at))
            owners = pa.array(np.concatenate([np.zeros(0, np.int64), *owners]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), *(batch.column(x).take(owners) for x in ("doc_id", "version"))],
                ["phrase", "doc_id", "version"])

    return texts.mapInArrow(note, "phrase long, doc_id long, version long")


def cut_stretches(texts: DataFrame, window: int, phrase: int) -> DataFrame:
    """The stretches of ``texts`` (with ``phrases``, a list) that file passages under
    one of the listed phrases: their words, and the hashes of their passages."""
    names = ["phrase", "doc_id", "version", "at", "words", "passages"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            rows = []
            columns = (batch.column(x) for x in ("doc_id", "version", "text", "phrases"))
            for doc, version, text, listed in zip(*columns):
                words, listed = text.as_py().split(), set(listed.as_py())
                passages, phrases = hashes.passages(words, window, phrase)
                for start, end in _stretches(phrases):
                    if (key := int(phrases[start])) in listed:
                        rows.append((key, doc.as_py(), version.as_py(), start,
                                     b" ".join(words[start:end + window - 1]), passages[start:end]))
                if len(rows) > 10_000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)], names)

    return texts.mapInArrow(cut, "phrase long, doc_id long, version long, at int, words binary, passages array<long>")


def confirm_sources(stretches: DataFrame) -> DataFrame:
    """phrase, doc_id and recurring: the hashes of passages that recur and occur
    first in that document."""
    # Copies of a stretch count once.
    different = stretches.groupBy("phrase", F.xxhash64("passages").alias("same")).agg(
        F.any_value("passages").alias("passages"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    recurring = different.select("phrase", "first", "last", F.explode("passages").alias("passage")).groupBy(
        "phrase", "passage").agg(F.min("first").alias("doc_id"), F.max("last").alias("last")).where("doc_id < last")
    return recurring.groupBy("phrase", "doc_id").agg(F.collect_list("passage").alias("recurring"))


class _Automaton:
    """Finds passages in texts in which each word is one character."""

    def __init__(self, window: int):
        import ahocorasick

        self.window, self.letters, self.automaton, self.ready = window, {}, ahocorasick.Automaton(), False

    def _letter(self, word: bytes) -> str:
        if word not in self.letters:
            number = len(self.letters) + 2
            self.letters[word] = chr(number if number < 0xD800 else number + 0x800)  # no halves of surrogate pairs
        return self.letters[word]

    def add(self, words: bytes, starts: list[int], doc: int) -> None:
        text = "".join(map(self._letter, words.split(b" ")))
        for start in starts:
            passage = text[start:start + self.window]
            if doc < self.automaton.get(passage, doc + 1):
                self.automaton.add_word(passage, doc)

    def covered(self, words: bytes, doc: int) -> list[list[int]]:
        """Ranges of words that passages of documents before ``doc`` cover."""
        if not self.ready:
            self.automaton.make_automaton()
            self.ready = True
        found: list[list[int]] = []
        if len(self.automaton):
            for last, source in self.automaton.iter("".join([self.letters.get(word, UNKNOWN) for word in words.split(b" ")])):
                if source < doc:
                    if found and last - self.window < found[-1][1]:
                        found[-1][1] = last + 1
                    else:
                        found.append([last + 1 - self.window, last + 1])
        return found


def locate(stretches: DataFrame, sources: DataFrame, window: int) -> DataFrame:
    """doc_id, version and the ranges of words that passages of earlier documents cover."""
    listed = F.transform("passages", lambda x, n: F.when(F.array_contains("recurring", x), n).otherwise(-1))
    compiled = stored(stretches.join(sources, ["phrase", "doc_id"]).withColumn(
        "starts", F.filter(listed, lambda n: n >= 0)).select("phrase", "doc_id", "version", "at", "words", "starts"), "passages")
    total = compiled.agg(F.sum(F.size("starts"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("phrase"), F.lit(max(1, -(-2 * total // PASSAGES)))).alias("shard")
    asked = stretches.select(shard, "doc_id", "version", "at", "words", F.lit(None).cast("array<int>").alias("starts"))
    met = bring_together(compiled.select(shard, "doc_id", "version", "at", "words", "starts"), asked, "shard",
                         ["doc_id", "version", "at"], PASSAGES, STRETCHES, F.size("starts"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, automaton = None, None
        for batch in batches:
            rows = []
            for *place, is_asked, doc, version, at, words, starts in zip(*(column.to_pylist() for column in batch.columns)):
                if place != now:
                    now, automaton = place, _Automaton(window)
                if is_asked:
                    rows += [(doc, version, at + start, at + end) for start, end in automaton.covered(words, doc)]
                else:
                    automaton.add(words, starts, doc)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)],
                                             ["doc_id", "version", "start", "stop"])

    found = met.mapInArrow(search, "doc_id long, version long, start int, stop int")
    return found.distinct().groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, phrase: int = PHRASE) -> DataFrame:
    """Return doc_id, text, n_words and n_removed for every row of ``docs`` (doc_id,
    text): the words that stay, joined by one space, their number before, and how
    many went.

    A word goes if a run of ``window`` words around it also starts in a document
    with a smaller doc_id. Runs are judged on the texts as they came. Words are
    separated by ASCII white space and compared as they are. A null text has no
    words. Rows without an id neither lose words nor cost others any; rows that
    share an id are parts of one document and don't repeat each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"),
                        F.xxhash64(text_or_empty()).alias("version"))
    noted = stored(note_phrases(texts.where("doc_id is not null"), window, phrase), "phrases")
    several = noted.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    wanted = stored(noted.join(several.select("phrase"), "phrase").groupBy("doc_id", "version").agg(
        F.collect_set("phrase").alias("phrases")), "shared-phrases")
    stretches = stored(cut_stretches(texts.join(wanted, ["doc_id", "version"]), window, phrase), "stretches")
    found = stored(locate(stretches, stored(confirm_sources(stretches), "sources"), window), "repeated")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, gone = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                words = text.as_py().split()
                counts.append(len(words))
                if ranges:
                    stays = np.ones(len(words), bool)
                    for part in ranges:
                        stays[part["start"]:part["stop"]] = False
                    words = [words[at] for at in np.flatnonzero(stays)]
                kept.append(b" ".join(words))
                gone.append(counts[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return texts.join(found, ["doc_id", "version"], "left").select("doc_id", "text", "ranges").mapInArrow(
        keep, "doc_id long, text string, n_words long, n_removed long")
