"""Tell the language of a text by its words, and of unknown words by letters.

A word seen in training counts with its log frequency in each language. A word
that was not seen is scored by its character 4-grams; if none of them is known,
by its 3-grams, and so on down to single letters.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cartwise.llm.common import carried, text_or_empty, unpacked

# Number signs such as halves and circled digits count as word characters, but are no letters.
NUMBER_SIGNS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
BLANKED = dict.fromkeys(map(ord, NUMBER_SIGNS), " ")
LETTERS = re.compile(r"[^\W\d_]+").findall
LONGEST_GRAM = 4
UNKNOWN = "und"
MOST = 3.0  # by which one word can speak for a language and against another
KEEP, STEP = 300_000, 50_000  # words remembered, and words looked up at once


def words_of(text: str) -> list[str]:
    """Runs of letters. Few texts hold number signs, and a pattern that names them all is slow."""
    if not text.isascii() and not NUMBER_SIGNS.isdisjoint(text):
        text = text.translate(BLANKED)
    return LETTERS(text)


def grams(word: str, size: int) -> list[str]:
    marked = f"<{word}>" if size > 1 else word
    return [marked[at:at + size] for at in range(len(marked) - size + 1)]


def _bounded(scores: np.ndarray) -> np.ndarray:
    """No word counts for too much, so that the language of most words wins."""
    return np.maximum(scores, scores.max() - MOST)


class WordModel:
    """Log frequencies of words and of character n-grams in each language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], by_length: list[dict[str, np.ndarray]]):
        self.languages, self.by_length = languages, by_length
        self.words = {word: _bounded(scores) for word, scores in words.items()}
        self.recent: _Recent | None = None

    def score(self, word: str) -> np.ndarray:
        """Scores of a word for each language; equal ones if nothing of it is known."""
        if word in self.words:
            return self.words[word]
        for size in range(len(self.by_length), 0, -1):
            table = self.by_length[size - 1]
            found = [table[gram] for gram in grams(word, size) if gram in table]
            if found:
                return _bounded(sum(found) / len(found))
        return np.zeros(len(self.languages))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        total, words = np.zeros(len(self.languages)), words_of(text.lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        for at in range(0, len(words), STEP):
            if self.recent is None or len(self.recent) > KEEP:
                self.recent = _Recent(self)
            total += self.recent.scores[list(map(self.recent.__getitem__, words[at:at + STEP]))].sum(axis=0)
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


class _Recent(dict):
    """Words met so far and the rows of their scores."""

    def __init__(self, model: WordModel):
        super().__init__()
        self.model, self.scores = model, np.zeros((KEEP + STEP + 1, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.scores[row] = self.model.score(word)
        self[word] = row
        return row


def _log_frequencies(counts: dict[str, np.ndarray], totals: np.ndarray) -> dict[str, np.ndarray]:
    return {key: np.log((count + 0.5) / (totals + 0.5 * len(counts))) for key, count in counts.items()}


def fit_languages(labelled: DataFrame, rows: int = 2000, vocabulary: int = 12_500) -> WordModel:
    """Learn from about ``rows`` documents (doc_id, text, lang) of each language,
    taken whole by a hash of the id. The ``vocabulary`` most frequent words of each
    language are kept, so that a rare language is learned as well as a frequent one."""
    usable = labelled.where(F.col("lang").isNotNull())
    shares = usable.groupBy("lang").agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share")).withColumnRenamed("lang", "language")
    sample = usable.join(shares, F.col("lang") == F.col("language")).where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\p{L}+"), 0)).alias("word"))
             .groupBy("lang", "word").count())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counted = words.withColumn("place", place).where(F.col("place") <= vocabulary).collect()
    languages = sorted({row["lang"] for row in counted})
    place = {lang: n for n, lang in enumerate(languages)}
    by_word: dict[str, np.ndarray] = {}
    by_gram: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM)]
    for row in counted:
        by_word.setdefault(row["word"], np.zeros(len(languages)))[place[row["lang"]]] += row["count"]
        for size, table in enumerate(by_gram, 1):
            for gram in grams(row["word"], size):
                table.setdefault(gram, np.zeros(len(languages)))[place[row["lang"]]] += row["count"]
    return WordModel(languages, _log_frequencies(by_word, sum(by_word.values())),
                     [_log_frequencies(table, sum(table.values())) for table in by_gram])


def identify_languages(docs: DataFrame, model: WordModel, carry: list[str] | None = None) -> DataFrame:
    """Return the columns ``carry`` (all by default) of ``docs``, lang_pred and
    lang_score, which replace columns of these names. A null text, and one without
    any letter, is ``und`` with score 0."""
    names = docs.columns if carry is None else carry

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("read_text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["carried", "lang_pred", "lang_score"])

    texts = docs.select(carried(names), text_or_empty().alias("read_text"))
    told = texts.mapInArrow(identify, T.StructType(
        [texts.schema["carried"], T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]))
    return unpacked(told, names, lang_pred=F.col("lang_pred"), lang_score=F.col("lang_score"))
