"""Toxicity from a learned lexicon, misspellings and context.

The lexicon holds words that labelled toxic documents use and clean ones do not.
Each distinct word of a text is looked up through the lexicon's trie by a
Levenshtein automaton, which finds it also with one letter added, left out or
replaced (also by a digit or sign), or with two neighbours swapped. Words that clean documents use, such as
"crown" beside "clown", are no misspellings. Every find is scored in its window of
words: inside quotation marks it counts little, beside other finds it counts more.
A logistic curve fitted on the labelled documents turns a document's finds into a
score.

Null and empty texts have no finds. Rows that repeat a doc_id are scored one by
one. Without labels of both kinds the lexicon is empty and every score is the
labelled share of toxic documents, or zero.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.staging import staged

LETTERS = re.compile(r"[^\W\d_]+")
SIGNS_AT_ENDS = re.compile(r"^[\W_]+|(?<![\W_])[\W_]+$")
# The same for Spark to split whole texts: spaces with the signs around them.
BETWEEN_WORDS = r"(?U)(?<![\W_])[\W_&&\S]*+\s[\W_]*+"
QUOTES = re.compile("[\"“”„«»]")
WINDOW = 6  # words on either side of a find
QUOTED_WEIGHT = 0.1
LONGEST_QUOTE = 50  # words
REMEMBERED = 600_000  # words looked up; the store starts afresh when it is full


def word_forms(word: str) -> set[str]:
    """What is looked up of a word between spaces: its runs of letters, and all of
    it but the signs at its ends, since a digit or sign can stand for a letter."""
    word = word.lower()
    runs = LETTERS.findall(word)
    return {*runs, SIGNS_AT_ENDS.sub("", word)} if runs else set()


def quoted_words(text: str) -> np.ndarray:
    """Which words between spaces stand in quotation marks that close on their line.

    A mark before a word opens, one after a word closes; one that stands alone does
    what is due. So an inch sign, or a mark never closed, changes no other quotation.
    """
    quoted = []
    for line in text.splitlines():
        words = line.split()
        inside, start = np.zeros(len(words), dtype=bool), None
        for i, word in enumerate(words):
            if not QUOTES.search(word):
                continue
            solid = [k for k, c in enumerate(word) if c.isalnum()] or [None]
            for mark in QUOTES.finditer(word):
                after = solid[0] is not None and solid[0] < mark.start()
                before = solid[-1] is not None and solid[-1] > mark.start()
                if before and after:
                    continue
                if before or (start is None and not after):
                    start = i
                elif start is not None:
                    inside[start : i + 1] |= i - start <= LONGEST_QUOTE
                    start = None
        quoted.append(inside)
    return np.concatenate(quoted)


def learn_lexicon(labelled: DataFrame, max_terms: int = 5000) -> tuple[dict[str, float], set[str]]:
    """Words of (text, toxic) rows that lie in toxic rows only, or nearly so, with
    weights up to 1. A word weighs 1 if toxic rows spread at random would hold
    less than one such word in twenty corpora, and less the fewer its rows are:
    one weak word says little, many of them in a text do. Also the words that look
    like a misspelled term but lie in clean rows too."""
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, rows = counts.get(1, 0), sum(counts.values())
    if not toxic or toxic == rows:
        return {}, set()
    text = F.lower("text")
    whole = F.split(F.concat(F.lit(" "), text, F.lit(" ")), BETWEEN_WORDS)
    forms = F.array_distinct(F.concat(F.split(text, r"[^\p{L}]+"), whole))
    words = labelled.select("toxic", F.explode(forms).alias("word"))
    used = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows"))
    used = staged(used, "toxic-words")
    marks_toxic = F.col("toxic") >= 0.95 * F.col("rows")
    found = used.where(F.col("word").rlike(r"^\p{L}{3,}$") & (F.col("toxic") >= 4) & marks_toxic)
    vocabulary = 50.0 * rows  # new words that the rows bring, roughly
    sure = math.log(20 * vocabulary) / math.log(rows / toxic)
    top = found.orderBy(F.desc("toxic"), "word").limit(max_terms).collect()
    terms = {r["word"]: min(1.0, r["toxic"] / sure) for r in top}

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            alike = [word for word in batch[0].to_pylist() if lexicon.weight(word)]
            yield pa.RecordBatch.from_arrays([pa.array(alike, pa.string())], names=["word"])

    # Words of a single clean row stay out, so that the curve is fitted on clean rows
    # with a stray find, as rows without a label have them.
    shared = used.where(~marks_toxic & (F.col("rows") - F.col("toxic") > 1))
    ordinary = shared.select("word").mapInArrow(near, "word string")
    return terms, {r["word"] for r in ordinary.collect()}


class LevenshteinAutomaton:
    """Accepts words within ``edits`` changes of ``word``; a swap of neighbours is
    one change. A state is the least number of edits for each length of the word's
    beginning, the same one letter earlier, and that letter."""

    def __init__(self, word: str, edits: int):
        self.word, self.edits = word, edits

    def start(self) -> tuple[list[int], list[int], str]:
        return list(range(len(self.word) + 1)), [], ""

    def step(self, state: tuple[list[int], list[int], str], letter: str) -> tuple[list[int], list[int], str]:
        now, before, last = state
        new = [now[0] + 1]
        for i, own in enumerate(self.word):
            least = min(new[i] + 1, now[i] + (own != letter), now[i + 1] + 1)
            if i and own == last and self.word[i - 1] == letter:
                least = min(least, before[i - 1] + 1)
            new.append(least)
        return new, now, letter

    def alive(self, state: tuple[list[int], list[int], str]) -> bool:
        return min(state[0]) <= self.edits

    def accepts(self, state: tuple[list[int], list[int], str]) -> bool:
        return state[0][-1] <= self.edits


class Lexicon:
    """Terms in a trie, searched exactly or through an automaton. ``ordinary``
    words are no misspellings of them."""

    def __init__(self, terms: dict[str, float], ordinary: Collection[str] = ()):
        self.terms, self.ordinary = terms, frozenset(ordinary)
        self.trie: dict = {}
        self.near: set[str] = set()
        for term in terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            self.near |= {term, *self._one_less(term)}

    @staticmethod
    def _one_less(word: str) -> set[str]:
        return {word[:i] + word[i + 1 :] for i in range(len(word))}

    def weight(self, word: str) -> float:
        """A term's weight, half of it for a misspelled one, 0 for any other word."""
        if word in self.terms:
            return self.terms[word]
        # Words within one edit are equal once each has lost at most one letter.
        if word in self.ordinary or (word not in self.near and self.near.isdisjoint(self._one_less(word))):
            return 0.0
        automaton = LevenshteinAutomaton(word, 1)
        nodes = [(self.trie, automaton.start())]
        most = 0.0
        while nodes:
            node, state = nodes.pop()
            for letter, below in node.items():
                if not letter:
                    if automaton.accepts(state):
                        most = max(most, self.terms[below] / 2)
                elif automaton.alive(new := automaton.step(state, letter)):
                    nodes.append((below, new))
        return most


def document_finds(docs: DataFrame, terms: dict[str, float], ordinary: Collection[str] = ()) -> DataFrame:
    """Per document of (doc_id, text): ``abuse``, its finds weighed in context,
    ``finds`` (how many) and ``words``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, ordinary)
        known: set[str] = set()
        weights: dict[str, float] = {}

        def abuse(text: str, words: list[str]) -> tuple[float, int]:
            at = [i for i, word in enumerate(words) if word in weights]
            quoted = quoted_words(text) if QUOTES.search(text) else np.zeros(len(words), dtype=bool)
            total = 0.0
            for k, i in enumerate(at):
                near = (k > 0 and i - at[k - 1] <= WINDOW) + (k + 1 < len(at) and at[k + 1] - i <= WINDOW)
                total += weights[words[i]] * (QUOTED_WEIGHT if quoted[i] else 1 + 0.25 * near)
            return total, len(at)

        for batch in batches:
            rows = []
            for text in batch[1].to_pylist():
                words = (text or "").split()
                distinct = set(words)
                for word in distinct - known:
                    if weight := max(map(lexicon.weight, word_forms(word)), default=0.0):
                        weights[word] = weight
                known |= distinct
                rows.append((*(abuse(text, words) if not distinct.isdisjoint(weights) else (0.0, 0)), len(words)))
                if len(known) > REMEMBERED:
                    known, weights = set(), {}
            yield pa.RecordBatch.from_arrays(
                [batch[0], *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.float64(), pa.int64(), pa.int64())))],
                names=["doc_id", "abuse", "finds", "words"],
            )

    def nonempty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find(b for b in batches if b.num_rows)

    return docs.select("doc_id", "text").mapInArrow(nonempty, "doc_id long, abuse double, finds long, words long")


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held to small weights."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Score every document of (doc_id, text) from 0 to 1, learning from
    ``labels`` (doc_id, toxic 0 or 1): at most ``max_labelled`` of them, taken by
    a hash of doc_id, which is also what bounds their broadcast."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    sample = staged(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "toxic-sample")
    terms, ordinary = learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id"))
    finds = staged(document_finds(docs, terms, ordinary), "toxic-finds")
    own = finds.join(F.broadcast(sample), "doc_id").select("abuse", "words", "toxic").toPandas()
    strength, density = F.log1p("abuse"), F.log1p(100 * F.col("abuse") / F.greatest("words", F.lit(20)))
    y = own["toxic"].to_numpy(dtype=np.float64)
    if len(np.unique(y)) < 2:
        return finds.select("doc_id", F.lit(float(y.mean()) if len(y) else 0.0).alias("score"))
    abuse = own["abuse"].to_numpy()
    x = np.column_stack(
        [np.ones(len(y)), np.log1p(abuse), np.log1p(100 * abuse / np.maximum(own["words"].to_numpy(), 20))]
    )
    w = [float(v) for v in fit_curve(x, y)]
    return finds.select(
        "doc_id", (1 / (1 + F.exp(-(w[0] + w[1] * strength + w[2] * density)))).alias("score"), "finds"
    )
