"""Toxicity scoring with a misspelling-tolerant lexicon.

A lexicon of abusive words and word stems is learned from labelled texts and
stored as a trie.  A Levenshtein automaton runs over the trie and the text's
word at once, so one walk over a word's letters finds every term within the
allowed edits.  Hits add up within windows of neighbouring words, and quoted
ones count little, which tells reported words from abuse.  A small logistic
model turns the window and text scores into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import slices, stored

# The learning sample's bounds: texts per label, and letters from each.
SAMPLE_TEXTS = 3_000
SAMPLE_LETTERS = 8_000
STEM_LENGTHS = range(4, 9)
FUZZY_LENGTH = 5
WINDOW = 12
QUOTED_WEIGHT = 0.2
MISSPELLED_WEIGHT = 0.8
THRESHOLD = 0.7
REMEMBERED_WORDS = 700_000
EDGES = ".,;:!?()[]{}<>|*#&%$\"'`~_=+/\\-“”„«»‘’…"
OPENING, CLOSING = "\"“„«‘'", "\"”“»’'"


@dataclass
class Term:
    """A lexicon entry: a word, or a stem that any ending may follow."""

    text: str
    weight: float
    stem: bool


@dataclass
class ToxicityModel:
    """The lexicon, ordinary words that merely look like one of its terms, and the logistic weights."""

    terms: list[Term]
    ordinary: frozenset[str] = frozenset()
    weights: list[float] = field(default_factory=lambda: [-3.0, 0.5, 0.5, 0.5])


class Node:
    """A trie node; `word` and `stem` are the terms that end here."""

    __slots__ = ("next", "word", "stem")

    def __init__(self) -> None:
        self.next: dict[str, Node] = {}
        self.word: Term | None = None
        self.stem: Term | None = None


class FuzzyLexicon:
    """The trie and a one-edit Levenshtein automaton, run together as one automaton that is built as needed.

    A state is a set of (node, edits, letter still owed by a swap).  Words of
    FUZZY_LENGTH letters or more may differ by one insertion, deletion,
    substitution or swap; shorter words and stems must match exactly.
    """

    def __init__(self, terms: list[Term]):
        root = Node()
        for term in terms:
            node = root
            for letter in term.text:
                node = node.next.setdefault(letter, Node())
            if term.stem:
                node.stem = term
            else:
                node.word = term
        self.start = frozenset([(root, 0, "")])
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, Term | None]] = {}

    def _step(self, state: frozenset, letter: str) -> tuple[frozenset, Term | None]:
        out, stem = set(), None
        for node, edits, owed in state:
            if owed:
                if letter == owed:
                    out.add((node, edits, ""))
                continue
            child = node.next.get(letter)
            if child:
                out.add((child, edits, ""))
                if child.stem and not edits:
                    stem = child.stem
            if not edits:
                out.add((node, 1, ""))
                for other, skipped in node.next.items():
                    out.add((skipped, 1, ""))
                    if letter in skipped.next:
                        out.add((skipped.next[letter], 1, ""))
                        out.add((skipped.next[letter], 1, other))
        return frozenset(out), stem

    def find(self, word: str) -> tuple[Term, bool] | None:
        """The heaviest term the word matches, and whether it is misspelled."""
        state, stem = self.start, None
        for letter in word:
            known = self.steps.get((state, letter))
            if known is None:
                if len(self.steps) > REMEMBERED_WORDS // 4:
                    self.steps.clear()
                known = self.steps[state, letter] = self._step(state, letter)
            state, found = known
            stem = found or stem
            if not state:
                break
        exact = [n.word for n, edits, owed in state if n.word and not edits]
        if exact or stem:
            return max(exact + [stem] * bool(stem), key=lambda t: t.weight), False
        near = [n.word for n, _, owed in state if n.word and not owed]
        near += [c.word for n, edits, owed in state if not edits for c in n.next.values() if c.word]
        near = [t for t in near if len(t.text) >= FUZZY_LENGTH]
        return (max(near, key=lambda t: (t.weight, t.text)), True) if near else None


class ToxicityScorer:
    """Scores texts with one model; remembers which words are harmless."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.lexicon = FuzzyLexicon(model.terms)
        self.harmless: set[str] = set()
        self.harmful: dict[str, float] = {}

    def _judge(self, word: str) -> None:
        bare = word.strip(EDGES)
        found = None if bare in self.model.ordinary else self.lexicon.find(bare)
        if found:
            self.harmful[word] = found[0].weight * (MISSPELLED_WEIGHT if found[1] else 1)
        else:
            self.harmless.add(word)

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Of a whole text: summed weight, heaviest window, and weight per 100 words, each as log(1 + x)."""
        words = text.lower().split() if text else []
        if len(self.harmless) + len(self.harmful) > REMEMBERED_WORDS:
            self.harmless.clear()
            self.harmful.clear()
        distinct = set(words)
        for word in distinct - self.harmless:
            if word not in self.harmful:
                self._judge(word)
        if self.harmful.keys().isdisjoint(distinct):
            return 0.0, 0.0, 0.0
        at = [k for k, word in enumerate(words) if word in self.harmful]
        weight = [self.harmful[words[k]] * (QUOTED_WEIGHT if quoted(words, k) else 1) for k in at]
        total, heaviest, held, first = sum(weight), 0.0, 0.0, 0
        for k, w in enumerate(weight):
            held += w
            while at[k] - at[first] > WINDOW:
                held -= weight[first]
                first += 1
            heaviest = max(heaviest, held)
        return math.log1p(total), math.log1p(heaviest), math.log1p(100 * total / (len(words) + 50))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; null and empty texts get that of a text without hits."""
        bias, *slopes = self.model.weights
        return 1 / (1 + math.exp(-(bias + sum(w * x for w, x in zip(slopes, self.features(text), strict=True)))))


def quoted(words: list[str], at: int) -> bool:
    """Whether a word stands in quotation marks that open and close within WINDOW words around it."""
    opened = next((k for k in range(at, max(-1, at - WINDOW), -1) if words[k][0] in OPENING), None)
    if opened is None or any(words[k].rstrip(".,;:!?")[-1:] in CLOSING for k in range(opened, at)):
        return False
    return any(words[k].rstrip(".,;:!?")[-1:] in CLOSING for k in range(at, min(len(words), at + WINDOW)))


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> tuple[list[Term], frozenset[str]]:
    """Words and stems that toxic texts use far more often than others, and ordinary look-alikes."""
    uses = {True: Counter(), False: Counter()}
    spread, endings, ordinary = Counter(), Counter(), Counter()
    length = {True: 1, False: 1}
    seen_words: set[str] = set()
    for text, label in zip(texts, toxic.tolist(), strict=True):
        words = [w for w in (w.strip(EDGES) for w in text.lower().split()) if w]
        length[label] += len(words)
        forms: Counter = Counter()
        for word, n in Counter(words).items():
            forms[word, False] += n
            stems = [(word[:k], True) for k in STEM_LENGTHS if len(word) > k]
            for stem in stems:
                forms[stem] += n
            if word not in seen_words:
                seen_words.add(word)
                endings.update(stems)
        # A text counts at most three uses of a form, so that one repetitive text can't make a term.
        uses[label].update({form: min(n, 3) for form, n in forms.items()})
        if label:
            spread.update(forms.keys())
        else:
            ordinary.update(set(words))
    ranked = []
    for form, texts_with in spread.items():
        if texts_with < 8 or (form[1] and endings[form] < 4):
            continue
        ratio = math.log((uses[True][form] + 0.5) / length[True]) - math.log((uses[False][form] + 0.5) / length[False])
        if ratio > math.log(5):
            ranked.append((texts_with * ratio, form, min(ratio, 5.0)))
    terms: list[Term] = []
    stems_taken: set[str] = set()
    beginnings: set[str] = set()
    for _, (text, stem), weight in sorted(ranked, reverse=True):
        begins = [text[:k] for k in range(1, len(text) + 1)]
        if stems_taken.isdisjoint(begins) and not (stem and text in beginnings):
            terms.append(Term(text, weight, stem))
            beginnings.update(begins)
            if stem:
                stems_taken.add(text)
    # Stems match exactly, so the words they cover stay beside them for their misspellings.
    stems = {t.text: t for t in terms if t.stem}
    for word in sorted(text for text, stem in spread if not stem):
        stem = next((stems[word[:k]] for k in STEM_LENGTHS if word[:k] in stems), None)
        if stem:
            terms.append(Term(word, stem.weight, False))
    lexicon = FuzzyLexicon(terms)
    alike = {w for w, n in ordinary.items() if n >= 2 and (found := lexicon.find(w)) and found[1]}
    return terms, frozenset(alike)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Bias and weights of a ridge-regularised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w.tolist()


def learning_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str) -> DataFrame:
    """The SAMPLE_TEXTS distinct texts of each label whose hash comes first: toxic, pick (the hash) and part (the first letters).

    Only ids and hashes meet the labels and are sorted; the texts are read for the rows of the sample alone.
    """
    pick = F.xxhash64(text).alias("pick")
    hashed = docs.where(F.length(text) > 0).select(key, pick)
    marked = hashed.join(labels.where(F.col(toxic).isin(0, 1)).select(key, F.col(toxic).cast("int").alias("toxic")), key)
    marked = stored(marked.groupBy("toxic", "pick").agg(F.min(key).alias(key)), "labelled-hashes")
    # A limit for each label is first applied within every partition, so no task reads all rows of a label.
    clean, abusive = (marked.where(F.col("toxic") == label).orderBy("pick").limit(SAMPLE_TEXTS) for label in (0, 1))
    chosen = stored(clean.union(abusive), "learning-sample")
    # At most SAMPLE_TEXTS rows of three numbers for each label, so it may be sent to every task.
    texts = docs.where(F.length(text) > 0).select(key, pick, F.left(text, F.lit(SAMPLE_LETTERS)).alias("part"))
    return texts.join(F.broadcast(chosen), [key, "pick"]).select("toxic", "pick", "part").distinct()


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model from texts and a table of labels (0 or 1) by key; other labels and null or empty texts teach nothing.

    Learns from the SAMPLE_TEXTS distinct texts of each label whose hash comes
    first, SAMPLE_LETTERS from each.  Without both labels the lexicon is empty.
    A key or label that repeats counts once for each text.
    """
    rows = learning_sample(docs, labels, key, text, toxic).collect()
    rows.sort(key=lambda r: (r["pick"], r["toxic"]))
    texts, toxic_rows = [r["part"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool)
    if toxic_rows.all() or not toxic_rows.any():
        return ToxicityModel([])
    # One half finds the lexicon, the other half shows how far to trust it.
    half = len(texts) // 2
    terms, ordinary = learn_lexicon(texts[:half], toxic_rows[:half])
    scorer = ToxicityScorer(ToxicityModel(terms, ordinary))
    weights = fit_logistic(np.array([scorer.features(t) for t in texts[half:]]), toxic_rows[half:].astype(float))
    terms, ordinary = learn_lexicon(texts, toxic_rows)
    return ToxicityModel(terms, ordinary, weights)


_SCORERS: list[tuple[ToxicityModel, ToxicityScorer]] = []


def scorer_for(model: ToxicityModel) -> ToxicityScorer:
    """One scorer per model and process, shared by the tasks that run there."""
    if not _SCORERS or _SCORERS[0][0] != model:
        _SCORERS[:] = [(model, ToxicityScorer(model))]
    return _SCORERS[0][1]


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str | Column, ...] = ("doc_id",), name: str = "score") -> DataFrame:
    """The kept columns and a toxicity score (0 to 1) for every row, whole texts, null counting as empty."""
    source = df.select(*keep, df[text].alias("__text"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = scorer_for(shared.value)
        for batch in batches:
            texts = batch.pop("__text").tolist()
            for start, stop in slices(texts):
                yield batch.iloc[start:stop].assign(**{name: [scorer.score(t) for t in texts[start:stop]]})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "__text")
    return source.mapInPandas(score, f"{schema}, `{name}` double")
