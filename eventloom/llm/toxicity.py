"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon maps each word to a symbol: insult, threat, target, negation, reported speech and a few more.
Three transducers rewrite the symbols of a clause one after another.  The first softens what is reported, the
second softens what is negated, and the third looks for whoever an insult or threat is aimed at.  They are
composed into a single transducer, which walks a clause once and adds up what it matches: an aimed insult most,
a bare one less, a softened one hardly anything.  A threat counts only with somebody to suffer it, so
"we will kill you" is evidence and "we kill time" is not.

The grammar reads two vocabularies.  The general one below settles what a single clause can say.  The other is
learned: a word beginning becomes an insult when it turns up in many different contexts of toxic and few
contexts of clean labelled documents.  Counting contexts instead of documents keeps copies of one toxic text
from making insults of all its words.  A logistic curve, fitted on labelled documents, weighs both.

Results for odd rows: null and empty texts have no evidence; very long texts are read in full; repeated
rows score the same.  Without labels of both classes the default curve is used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.labelled import fit_logistic, id_remainder, labelled_sample, logistic
from eventloom.sources.tables import read_table

#: General vocabulary of the grammar: English, German, French and Spanish.
LEXICON = {
    "insult": "idiot idiots moron morons imbecile imbeciles stupid dumb fool fools scum loser losers worthless pathetic disgusting trash "
              "garbage clown clowns dummkopf arschloch trottel imbécile connard idiota idiotas imbécil estúpido estúpida",
    "threat": "kill hurt shoot strangle destroy murder stab umbringen töten tuer frapper matar golpear",
    "threatened": "killed hurt shot strangled destroyed murdered stabbed",
    "announcement": "will shall going gonna ll",
    "target": "you your yourself he him his she her they them du dich dir ihr euch sie tu toi te vous il elle tú ti usted él ella ellos",
    "negation": "not never no isn aren wasn don doesn won nicht kein keine nie pas jamais nunca jamás",
    "report": "said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
    "harmless": "time process processes thread job server engine lights mood joke",
    "connective": "while when because until before after während wenn weil bevor pendant quand parce mientras cuando porque",
}
MEANING = {word: symbol for symbol, words in reversed(LEXICON.items()) for word in words.split()}

#: A transducer: state and symbol give the next state and the symbol passed on.  Without an entry the state stays and
#: the symbol passes.  Each starts in its first state.
Transducer = dict[tuple[str, str], tuple[str, str]]

REPORTED_SPEECH: Transducer = {
    ("direct", "report"): ("reported", "other"),
    ("reported", "insult"): ("reported", "softened insult"),
    ("reported", "threat"): ("reported", "other"),
    ("reported", "threatened"): ("reported", "other"),
    ("reported", "connective"): ("direct", "connective"),
}
#: A negation reaches three words.
NEGATION: Transducer = {("plain", "negation"): ("negated 3", "other")} | {
    (f"negated {n}", symbol): (f"negated {n - 1}" if n > 1 else "plain", passed)
    for n in (3, 2, 1) for symbol, passed in (
        ("insult", "softened insult"), ("threat", "other"), ("threatened", "other"), ("target", "target"), ("other", "other"))
} | {(f"negated {n}", "connective"): ("plain", "connective") for n in (3, 2, 1)}
#: A threat waits three words for its target; somebody who "will be" threatened was named before.
AIM: Transducer = {
    ("nobody", "target"): ("somebody", "other"),
    ("somebody", "insult"): ("somebody", "aimed insult"),
    ("somebody", "announcement"): ("announced", "other"),
    ("announced", "threatened"): ("somebody", "aimed threat"),
    ("announced", "insult"): ("somebody", "aimed insult"),
} | {(state, "threat"): ("threat 3", "other") for state in ("nobody", "somebody", "announced")} | {
    (f"threat {n}", symbol): after
    for n in (3, 2, 1) for symbol, after in (
        ("target", ("somebody", "aimed threat")), ("harmless", ("nobody", "other")), ("connective", ("nobody", "other")),
        ("other", (f"threat {n - 1}" if n > 1 else "nobody", "other")))
} | {(state, "connective"): ("nobody", "other") for state in ("somebody", "announced")}

#: What a match is worth, as a multiple of the word's weight.
WORTH = {"insult": 1.0, "aimed insult": 1.2, "softened insult": 0.2, "aimed threat": 1.2}

DOCUMENTS_PER_CLASS = 10_000
PART_TEXTS = 100
LEAST_CONTEXTS = 8
LEAST_ODDS = math.log(4)
DEFAULT_CURVE = (-4.0, 0.0, 0.0, 8.0)

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]+")


def compose(first: Transducer, second: Transducer, symbols: set[str]) -> Transducer:
    """The transducer that passes what ``first`` makes of any of ``symbols`` on to ``second``.

    Its states are pairs, written ``first|second``; all that can be reached are listed, the start first.
    """
    start = (next(iter(first))[0], next(iter(second))[0])
    arcs, waiting, seen = {}, [start], {start}
    while waiting:
        one, two = state = waiting.pop()
        for symbol in sorted(symbols):
            next_one, passed = first.get((one, symbol), (one, symbol))
            next_two, passed = second.get((two, passed), (two, passed))
            after = (next_one, next_two)
            arcs["|".join(state), symbol] = ("|".join(after), passed)
            if after not in seen:
                seen.add(after)
                waiting.append(after)
    return arcs


SYMBOLS = {*LEXICON, "other"}
CLAUSE = compose(compose(REPORTED_SPEECH, NEGATION, SYMBOLS), AIM, SYMBOLS)
START = next(iter(CLAUSE))[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting word beginnings, and the weights of the calibrating curve."""

    stems: dict[str, float]
    curve: tuple[float, ...]


class Reader:
    """Runs the grammar over texts, with learned insults besides the general vocabulary."""

    def __init__(self, stems: dict[str, float], clause: Transducer = CLAUSE):
        self.stems, self.arcs = stems, clause
        self.heads = {stem[:3] for stem in stems}
        self.longest = max(map(len, stems), default=0)

    def learned(self, word: str) -> float:
        """Weight of the longest learned beginning of a lower-case word; 0 without one."""
        if word[:3] not in self.heads:
            return 0.0
        return next((self.stems[word[:n]] for n in range(min(len(word), self.longest), 2, -1) if word[:n] in self.stems), 0.0)

    def clause(self, words: list[str], learned: dict[str, float]) -> tuple[float, float]:
        """Evidence of one clause: from learned insults, and from the general vocabulary."""
        state, from_learned, general = START, 0.0, 0.0
        for word in words:
            symbol = MEANING.get(word)
            weight = 0.0 if symbol else learned.get(word, 0.0)
            state, match = self.arcs[state, symbol or ("insult" if weight else "other")]
            worth = WORTH.get(match, 0.0)
            if weight:
                from_learned += weight * worth
            else:
                general += worth
        return from_learned, general

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        """Learned evidence as ``log(1 + x)`` of its sum over all clauses and of its sum per 100 words, and the general
        evidence of the strongest clause, at most 1."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        n_words, words = len(words), set(words)
        learned = {w: weight for w in words if (weight := self.learned(w))}
        if not learned and not any(MEANING.get(w) in ("insult", "threat", "threatened") for w in words):
            return 0.0, 0.0, 0.0
        clauses = [self.clause(_WORD.findall(c), learned) for c in _CLAUSE_END.split(text)]
        total = sum(c[0] for c in clauses)
        return math.log1p(total), math.log1p(100 * total / n_words), min(1.0, max(c[1] for c in clauses))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Weights of word beginnings that mark toxic text in ``(text, label)`` rows.

    A context is a distinct pair of a word and the word before it.  The weight is the lower confidence
    limit of the log odds.  Longer beginnings are settled first, and a shorter one only answers for the
    contexts that are left.
    """

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The pairs of a text take far more memory than the text, so few texts are expanded at a time.
            for start in range(0, len(batch), PART_TEXTS):
                found = set()
                for text, label in batch.iloc[start:start + PART_TEXTS].itertuples(index=False):
                    words = _WORD.findall(text.lower())
                    found.update((label, a, b) for a, b in zip(["", *words], words) if b not in MEANING)
                yield pd.DataFrame(list(found), columns=["label", "before", "word"])

    contexts = sample.select("text", "label").mapInPandas(pairs, "label int, before string, word string").distinct()
    words = contexts.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    totals = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not totals[0] or not totals[1]:
        return {}
    beginnings = (
        words.where(F.length("word") >= 3)
        .select("toxic", "clean", F.explode(F.expr("transform(sequence(3, length(word)), n -> left(word, n))")).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_CONTEXTS)
    )
    prior = math.log(totals[0] / totals[1])
    counts = {r.stem: (r.toxic, r.clean) for r in beginnings.toLocalIterator()}
    settled: dict[str, list[int]] = {}
    stems = {}
    for stem in sorted(counts, key=len, reverse=True):
        done = settled.pop(stem, [0, 0])
        toxic, clean = counts[stem][0] - done[0], counts[stem][1] - done[1]
        if toxic >= LEAST_CONTEXTS:
            odds = math.log((toxic + 0.5) / (clean + 0.5)) - prior - 2 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
            if odds >= LEAST_ODDS:
                stems[stem] = odds
                done = counts[stem]
        shorter = settled.setdefault(stem[:-1], [0, 0])
        shorter[0] += done[0]
        shorter[1] += done[1]
    return stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column) -> ToxicityModel:
    """Learn from at most ``DOCUMENTS_PER_CLASS`` labelled documents of each class."""
    sample = labelled_sample(docs, labels, "toxic", train, DOCUMENTS_PER_CLASS).persist()
    stems = learn_stems(sample)
    rows = sample.select("label", toxic_evidence(F.col("text"), stems).alias("x")).collect()
    sample.unpersist()
    y = np.array([r.label for r in rows])
    curve = DEFAULT_CURVE if len(set(y.tolist())) < 2 else tuple(fit_logistic(np.array([r.x for r in rows]), y))
    return ToxicityModel(stems, curve)


def toxic_evidence(text: Column, stems: dict[str, float]) -> Column:
    """The evidence values of :meth:`Reader.evidence` as an array."""

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(stems)
        for texts in batches:
            yield pd.Series([reader.evidence(t) for t in texts])

    return evidence(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic."""
    stems, curve = model.stems, list(model.curve)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(stems)
        for texts in batches:
            yield pd.Series(logistic(np.array([reader.evidence(t) for t in texts]).reshape(-1, 3), curve))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels the toxicity model never sees."""
    return id_remainder(doc_id, 5) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``(doc_id, held_out, score, predicted)``; 1 from a score of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~is_held_out(F.col("doc_id")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~is_held_out(F.col("doc_id")))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)
