"""Toxicity by a weighted grammar over clauses: insults and threats, with target, negation and reported speech."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import bounded_sample, map_batches, shape, stored

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.,;:!?()\n]+")
SHORTEST_STEM, LONGEST_STEM = 4, 8
# A weight is the log odds of toxic texts less this many standard errors; lower ones than the least are chance.
DOUBT, LEAST_WEIGHT = 1.5, 2.0

# Words of each class in English, German, French and Spanish.  Insults are learned.
CLASSES = {
    "threat": "kill hurt beat burn shoot stab destroy töten umbringen schlagen verletzen tuer frapper brûler matar golpear quemar",
    "target": "you your yourself he she they him her them du dich dir ihr euch sie tu te toi vous ils elle tú usted ustedes vosotros ellos",
    "negation": "not never no isn aren wasn don doesn didn nicht kein keine nie niemals ne pas jamais aucun nunca jamás tampoco",
    "report": "said says say wrote writes called calls quoted quotes claimed sagte sagt schrieb nannte zitierte dit écrit appelé cité dijo dice escribió llamó citó",
}

# A transducer is {(state, symbol): (next state, factor)}; a pair it doesn't list leaves the state and has factor 1.
# The factor applies to the weight of the symbol that is read.
NEGATION = {("", "negation"): ("negated", 1), ("negated", "insult"): ("negated", 0.2), ("negated", "threat"): ("negated", 0.2)}
REPORT = {("", "report"): ("reported", 1), ("reported", "insult"): ("reported", 0.4), ("reported", "threat"): ("reported", 0.4)}
TARGET = {("", "target"): ("aimed", 1), ("aimed", "insult"): ("aimed", 1.5)}
# A threat counts once it has a target, before or after it.
THREAT = {
    ("", "threat"): ("open", 0),
    ("", "target"): ("aimed", 1),
    ("open", "target"): ("aimed", 1),
    ("aimed", "threat"): ("aimed", 1),
}
THREAT_WEIGHT = 2.0


def compose(*transducers: dict) -> dict:
    """One transducer that runs all of them: its states are tuples, its factors products."""
    symbols = {symbol for t in transducers for _, symbol in t}
    start = ("",) * len(transducers)
    table, queue = {}, [start]
    while queue:
        state = queue.pop()
        for symbol in symbols:
            steps = [t.get((s, symbol), (s, 1)) for t, s in zip(transducers, state)]
            after = tuple(s for s, _ in steps)
            table[state, symbol] = after, math.prod(f for _, f in steps)
            if (after, symbol) not in table and after not in queue:
                queue.append(after)
    return table


GRAMMAR = compose(NEGATION, REPORT, TARGET, THREAT)
START = ("",) * 4


def stems(word: str) -> list[str]:
    """A word and its beginnings, which are marked with a star."""
    return [word, *(word[:n] + "*" for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))]


@dataclass(frozen=True)
class ToxicityGrammar:
    """Insults with their weights, and how far weights must go beyond ``bias`` to make a text toxic."""

    insults: dict[str, float]
    bias: float
    fixed: dict[str, str] = field(default_factory=lambda: {w: name for name, words in CLASSES.items() for w in words.split()})

    def weight(self, word: str) -> float:
        return max((self.insults.get(s, 0.0) for s in stems(word)), default=0.0)

    def clause(self, words: list[str]) -> float:
        state, total = START, 0.0
        for word in words:
            weight = self.weight(word)
            symbol = "insult" if weight else self.fixed.get(word)
            if symbol:
                state, factor = GRAMMAR[state, symbol]
                total += factor * (weight or THREAT_WEIGHT * (symbol == "threat"))
        return total

    def score(self, text: str | None) -> float:
        lower = (text or "").lower()
        words = set(WORD.findall(lower))
        total = 0.0
        if any(self.fixed.get(w) == "threat" or self.weight(w) for w in words):
            total = sum(self.clause(WORD.findall(part)) for part in CLAUSE.split(lower))
        return 1 / (1 + math.exp(min(self.bias - total, 700)))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_documents: int = 6000
) -> ToxicityGrammar:
    """Learn insults from about ``most_documents`` labelled texts, half of each label if there are enough.

    A word or word beginning is an insult if it is far more frequent in toxic
    texts.  Each text counts once, and texts that use it between the same words
    count as one, so the words of a toxic text that was copied often do not pass
    for insults.  Labels are drawn before they meet their texts, so only the
    drawn texts are kept, and what is broadcast is bounded.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label is not null")
    drawn = [bounded_sample(known.where(F.col("label") == label), F.col("id"), most_documents // 2) for label in (1, 0)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = stored(texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").select("text", "label"))
    toxic, clean = (sample.where(F.col("label") == label) for label in (1, 0))
    n_toxic, n_clean = toxic.count(), clean.count()

    def count(texts: DataFrame, only: frozenset[str] | None, whole_words: bool, found: dict[str, float]) -> DataFrame:
        done = frozenset(found)

        def each(batch: pa.RecordBatch) -> list:
            found = []
            for text in batch.column("text").to_pylist():
                words = ["", *WORD.findall(text.lower()), ""]
                uses: dict[str, str] = {}
                for before, word, after in zip(words, words[1:], words[2:]):
                    for stem in stems(word)[:1] if whole_words else stems(word)[1:] if word not in done else ():
                        if only is None or stem in only:
                            uses[stem] = min(uses.get(stem, "~"), f"{before} {after}")
                found.append([f"{stem} {context}" for stem, context in uses.items()])
            return [pa.array(found, pa.list_(pa.string()))]

        uses = map_batches(texts, each, shape(texts, uses="array<string>")).select(F.explode("uses").alias("use")).distinct()
        return uses.groupBy(F.substring_index("use", " ", 1).alias("stem")).agg(F.count("*").alias("n"))

    every, some = known.count(), known.where("label = 1").count()
    insults: dict[str, float] = {}
    for whole_words in (True, False):  # beginnings must earn their weight without the insults known by then
        frequent = count(toxic, None, whole_words, insults).where(F.col("n") >= max(3, n_toxic // 60))
        uses = {r.stem: r.n for r in frequent.toLocalIterator()}
        among_clean = {r.stem: r.n for r in count(clean, frozenset(uses), whole_words, insults).toLocalIterator()}
        found = {}
        for stem, n in uses.items():
            among = among_clean.get(stem, 0)
            weight = math.log((n + 0.5) / (n_toxic + 1)) - math.log((among + 0.5) / (n_clean + 1))
            found[stem] = weight - DOUBT * math.sqrt(1 / (n + 0.5) + 1 / (among + 0.5))
        insults |= {stem: weight for stem, weight in found.items() if weight > LEAST_WEIGHT}
    return ToxicityGrammar(insults, max(1.0, math.log((every - some + 1) / (some + 1))))


def toxicity(text: Column, model: ToxicityGrammar) -> Column:
    """How likely a text is toxic, from 0 to 1; null and empty texts get the score of a text without matches."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
