"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers each follow one feature of a clause (an insult, a threat, a target, a negation,
reported speech). Their composition reads a clause's word tags and ends in a state that names the
clause's pattern. Each pattern carries the probability that it marks a toxic text, learned from
labels, and a text's score combines its matched clauses: insults count within clauses, not as
isolated words.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import filter_slices, map_slices

THRESHOLD = 0.3
#: Closed word classes of the languages that the grammar knows (English, French, German, Spanish).
THREATS = "kill murder hurt destroy beat burn shoot stab tuer assassiner frapper brûler töten ermorden schlagen umbringen matar asesinar golpear quemar".split()
#: Threats that are under way, as in "I'm killing you".
ACTS = "killing murdering stabbing".split()
TARGETS = "you he she him her they them tu te toi vous ils du dich dir ihr euch sie tú ti usted ustedes ellos".split()
POSSESSIVES = "your ton votre".split()
#: A speaker, a word for the future, and words that say both.
SPEAKERS = "i we je nous ich wir yo nosotros".split()
ACTING = "i'm we're".split()
FUTURE = "will gonna going allons werden vamos".split()
VOWS = "i'll we'll vais werde voy".split()
NEGATIONS = "not no never isn't aren't don't without pas jamais sans nicht kein keine nie ohne nunca sin".split()
REPORTS = "said says called wrote quoted claimed dit appelé écrit sagte nannte schrieb dijo llamó escribió".split()
TAGS = {**dict.fromkeys(THREATS, "threat"), **dict.fromkeys(TARGETS, "target"),
        **dict.fromkeys(POSSESSIVES, "owner"), **dict.fromkeys(SPEAKERS, "speaker"), **dict.fromkeys(FUTURE, "future"),
        **dict.fromkeys(VOWS, "vow"), **dict.fromkeys(ACTING, "acting"), **dict.fromkeys(ACTS, "act"),
        **dict.fromkeys(NEGATIONS, "negation"), **dict.fromkeys(REPORTS, "report")}
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
LETTERS = re.compile(r"[^\W\d_]+")
#: A comma ends a clause where a person follows it ("I never liked it, you fool"), but not after a reporting verb.
CLAUSE_END = re.compile(r"[.!?;:\n,](?:(?<!,)|" + "".join(f"(?<!{verb},)" for verb in REPORTS)
                        + rf"(?=\s+(?:{'|'.join([*TARGETS, *SPEAKERS, *ACTING, *VOWS])})\b))")


@dataclass(frozen=True)
class Transducer:
    """States 0 (start) and up; ``moves[state, tag]`` is the next state, and other tags change nothing."""

    moves: dict[tuple[int, str], int]
    states: int


def after(*tags: str) -> Transducer:
    """Reaches its last state once the tags have occurred in this order."""
    return Transducer({(i, tag): i + 1 for i, tag in enumerate(tags)}, len(tags) + 1)


def compose(parts: list[Transducer], tags: list[str]) -> dict:
    """The machine that runs all parts at once; a state is the tuple of theirs."""
    return {(state, tag): tuple(p.moves.get((s, tag), s) for p, s in zip(parts, state))
            for state in product(*[range(p.states) for p in parts]) for tag in tags}


#: "I will kill you": a vow, then a threat and a person in either order. A negation takes the vow back.
VOWED = Transducer({(0, "speaker"): 1, (1, "future"): 2, (0, "vow"): 2, (1, "vow"): 2, (2, "negation"): 0,
                    (2, "threat"): 3, (3, "target"): 5, (2, "target"): 4, (4, "threat"): 5, (4, "negation"): 0,
                    (0, "acting"): 6, (1, "acting"): 6, (6, "future"): 2, (6, "negation"): 0, (6, "act"): 3, (2, "act"): 3}, 7)
#: Insult; threat at a target; target; negation before an insult; reported speech before an insult; vowed threat.
PARTS = [after("insult"), Transducer({(0, "threat"): 1, (1, "target"): 2, (1, "owner"): 2}, 3),
         Transducer({(0, "target"): 1, (0, "owner"): 1}, 2), after("negation", "insult"), after("report", "insult"), VOWED]
GRAMMAR = compose(PARTS, ["insult", "threat", "target", "owner", "speaker", "future", "vow", "acting", "act", "negation", "report"])
#: Probability that a text with a clause of the pattern is toxic, before labels are seen. Negated and reported
#: insults, and threat verbs as in "he beat them 3-1", are ordinary until labels say otherwise.
PRIORS = {"reported": 0.05, "negated": 0.05, "aimed": 0.9, "insult": 0.8, "threat": 0.05, "vowed": 0.5}


def pattern(state: tuple) -> str | None:
    """The pattern that a clause's final state stands for; None where nothing matched."""
    insult, threat, target, negated, reported, vowed = state
    if not insult:
        return "vowed" if vowed == 5 else "threat" if threat == 2 else None
    return "reported" if reported == 2 else "negated" if negated == 2 else "aimed" if target else "insult"


@dataclass
class ToxicityModel:
    """``lexicon``: insults; those that end with ``*`` are stems. ``weights``: a pattern's probability; ``base``: without any."""

    lexicon: list[str]
    weights: dict[str, float]
    base: float

    def matcher(self) -> ClauseMatcher:
        return ClauseMatcher(self.lexicon)

    def score(self, patterns: Counter) -> float:
        """1 minus the product of the patterns' doubts: in logarithms, the weights of matched clauses add up.

        A pattern that doesn't mark a toxic text by itself doesn't do so by repetition: it counts once.
        """
        doubt = 1 - self.base
        for name, count in patterns.items():
            doubt *= (1 - self.weights[name]) ** (count if self.weights[name] >= THRESHOLD else 1)
        return 1 - doubt


class ClauseMatcher:
    """Finds the clauses with an insult or a threat in a text and runs the grammar over them."""

    def __init__(self, lexicon: list[str]):
        self.words = {w for w in lexicon if not w.endswith("*")}
        self.stems = tuple(w[:-1] for w in lexicon if w.endswith("*"))
        self.finder = ahocorasick.Automaton()
        for word in [*self.words, *self.stems, *THREATS]:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def tag(self, word: str) -> str | None:
        if word in self.words or self.stems and word.startswith(self.stems):
            return "insult"
        return TAGS.get(word)

    def patterns(self, text: str) -> Counter:
        """How often each pattern occurs among the clauses of a text."""
        text, found, done = text.lower(), Counter(), 0
        for end, size in self.finder.iter(text):
            at = end - size + 1
            if at < done or at and text[at - 1].isalpha():
                continue
            start = max((m.end() for m in CLAUSE_END.finditer(text, done, at)), default=done)
            stop = CLAUSE_END.search(text, end)
            done = stop.end() if stop else len(text)
            state = (0,) * len(PARTS)
            for word in WORD.findall(text, start, done):
                state = GRAMMAR.get((state, self.tag(word)), state)
            if name := pattern(state):
                found[name] += 1
        return found


def _features(text: str) -> set[str]:
    """A text's words, and their stems of 4 to 6 letters."""
    words = set(LETTERS.findall(text.lower()))
    found = {w for w in words if len(w) > 2} | {w[:k] + "*" for w in words for k in (4, 5, 6) if len(w) > k}
    return set(map(sys.intern, found))  # texts share most of them


def induce_lexicon(toxic: list[set[str]], clean: list[set[str]], least_share: float = 0.01, least_lift: float = 50.0) -> list[str]:
    """Words and stems that toxic texts share and clean ones lack.

    Greedy cover: each step takes the feature that most texts not yet covered have, the longer one
    on ties, until fewer than ``least_share`` of the toxic texts (5 at least) would be added.
    """
    rows, seen = toxic, Counter(f for row in clean for f in row)
    every = Counter(f for row in rows for f in row)
    least = max(5, least_share * len(rows))
    apart = {f for f, n in every.items() if n >= least
             and n / len(rows) >= least_lift * (seen[f] + 0.2) / (len(clean) + 1)}
    rows, lexicon = [row & apart for row in rows], []
    while True:
        gain = Counter(f for row in rows for f in row)
        best = max(gain, key=lambda f: (gain[f], not f.endswith("*"), len(f), f), default=None)
        if best is None or gain[best] < least:
            break
        lexicon.append(best)
        rows = [row for row in rows if best not in row]
    # Other words with the same meaning stand beside the chosen ones; they are as far apart and as frequent.
    stems = tuple(f[:-1] for f in lexicon if f.endswith("*"))
    strong = {f for f in apart if every[f] >= 5 * least and not f.endswith("*") and not (stems and f.startswith(stems))}
    return sorted({*lexicon, *strong})


def learn(docs: DataFrame, labels: DataFrame, most: int = 6000) -> ToxicityModel:
    """Learn the lexicon and the pattern weights from labelled documents (doc_id, text; doc_id, toxic).

    The sample is bounded: about ``most`` labelled documents, a third of them toxic if there are so
    many, chosen by a hash of doc_id. Equal texts count once, as toxic if any of them is. Without labels,
    the lexicon is empty and the weights are the priors.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total, marked = sum(counts.values()), counts.get(1, 0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, 1e6 * most / 3 / max(marked, 1)).otherwise(1e6 * most * 2 / 3 / max(total - marked, 1))
    chosen = known.where(draw < share)
    rows = (docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).join(F.broadcast(chosen), "doc_id")
            .select("toxic", F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.max("toxic").alias("toxic")).collect())
    half = {y: [_features(r["text"]) for r in rows if r["toxic"] == y] for y in (0, 1)}
    lexicon = induce_lexicon(half[1], half[0]) if half[1] and half[0] else []
    matcher = ClauseMatcher(lexicon)
    toxic, clean = Counter(), Counter()
    for r in rows:
        found = matcher.patterns(r["text"])
        (toxic if r["toxic"] else clean).update(set(found) or {"none"})
    # Each sample half stands for all labelled rows of its kind.
    up = {1: marked / max(len(half[1]), 1), 0: (total - marked) / max(len(half[0]), 1)}
    rate = lambda name, prior: (toxic[name] * up[1] + 2 * prior) / (toxic[name] * up[1] + clean[name] * up[0] + 2)
    return ToxicityModel(lexicon, {name: min(rate(name, p), 0.999) for name, p in PRIORS.items()}, rate("none", 0.02))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from ``threshold`` on) and the number of matched clauses of every row.

    A null or empty text has no clause and scores the base rate. Repeated rows and null ids pass
    through; other columns are not read.
    """

    def start():
        matcher = model.matcher()

        def step(batch):
            found = [matcher.patterns(text or "") for text in batch.column("text").to_pylist()]
            scores = [model.score(p) for p in found]
            return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": [int(s >= threshold) for s in scores],
                    "clauses": [p.total() for p in found]}
        return step

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start,
                      "doc_id long, score double, predicted int, clauses int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``.

    Null and empty texts score the base rate, so they stay. Repeated rows stay or go together.
    """

    def start():
        matcher = model.matcher()
        return lambda batch: [model.score(matcher.patterns(t or "")) < threshold for t in batch.column("text").to_pylist()]

    return filter_slices(docs, start)
