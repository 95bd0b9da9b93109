"""Secret scanning with patterns and with formats inferred from labelled credentials.

Three fixed patterns give the base spans. The credentials that they label train one probabilistic
automaton per kind: a prefix tree of character classes whose states are merged while their outgoing
frequencies are statistically compatible. Another automaton learns from the corpus's ordinary long
tokens. Every other long token is then scored by the ratio of its likelihoods under both; labelled
credentials that took no part in learning set the limit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import map_slices, stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A whole run of characters that credentials consist of. Access keys and hex strings lie within one.
RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}")
CLASSES = str.maketrans({**{c: "9" for c in "0123456789"}, **{c: "f" for c in "abcdef"},
                         **{c: "z" for c in "ghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}})
END = "$"
#: Longer credentials are found like others, but automata don't learn from them.
LONGEST_SAMPLE = 128
#: The limit where no labelled credentials are left to set it, and the share of them that may miss it.
USUAL_LEAST, MISSED = 0.35, 0.02


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, in code points."""
    spans = []
    lower = text.encode("utf-8", "replace").lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in RUN.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text, run.start(), run.end())]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


class Automaton:
    """A probabilistic automaton over character classes: ``moves[state][symbol]`` is (next state, log probability)."""

    def __init__(self, samples: Counter, alpha: float = 0.05):
        counts, children = [Counter()], [{}]
        for word, n in sorted(samples.items()):
            state = 0
            for symbol in word:
                counts[state][symbol] += n
                if symbol not in children[state]:
                    children[state][symbol] = len(children)
                    counts.append(Counter())
                    children.append({})
                state = children[state][symbol]
            counts[state][END] += n
        self._spread = math.sqrt(0.5 * math.log(2 / alpha))
        self._counts, self._children = counts, children
        self._merge()
        self.moves = {}
        for state in self._kept:
            total = sum(counts[state].values()) + 1
            self.moves[state] = {s: (children[state].get(s), math.log(n / total)) for s, n in counts[state].items()}
        del self._counts, self._children

    def _merge(self) -> None:
        """Walk the tree from its root; each new state joins the first kept state that is compatible, or is kept."""
        self._kept, border = [0], [(0, s) for s in sorted(self._children[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self._children[parent][symbol]
            if state in self._kept:
                continue
            for kept in self._kept:
                if self._compatible(kept, state):
                    self._children[parent][symbol] = kept
                    self._fold(kept, state)
                    break
            else:
                self._kept.append(state)
            border = [(k, s) for k in self._kept for s in sorted(self._children[k]) if self._children[k][s] not in self._kept]

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding's bound on the difference of every outgoing frequency, here and below."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            x, y = self._counts[a], self._counts[b]
            n, m = sum(x.values()), sum(y.values())
            if not n or not m:
                continue
            bound = self._spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x[s] / n - y[s] / m) > bound for s in x.keys() | y.keys()):
                return False
            todo += [(self._children[a][s], t) for s, t in self._children[b].items() if s in self._children[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the state that it joins."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            self._counts[a].update(self._counts[b])
            for symbol, child in self._children[b].items():
                if symbol in self._children[a]:
                    todo.append((self._children[a][symbol], child))
                else:
                    self._children[a][symbol] = child

    def log_likelihood(self, word: str, unseen: float = -12.0) -> float:
        state, total = 0, 0.0
        for at, symbol in enumerate(word):
            state, log = self.moves.get(state, {}).get(symbol, (None, unseen))
            total += log
            if state is None:
                return total + unseen * (len(word) - at - 1)
        return total + self.moves[state].get(END, (None, unseen))[1]


def shape(token: str) -> str:
    """A token as its character classes: digits, a to f, other small letters, capitals, and the signs themselves."""
    return token.translate(CLASSES)


@dataclass
class Formats:
    """``automata``: one per kind of credential; ``ordinary``: that of other long tokens; ``least``: the score of a credential."""

    automata: list[Automaton]
    ordinary: Automaton | None = None
    least: float = USUAL_LEAST


def is_mixed(token: str) -> bool:
    """Whether a token has both letters and digits."""
    return any(map(str.isdigit, token)) and any(map(str.isalpha, token))


def unlabelled_runs(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """(start, end) of the long tokens outside ``spans`` that have both letters and digits."""
    return [m.span() for m in RUN.finditer(text) if is_mixed(m[0]) and all(m.end() <= a or b <= m.start() for a, b, _ in spans)]


def infer_formats(docs: DataFrame, most: int = 2000) -> Formats:
    """One automaton per kind of credential, from at most ``most`` labelled credentials of each kind, and one of ordinary tokens.

    Every fifth credential is held out to set the limit. Unlabelled tokens that look like the
    labelled ones don't count as ordinary. The sample is chosen by a hash of the credential, so equal tables give equal automata. An empty
    table, or one without credentials, gives no automaton.
    """

    def start():
        def step(batch):
            found = []
            for text in batch.column("text").to_pylist():
                spans = base_spans(text or "")
                found += [("format", shape(text[a:b])) for a, b in unlabelled_runs(text or "", spans) if b - a <= LONGEST_SAMPLE]
                for a, b, kind in spans:
                    value = ASSIGN.match(text, a)[2] if kind == "assign" else text[a:b]
                    if len(value) <= LONGEST_SAMPLE:
                        found.append((kind, shape(value)))
            return {"kind": [k for k, _ in found], "form": [s for _, s in found]}
        return step

    forms = stored(map_slices(docs.select("text"), start, "kind string, form string").groupBy("kind", "form").count(), "formats")
    samples = {kind: forms.where(F.col("kind") == kind).orderBy(F.xxhash64("form"), "form").limit(most).collect() for kind in KINDS}
    automata = [Automaton(Counter({r["form"]: r["count"] for i, r in enumerate(samples[kind]) if i % 5 < 4}))
                for kind in KINDS[:3] if samples[kind]]
    plain = Counter({r["form"]: r["count"] for r in samples["format"] if form_score(r["form"], automata) < 0})
    ordinary = Automaton(plain) if plain else None
    held = sorted(form_score(r["form"], automata, ordinary) for kind in KINDS[:3] for r in samples[kind][4::5] if len(r["form"]) >= 20)
    return Formats(automata, ordinary, max(held[int(MISSED * len(held))], 0.0) if held else USUAL_LEAST)


def form_score(form: str, automata: list[Automaton], ordinary: Automaton | None = None) -> float:
    """Log-likelihood per character under the best automaton, above that of an ordinary token or of evenly drawn classes."""
    # What ordinary tokens haven't shown yet is unusual, but not out of the question.
    usual = ordinary.log_likelihood(form, unseen=-4.0) if ordinary else -math.log(4) * len(form)
    return (max((a.log_likelihood(form) for a in automata), default=-math.inf) - usual) / len(form)


def format_score(token: str, automata: list[Automaton], ordinary: Automaton | None = None) -> float:
    """``form_score`` of a token's character classes."""
    return form_score(shape(token), automata, ordinary)


def all_spans(text: str, formats: Formats) -> list[tuple[int, int, str]]:
    """The base spans, and tokens outside them that mix letters and digits in a learned format."""
    spans = base_spans(text)
    added = [(a, b, "format") for a, b in unlabelled_runs(text, spans)
             if format_score(text[a:b], formats.automata, formats.ordinary) >= formats.least]
    return sorted(spans + added, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """The secrets of every row: counts of the base kinds, a digest of the base spans, and all spans.

    ``spans`` reads ``kind:start:end`` by start, in code points, end exclusive. A null or empty text
    has none. Repeated rows and null ids pass through; other columns are not read.
    """

    def start():
        def step(batch):
            rows = [all_spans(text or "", formats) for text in batch.column("text").to_pylist()]
            base = [[s for s in row if s[2] != "format"] for row in rows]
            counts = {f"n_{k}": [sum(s[2] == k for s in row) for row in base] for k in KINDS[:3]}
            digests = [hashlib.sha256(_joined(row).encode()).hexdigest() for row in base]
            return {"doc_id": batch.column("doc_id"), **counts, "base_sha256": digests, "spans": [_joined(row) for row in rows]}
        return step

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start,
                      "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None, formats: Formats, mark: str = "[secret]") -> str | None:
    """The text with every found span replaced; overlapping spans are replaced as one."""
    if not text:
        return text
    parts, at = [], 0
    for a, b, _ in all_spans(text, formats):
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """``docs`` with secrets replaced in ``text``; ``n_chars``, where present, follows the new text.

    Every row stays, repeated ones included; null and empty texts stay as they are.
    """

    def start():
        def step(batch):
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["text"] = [redact(text, formats) for text in batch.column("text").to_pylist()]
            return columns
        return step

    clean = map_slices(docs, start, docs.schema)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean
