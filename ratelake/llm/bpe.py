"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a word is fixed by one fact: for each prefix there is exactly one token that can
stand last in it. An automaton over the vocabulary lists the tokens that end at each position; the
right one is the token that merges would leave beside the last token of the prefix before it.
Following these tokens back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelake.llm.common import map_slices

#: Entries kept in each cache of a Python worker; a full cache starts anew.
CACHE_SIZE = 700_000
#: A word in Latin letters, and a sign after it.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]*)")
#: Byte-level vocabularies spell bytes without a printable sign as the characters from 256 on.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class PrefixEncoder:
    """Encodes single words by a merge table whose words end with a suffix.

    ``merges`` lists the pairs by rank; each forms a token of its own.
    """

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        self.joins = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.parts = {whole: (rank, pair) for pair, (rank, whole) in self.joins.items()}
        self.inner, self.final = ahocorasick.Automaton(), {}
        for token, i in vocab.items():
            if not self._reachable(i):
                continue
            if token.endswith(suffix) and token != suffix:
                self.final[token.removesuffix(suffix)] = i
            else:
                self.inner.add_word(token, (len(token), i))
        self.inner.make_automaton()
        self.longest = max(map(len, self.final))
        self.fits = lru_cache(CACHE_SIZE)(self._fits)

    def _fits(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging the characters of both tokens leaves these two side by side until rank ``before``.

        Merges are undone from the latest to the earliest. The pair fails if a merge across the
        boundary would have come before the one undone last; of equal ranks, the left one comes first.
        """
        last = (before, 0)  # (rank, side) of the merge undone last: 0 left of the boundary, 2 right of it
        while True:
            across = self.joins.get((left, right))
            if across and (across[0], 1) < last:
                return False
            a, b = self.parts.get(left, (-1, None)), self.parts.get(right, (-1, None))
            if a[0] > b[0]:
                last, left = (a[0], 0), a[1][1]
            elif b[0] >= 0:
                last, right = (b[0], 2), b[1][0]
            else:
                return True

    def _reachable(self, token: int) -> bool:
        """Whether a token's own characters merge to it; other tokens never occur."""
        if token not in self.parts:
            return True
        rank, (left, right) = self.parts[token]
        return self._fits(left, right, rank) and self._reachable(left) and self._reachable(right)

    def encode(self, word: str) -> list[int]:
        """The ids of one word, given in the vocabulary's spelling and without the suffix."""
        n, fits = len(word), self.fits
        last, starts = [None] * (n + 1), [0] * (n + 1)  # the last token of each prefix, and where it starts
        for at, (size, token) in self.inner.iter(word[:-1]):  # by end, so that shorter prefixes are settled
            end = at + 1
            if last[end] is None and (size == end or last[end - size] is not None and fits(last[end - size], token)):
                last[end], starts[end] = token, end - size
        for start in range(max(0, n - self.longest), n):
            token = self.final.get(word[start:])
            if token is not None and (start == 0 or last[start] is not None and fits(last[start], token)):
                last[n], starts[n] = token, start
                break
        ids, at = [], n
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]


class TextEncoder(dict):
    """Encodes and decodes whole texts; a cache from space-free pieces to (ids, spelled tokens)."""

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)["model"]
        self.rules = Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.rules.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in self.rules.get_vocab(with_added_tokens=True).items()}
        self.words = PrefixEncoder(model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]],
                                   model["end_of_word_suffix"])

        self.encode_word = lru_cache(CACHE_SIZE)(self.words.encode)

    def split(self, part: str) -> list[str]:
        """The normalised words of a piece, in the vocabulary's spelling."""
        if plain := PLAIN_WORD.fullmatch(part):  # composed letters: lower case is all there is to normalise
            word, sign = plain.groups()
            word = word.lower()
            return [word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS), *([sign] if sign else [])]
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]

    def __missing__(self, piece: str) -> tuple[bytes, str]:
        ids = []
        for part in self.cut.split(piece) if self.cut else [piece]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in self.split(part):
                    ids += self.encode_word(word)
        if len(self) >= CACHE_SIZE:
            self.clear()
        found = np.array(ids, "<u4").tobytes(), "".join(f" {self.names[i]}" for i in ids)
        if len(piece) < 64:
            self[piece] = found
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Little-endian 32-bit ids, and the decoded text: the tokens' spellings, joined by spaces."""
        ids, names = zip(*map(self.__getitem__, text.split(" ")))
        return b"".join(ids), "".join(names)[1:]


@lru_cache(2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Ids and decoded text of every row: doc_id, ids (little-endian 32-bit), decoded.

    ``tokenizer_file`` is a tokenizer definition with a byte-level merge table, lower-cased words
    and a word-end suffix; it is read once, where the query is built. A null text counts as empty
    and gives no ids. Repeated rows and null ids pass through; other columns are not read.
    """
    return _encoded(docs, tokenizer_file, "doc_id long, ids binary, decoded string",
                    lambda ids, decoded: {"ids": ids, "decoded": decoded})


def digest_encodings(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """As ``encode_texts``, with the number of ids and SHA-256 digests instead of ids and text."""
    return _encoded(docs, tokenizer_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, decoded: {"n_tokens": [len(x) // 4 for x in ids],
                                          "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                                          "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded]})


def _encoded(docs: DataFrame, tokenizer_file: str, schema: str, columns) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        encoder = _encoder(definition.value)

        def step(batch):
            ids, decoded = zip(*[encoder.encode(text or "") for text in batch.column("text").to_pylist()])
            return {"doc_id": batch.column("doc_id"), **columns(ids, decoded)}
        return step

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)
