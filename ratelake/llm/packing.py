"""Packing of documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the largest first, as the
binary digits of its length say. Each piece is a sequence of its own. Sequences of equal length form
a bucket, from which full batches are drawn, so nothing is padded and no sequence crosses documents.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ratelake.llm.common import map_slices

END_OF_DOCUMENT = 0
CACHE_SIZE = 1_000_000
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACES = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))


def piece_lengths(tokens: int, longest: int = 1024) -> list[int]:
    """Powers of two that add up to ``tokens``, none above ``longest`` (a power of two), largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


class CachedTokenizer(dict):
    """Token ids of whole texts, from a cache of short pieces.

    The byte-level rules split a text before white space that follows something else, so pieces cut
    there have the ids that they have within the text.
    """

    pieces = staticmethod(re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall)
    #: White space before a space: there, cutting at each space would part a run of white space.
    run_of_space = re.compile(f"[{SPACE}] ")

    def __init__(self, definition: str):
        super().__init__()
        self.rules = Tokenizer.from_str(definition)
        plain = {c: 1 for c in ByteLevel.alphabet()}
        vocab = self.rules.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocab.values()) + 1, np.int64)  # bytes of text behind each token
        for token, i in vocab.items():
            self.sizes[i] = sum(plain.get(c) or len(c.encode()) for c in token)

    def _learn(self, pieces: list[str]) -> None:
        """Cache the ids of new pieces.

        Those that start with white space and end without it keep their ids when joined, so they are
        encoded as one text and parted again by length.
        """
        chain = [p for p in pieces if p[:1] in SPACES and p[-1:] not in SPACES]
        ids = np.array(self.rules.encode_batch_fast(["".join(chain)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(p.encode("utf-8", "replace")) for p in chain])) + 1
        data, at = ids.tobytes(), 0
        for piece, end in zip(chain, ends.tolist()):
            self[piece], at = data[4 * at:4 * end], end
        alone = [p for p in pieces if p not in self]
        for piece, found in zip(alone, self.rules.encode_batch_fast(alone, add_special_tokens=False)):
            self[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        cut = []
        for text in texts:
            if self.run_of_space.search(text):
                cut.append(self.pieces(text))
            else:
                cut.append(text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.pieces(text))
        every = set().union(*cut)
        missing = every - self.keys()
        if len(self) + len(missing) > CACHE_SIZE:
            self.clear()
            missing = every
        if missing:
            self._learn(list(missing))
        return [b"".join(map(self.__getitem__, row)) for row in cut]


@lru_cache(2)
def _tokenizer(definition: str) -> CachedTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return CachedTokenizer(definition)


def pack(docs: DataFrame, tokenizer_file: str, longest: int = 1024) -> DataFrame:
    """The pieces of all documents, one sequence each.

    Columns: doc_id, start (the document's tokens before the piece), length, ids (little-endian
    32-bit token ids), doc_tokens, sequence_id (unique), offset (0: a piece fills its sequence) and
    bucket (the common length of its sequences). Every document ends with token 0, so a null or
    empty text gives one piece of length 1. Repeated rows are packed again and null ids pass
    through; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def start():
        tokenizer = _tokenizer(definition.value)

        def step(batch):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                ids, at = ids + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, at, length, ids[4 * at:4 * (at + length)], len(ids) // 4))
                    at += length
            return dict(zip(("doc_id", "start", "length", "ids", "doc_tokens"), map(list, zip(*rows))))
        return step

    pieces = map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start,
                        "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), F.col("length").alias("bucket"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet with one folder for each length, ready to draw full batches from."""
    pieces.write.partitionBy("bucket").parquet(path)
