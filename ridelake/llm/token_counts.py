"""Exact token counts of texts through a compiled finite-state transducer.

The tokenizer drops white space and never joins text across it. So it acts as a transducer
that is in one state between words and reads a word at a time; each transition emits that word's
number of tokens. Transitions are compiled from the tokenizer itself when a word first occurs.

A chunk of text cut at any byte is a map between states: the text before its first white space
belongs to a word that began earlier, the text after its last one to a word that goes on. Maps
compose associatively, so the chunks of one text can be summed in any grouping.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.vocabulary import Remembered, load_tokenizer, tokenizer_file

#: Bytes of a chunk. A longer text is handled chunk by chunk, so its word list stays small.
CHUNK_BYTES = 1 << 20
TOKEN_LIMIT = 2048
_SPACES = b" \t\n\r\x0b\x0c"


class StateMap(NamedTuple):
    """What a chunk does: ``head`` ends an open word, ``tokens`` are emitted, ``tail`` opens one.

    A chunk without white space has tail None: it only lengthens the open word.
    """

    head: bytes
    tokens: int
    tail: bytes | None


class Transducer:
    """Emitted-token counts of one tokenizer that drops white space."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)

        def emitted(words: list[bytes]) -> list[int]:
            texts = [w.decode("utf-8") for w in words]
            return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        self.transitions = Remembered(emitted)

    def emit(self, text: bytes) -> int:
        return sum(self.transitions.of(text.split()))

    def chunk_map(self, chunk: bytes) -> StateMap:
        words = chunk.split(None, 1)
        if len(words) == 1 and words[0] == chunk or not chunk:
            return StateMap(chunk, 0, None)
        first = 0 if chunk[0] in _SPACES else len(words[0])
        last = len(chunk) if chunk[-1] in _SPACES else len(chunk) - len(chunk.rsplit(None, 1)[-1])
        return StateMap(chunk[:first], self.emit(chunk[first:last]), chunk[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.tail is None:
            return StateMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return StateMap(a.head, a.tokens, a.tail + b.head)
        return StateMap(a.head, a.tokens + self.emit(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: bytes, chunk_bytes: int = CHUNK_BYTES) -> int:
        if len(text) <= chunk_bytes:
            return self.emit(text)
        maps = [self.chunk_map(text[i : i + chunk_bytes]) for i in range(0, len(text), chunk_bytes)]
        while len(maps) > 1:  # pairs, then pairs of pairs: a long word is not copied again and again
            odd = maps[len(maps) // 2 * 2 :]
            maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        return maps[0].tokens + self.emit(maps[0].head) + self.emit(maps[0].tail or b"")


@lru_cache(maxsize=2)
def compiled(path: str) -> Transducer:
    return Transducer(path)


def token_count(text: Column | str, vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> Column:
    """Number of tokens of each text, without special tokens around it; a null text has none.

    The tokenizer must drop white space, as those with word-end marks do.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        transducer = compiled(tokenizer_file(vocabulary, folder))
        return pd.Series([0 if t is None else transducer.count(t.encode("utf-8")) for t in texts], dtype="int64")

    return count(text)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the 2,048-token window."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
