"""Encoding and decoding with merge-type sentencepiece vocabularies.

A text starts as single characters. An agenda holds every pair of neighbouring symbols that is a piece of
the vocabulary, the highest score first and the leftmost of equals. The first pair is merged and forms new
pairs with its neighbours, until none is left. Characters without a piece become byte pieces.

Words that no piece joins are encoded apart and remembered in each worker. What the
agenda gives for the new words of an Arrow batch is checked against the sentencepiece library before use.
"""

from __future__ import annotations

import codecs
import gc
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.vocabulary import Remembered, slices, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Words of up to this many characters keep their agenda in a list; ``NEVER`` is the rank of what is no piece.
SHORT_WORD, NEVER = 40, 1 << 60
#: Texts of about this length are cut into words at once, and so many rows of an Arrow batch are Python objects at once.
SLICE_CHARACTERS, SLICE_ROWS = 1_000_000, 500
#: Words remembered of each kind: with those of a slice they fit a table that Python doubles beyond 699,050 entries.
WORDS = 550_000
#: Ways to cut a text: at white space, and also between letters and other characters.
SPACED = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
LETTERS = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:(?!{SPACE})[\W\d_¹²³])+)|{SPACE}+")
WHOLE = re.compile("(?s).+")


class EncodingMismatch(RuntimeError):
    """The library encodes a word otherwise."""


class PieceVocabulary:
    """A merge-type sentencepiece model: its pieces, their scores, and the words encoded so far."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        every, own = range(self.library.get_piece_size()), self.library
        self.unknown = own.unk_id()
        self.pieces = {own.id_to_piece(i): i for i in every if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))}
        places = {score: place for place, score in enumerate(sorted({own.get_score(i) for i in every}, reverse=True))}
        self.ranks = {piece: places[own.get_score(i)] for piece, i in self.pieces.items()}
        self.bytes = {int(own.id_to_piece(i)[1:-1], 16): i for i in every if own.is_byte(i)}
        # What no piece of the vocabulary crosses can be encoded apart.
        self.spaced, self.word = (
            next(cut for cut in cuts if all(map(cut.fullmatch, self.pieces))) for cuts in ((SPACED, WHOLE), (LETTERS, SPACED, WHOLE))
        )
        self.skipped = {lead: len(own.encode(lead)) for lead in ("", "a", "\n")}
        self.written = [self._written(i) for i in every]
        self.words = Remembered(self._checked, WORDS)
        self.known = Remembered(self._joined, WORDS)

    def _written(self, i: int) -> bytes:
        own = self.library
        if own.is_byte(i):
            return bytes([int(own.id_to_piece(i)[1:-1], 16)])
        if own.is_control(i):
            return b""
        return " ⁇ ".encode() if own.is_unknown(i) else own.id_to_piece(i).replace(SPACE, " ").encode()

    def merge(self, word: str) -> list[int]:
        """The ids of a word whose white space is marked, from the agenda of its symbol pairs."""
        rank, end = self.ranks.get, len(word)
        if end <= SHORT_WORD:
            return self._ids(self._merged_short([*word], rank))
        symbols: list[str] = list(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # Entries are rank * end + left; one whose symbols have changed since is passed over.
        agenda = [r * end + i for i, r in enumerate(map(rank, map(add, word, word[1:]))) if r is not None]
        heapify(agenda)
        while agenda:
            best, left = divmod(heappop(agenda), end)
            right = after[left]
            if right == end or not symbols[left] or rank(symbols[left] + symbols[right]) != best:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (r := rank(symbols[left] + symbols[following])) is not None:
                    heappush(agenda, r * end + left)
            if (previous := before[left]) >= 0 and (r := rank(symbols[previous] + symbols[left])) is not None:
                heappush(agenda, r * end + previous)
        return self._ids([symbol for symbol in symbols if symbol])

    @staticmethod
    def _merged_short(symbols: list[str], rank) -> list[str]:
        """The same for few symbols, whose agenda is a list by place: looking through it beats a heap."""
        agenda = [rank(pair, NEVER) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            left = agenda.index(best)
            symbols[left] += symbols.pop(left + 1)
            del agenda[left]
            if left:
                agenda[left - 1] = rank(symbols[left - 1] + symbols[left], NEVER)
            if left < len(agenda):
                agenda[left] = rank(symbols[left] + symbols[left + 1], NEVER)
        return symbols

    def _ids(self, symbols: list[str]) -> list[int]:
        ids = self.pieces
        try:
            return [ids[symbol] for symbol in symbols]
        except KeyError:
            return [i for symbol in symbols for i in ((ids[symbol],) if symbol in ids else self._fallback(symbol))]

    def _fallback(self, character: str) -> list[int]:
        return [self.bytes[byte] for byte in character.encode()] if self.bytes else [self.unknown]

    def _checked(self, words: list[str]) -> list[bytes]:
        merged = [self.merge(word) for word in words]
        # The library puts a space first. A word without one follows a character that it is cut from.
        leads = ["" if word[0] == SPACE else "a" if self.word.match(f"a{word}").end() == 1 else "\n" for word in words]
        plain = [lead + (word if lead else word[1:]).replace(SPACE, " ") for lead, word in zip(leads, words)]
        for word, own, lead, text, known in zip(words, merged, leads, plain, self.library.encode(plain, num_threads=1)):
            if text and own != known[self.skipped[lead] :]:
                raise EncodingMismatch(f"{word!r}: {own} instead of {known[self.skipped[lead]:]}")
        return [array("i", ids).tobytes() for ids in merged]

    def _joined(self, spaced: list[str]) -> list[bytes]:
        words = [self.word.findall(text) for text in spaced]
        ids = iter(self.words.of(list(chain.from_iterable(words))))
        return [b"".join(islice(ids, len(own))) for own in words]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, from new words that are merged and checked for many texts at once."""
        for part in slices(texts, SLICE_CHARACTERS):
            words = [self.spaced.findall(self.library.normalize(text)) for text in part]
            ids = iter(self.known.of(list(chain.from_iterable(words))))
            for own in words:
                yield np.frombuffer(b"".join(islice(ids, len(own))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first; invalid bytes become U+FFFD each."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "each_invalid_byte")
        return text[1:] if ids and self.library.id_to_piece(ids[0]).startswith(SPACE) else text


@lru_cache(maxsize=2)
def loaded(path: str) -> PieceVocabulary:
    codecs.register_error("each_invalid_byte", lambda error: ("�", error.start + 1))
    return PieceVocabulary(path)


def by_slices(convert: Callable[[list], pa.Array], rows: pa.Array) -> pa.Array:
    """What ``convert`` makes of the rows, a limited number at a time, however long the batch is."""
    return pa.concat_arrays([convert(rows.slice(at, SLICE_ROWS).to_pylist()) for at in range(0, max(len(rows), 1), SLICE_ROWS)])


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def _encoded(own: PieceVocabulary, texts: pa.Array, finish: Callable[[list[np.ndarray]], pa.Array]) -> pa.Array:
    gc.disable()  # nothing here forms cycles, and each collection would go through all words remembered
    try:
        return by_slices(lambda part: finish(list(own.encode([text or "" for text in part]))), texts)
    finally:
        gc.enable()


def piece_ids(text: Column | str, vocabulary: str = VOCABULARY, folder: str | None = None) -> Column:
    """The token ids of each text, without ids for its begin and end; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(loaded(tokenizer_file(vocabulary, folder)), texts, _id_lists)

    return encode.asNondeterministic()(text)  # or Spark would encode again for each use of the ids


def piece_ids_and_text(text: Column | str, vocabulary: str = VOCABULARY, folder: str | None = None) -> Column:
    """``ids`` as from ``piece_ids`` and ``text``, what they decode to.

    One pass of one Python worker does both. With two, each would come to remember the words of the vocabulary.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        own = loaded(tokenizer_file(vocabulary, folder))

        def both(ids: list[np.ndarray]) -> pa.Array:
            decoded = pa.array([own.decode(i.tolist()) for i in ids], pa.string())
            return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "text"])

        return _encoded(own, texts, both)

    return encode_and_decode.asNondeterministic()(text)


def piece_text(ids: Column | str, vocabulary: str = VOCABULARY, folder: str | None = None) -> Column:
    """The text that each list of token ids stands for; a null list gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own = loaded(tokenizer_file(vocabulary, folder))
        return by_slices(lambda part: pa.array([own.decode(ids or []) for ids in part], pa.string()), lists)

    return decode(ids)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = documents.select("doc_id", piece_ids_and_text("text").alias("own")).select("doc_id", "own.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
