"""Tokenizer files, batches of texts, and results kept per piece of text in each Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

#: Pieces remembered per worker before it starts afresh: about 150 MB.
REMEMBERED = 700_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, in ``folder`` or else where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Any:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Remembered(dict):
    """piece -> result, computed for many new pieces at once; starts afresh beyond ``most`` pieces."""

    def __init__(self, compute: Callable[[list], Iterable], most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def of(self, pieces: list) -> list:
        """The result of each piece, in order."""
        try:
            return list(map(self.__getitem__, pieces))
        except KeyError:
            if len(self) > self.most:
                self.clear()
            new = [p for p in set(pieces) if p not in self]
            self.update(zip(new, self.compute(new)))
            return list(map(self.__getitem__, pieces))


def slices(texts: list[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of limited total length, however long the batch is."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= characters:
            yield part
            part, held = [], 0
    if part:
        yield part
