"""Token ids of texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters with one form in every normalisation that composes, and one lower-case letter each.
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ"
# No token spans the end of a chunk. A run of such letters at the start of a word ends where another ASCII
# character follows; other chunks end before the last space in front of a word.
_CHUNK = re.compile(f" ?[{_LETTER}]++(?![^\\x00-\\x7f])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_LETTERS = re.compile(f" ?[{_LETTER}]+")
# Characters of the chunks that a worker process remembers; a million take about 25 MB.
CACHE_CHARS = 5_000_000
# Texts whose ids leave a worker together.
RESULT_TEXTS = 500


class _Signs(dict):
    """The form in which a letter, or the space before a word, reaches the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self[ord(" ")] = self._piece(" a")[:-1]

    def _piece(self, text: str) -> str:
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        [(piece, _)] = self.splitter.pre_tokenize_str(normal)
        return piece

    def __missing__(self, code: int) -> str:
        return self.setdefault(code, self._piece(chr(code)))


class ChunkEncoder(dict):
    """Encodes texts chunk by chunk and remembers the ids of chunks until they take too much room.

    For tokenizers that split texts into words before they merge letters; the
    ids equal those of the whole text. Ids are returned as integers of ``id_type``.
    """

    def __init__(self, path: str, id_type: str = "<u4", cache_chars: int = CACHE_CHARS):
        super().__init__()
        self.cache_chars = cache_chars
        self.code = np.dtype(id_type).char
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
        self.signs = _Signs(self.tokenizer)
        self.chars = 0

    def _ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if self.chars > self.cache_chars:
            self.clear()
            self.chars = 0
        self.chars += len(chunk)
        if _LETTERS.fullmatch(chunk):
            ids = array(self.code, [t.id for t in self.model.tokenize(chunk.translate(self.signs))]).tobytes()
        else:
            ids = self._ids(chunk)
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special.search(text):
            return self._ids(text)
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


@lru_cache(maxsize=2)
def chunk_encoder(path: str, id_type: str, cache_chars: int) -> ChunkEncoder:
    """The encoder of this process, so that a worker's later tasks find its chunks."""
    return ChunkEncoder(path, id_type, cache_chars)


def token_ids(text: Column, tokenizer_path: str, end_id: int, id_type: str = "<u4",
              cache_chars: int = CACHE_CHARS, keep_words: bool = True) -> Column:
    """Ids of a text followed by ``end_id``, as binary of little-endian unsigned integers.

    Null counts as an empty text, which has only the end id. ``<u2`` halves the
    room of vocabularies below 65,536 ids; an id that doesn't fit is an error.
    Workers keep the tokenizer and up to ``cache_chars`` characters of words for
    later tasks; without ``keep_words`` they give that memory back after each.
    """
    end = np.array([end_id], id_type).tobytes()

    @F.pandas_udf("binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = chunk_encoder(tokenizer_path, id_type, cache_chars)
        for texts in parts:
            for at in range(0, len(texts), RESULT_TEXTS):
                yield pd.Series([encoder.encode(t) + end for t in texts[at:at + RESULT_TEXTS]], dtype=object)
        if not keep_words:
            encoder.clear()
            chunk_encoder.cache_clear()

    return encode(text)
