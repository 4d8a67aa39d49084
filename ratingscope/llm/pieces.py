"""SentencePiece BPE encoding and decoding with a table of last tokens.

Greedy merging is local: a sequence of tokens is the encoding of its text
exactly if each neighbouring pair of tokens, merged on its own, gives that
same pair again.  So every prefix of a text has one last token, and it can be
found from left to right: of the vocabulary pieces that end at a position (an
Aho-Corasick automaton lists them), it is the one compatible with the last
token of the text before it.  The ids are then read off backwards.

Pieces hold the space mark only at their start, so no token spans the end of
a word.  Words are therefore encoded on their own, and each worker remembers
those it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 200_000        # words that a task, and half the token pairs that a process keeps at most
LONGEST_REMEMBERED = 64     # characters of a word that is worth keeping
IDS_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a model: its pieces and scores by id, and its special ids.

    ``whole`` holds the ids of the ordinary pieces that merging their own characters gives back.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int
    unknown: int
    controls: frozenset[int]
    end: int
    whole: tuple[int, ...] = ()


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback, no text normalization and a space put before the text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    plain = [p for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    singles = {p for p in plain if len(p) == 1}
    if any(SPACE in p.lstrip(SPACE) for p in plain) or any(c not in singles for p in plain for c in p):
        raise ValueError("pieces must hold spaces at their start only, and only characters that are pieces themselves")
    read = Vocabulary(pieces, tuple(model.get_score(i) for i in ids), model.piece_to_id("<0x00>"),
                      model.unk_id(), frozenset(i for i in ids if model.is_control(i)), model.eos_id())
    merger = PieceTokenizer(read)
    return replace(read, whole=tuple(i for piece, i in merger.ids.items() if merger._merge(piece) == [piece]))


class PieceTokenizer:
    """Encodes texts to ids and ids back to texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = vocabulary.controls | {vocabulary.unknown} | set(
            range(vocabulary.first_byte, vocabulary.first_byte + 256))
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in special}
        self.automaton = ahocorasick.Automaton()
        for i in vocabulary.whole:
            piece = vocabulary.pieces[i]
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.surfaces = np.array([p.replace(SPACE, " ") for p in vocabulary.pieces], dtype=object)
        self.surfaces[list(vocabulary.controls)] = ""
        self.surfaces[vocabulary.unknown] = " ⁇ "
        self.size = len(vocabulary.pieces)
        self.compatible: dict[int, bool] = {}       # by left id * size + right id
        self.words: dict[str, bytes] = {}           # ids of a word as 32-bit integers

    def _merge(self, text: str) -> list[str]:
        """Merge ``text`` greedily: always the neighbours that make the best-scored piece, leftmost first."""
        parts, score = list(text), self.vocabulary.scores
        while True:
            joined = [self.ids.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((k for k, i in enumerate(joined) if i is not None),
                       key=lambda k: (score[joined[k]], -k), default=None)
            if best is None:
                return parts
            parts[best:best + 2] = [parts[best] + parts[best + 1]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joint text is merged."""
        pair = left * self.size + right
        fits = self.compatible.get(pair)
        if fits is None:
            if len(self.compatible) >= 2 * REMEMBERED:
                self.compatible.clear()
            a, b = self.vocabulary.pieces[left], self.vocabulary.pieces[right]
            fits = self.compatible[pair] = self._merge(a + b) == [a, b]
        return fits

    def _encode_word(self, word: str) -> bytes:
        # token[n] and start[n]: the last token of the first n characters and where it
        # begins.  The id None stands for a character outside the vocabulary, which
        # nothing merges with.
        size, known, pieces = len(word) + 1, self.compatible.get, self.size
        token: list[int | None] = [None] * size
        start = list(range(-1, size - 1))
        for at, (i, length) in self.automaton.iter(word):
            at += 1
            if token[at] is None:
                begin = at - length
                before = token[begin]
                fits = before is None or known(before * pieces + i)
                if self._fits(before, i) if fits is None else fits:
                    token[at], start[at] = i, begin
        ids: list[int] = []
        end = size - 1
        while end:
            i, begin = token[end], start[end]
            if i is None:
                ids.extend(self.vocabulary.first_byte + b for b in reversed(word[begin:end].encode()))
            else:
                ids.append(i)
            end = begin
        return np.array(ids[::-1], dtype=np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (null: empty) and an end id."""
        found = []
        if text:
            for word in SEGMENT.findall(SPACE + text.replace(" ", SPACE)):
                ids = self.words.get(word)
                if ids is None:
                    ids = self._encode_word(word)
                    if len(word) <= LONGEST_REMEMBERED:
                        if len(self.words) >= REMEMBERED:
                            self.words.clear()
                        self.words[word] = ids
                found.append(ids)
        found.append(np.int32(self.vocabulary.end).tobytes())
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no valid UTF-8 become replacement characters."""
        low = self.vocabulary.first_byte
        is_byte = (ids >= low) & (ids < low + 256)
        if is_byte.any():
            parts = []
            for run in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(is_byte)) + 1):
                parts.append(_from_bytes(bytes((ids[run] - low).tolist())) if is_byte[run[0]]
                             else "".join(self.surfaces[ids[run]]))
            text = "".join(parts)
        else:
            text = "".join(self.surfaces[ids])
        spoken = ids[~np.isin(ids, list(self.vocabulary.controls))][:1]
        starts = len(spoken) and self.vocabulary.pieces[spoken[0]].startswith(SPACE)
        return text[1:] if starts else text


def _from_bytes(data: bytes) -> str:
    """Decode UTF-8 with one replacement character for each byte that belongs to no character."""
    return data.decode("utf-8", errors="surrogateescape").translate(_UNPAIRED)


_UNPAIRED = {c: "�" for c in range(0xDC80, 0xDD00)}


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: Vocabulary) -> PieceTokenizer:
    """One tokenizer for each worker process, so that later tasks know the token pairs already tried."""
    return PieceTokenizer(vocabulary)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Encode the whole ``text`` of every row and decode it again.

    Adds ``ids`` (array<int>, an end id last) and ``decoded`` (the text the ids
    stand for) to the rows' columns; columns already named so are replaced.
    Null and empty texts give the end id alone and an empty text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    kept = docs.drop("ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(vocabulary.value)
        for rows in batches:
            start, ids, size = 0, [], 0
            for n, value in enumerate(rows[text], 1):
                ids.append(tokenizer.encode(value))
                size += len(ids[-1])
                if size >= IDS_PER_BATCH or n == len(rows):
                    yield rows.iloc[start:n].assign(ids=ids, decoded=[tokenizer.decode(x) for x in ids])
                    start, ids, size = n, [], 0
        # The process outlives this task, and later stages need its memory.
        tokenizer.words.clear()
        pa.default_memory_pool().release_unused()

    return kept.mapInPandas(run, schema)


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: how many ids its text takes, and SHA-256 digests of the ids and of the decoded text."""
    encoded = encode_documents(docs.select("doc_id", "text"), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
