"""Token counts of a byte-fallback BPE vocabulary by a finite-state transducer.

Reading a text from left to right, all that decides how later characters are cut
is: which vocabulary pieces could still be under way, and which token ends where
each of them began. That is a state. A transition carries the number of tokens by
which the text read so far grows (or shrinks, when a character joins tokens). States
and transitions are compiled when a text first needs them.

A token never spans from a word into the space, stop or comma behind it, so what follows
starts from the same state everywhere. The state map of a chunk of text is
therefore short: what precedes its first word start, a fixed count, and what
follows its last one. Maps compose associatively, so chunks are mapped on their own
and combined pairwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tabprop.llm.common import texts

SPACE = "▁"
CHUNK = 1 << 16
REMEMBERED = 400_000
NONE = float("-inf")


class Transducer:
    """Counts tokens of words; a word begins with its spaces, written as ``SPACE``."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        normal = model_pb2.ModelProto.SentencePiece.NORMAL
        self.score = {p.piece: p.score for p in proto.pieces if p.type == normal}
        own_kind = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE and proto.trainer_spec.byte_fallback
        plain = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.add_dummy_prefix
        if not own_kind or not plain or any(SPACE in p.lstrip(SPACE) for p in self.score) or "\n" in self.score or any(
                c not in self.score for p in self.score for c in p) or any(map(JOINED_STOP.search, self.score)):
            raise ValueError("needs a BPE model with byte fallback, without normalisation, whose pieces have spaces "
                             "only in front, no newline, and no stop or comma behind a letter")
        self.children: list[dict[str, int]] = [{}]
        self.piece: list[str | None] = [None]
        for piece in self.score:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.piece.append(None)
                node = self.children[node][c]
            self.piece[node] = piece
        self.forget()

    def forget(self) -> None:
        """Drop what was compiled; it grows with the variety of the texts."""
        self.states: dict[tuple, int] = {((0, None, 0),): 0}
        self.live: list[tuple] = [((0, None, 0),)]
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.words: dict[str, int] = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: best score first, then leftmost."""
        parts, score = list(text), self.score.get
        gains = [score(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > NONE:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], NONE)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], NONE)
        return parts

    def follows(self, last: str | None, piece: str) -> bool:
        """Whether ``piece`` can come right after the token ``last`` (None: after nothing that joins)."""
        known = self.pairs.get((last, piece))
        if known is None:
            want = [piece] if last is None else [last, piece]
            known = self.pairs[last, piece] = self.merge("".join(want)) == want
        return known

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition: next state and the change in the number of tokens."""
        if char not in self.score:
            step = self.steps[state][char] = (0, len(char.encode()))
            return step
        moved = [(self.children[node].get(char), last, tokens) for node, last, tokens in self.live[state]]
        moved = [m for m in moved if m[0] is not None]
        token, grown = next((self.piece[node], tokens + 1) for node, last, tokens in moved
                            if self.piece[node] is not None and self.follows(last, self.piece[node]))
        live = tuple((node, last, tokens - grown) for node, last, tokens in moved if self.children[node]) + ((0, token, 0),)
        if live not in self.states:
            self.states[live] = len(self.live)
            self.live.append(live)
            self.steps.append({})
        step = self.steps[state][char] = (self.states[live], grown)
        return step

    def word(self, word: str) -> int:
        """Tokens of one word with the spaces before it."""
        known = self.words.get(word)
        if known is not None:
            return known
        state = total = 0
        for char in word.replace(" ", SPACE):
            state, grown = self.steps[state].get(char) or self.compile(state, char)
            total += grown
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = total
        return total


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model, shared by the tasks that one worker process runs."""
    return Transducer(model)


# A word with its spaces, without the stop or comma behind it; spaces alone; or a newline.
WORDS = re.compile(r" *(?:[A-Za-zÀ-ɏ]+(?=[.,])|[^ \n]+)| +|\n")
JOINED_STOP = re.compile(r"[A-Za-zÀ-ɏ][.,]")


def chunk_map(fst: Transducer, chunk: str) -> tuple[str, int, str | None]:
    """``(head, tokens, tail)``: the count between the first word start and the last.

    Without a word start inside, everything is head and the tail is None.
    """
    cuts = WORDS.findall(chunk)
    if len(cuts) < 2:
        return chunk, 0, None
    return cuts[0], sum(map(fst.word, cuts[1:-1])), cuts[-1]


def compose(fst: Transducer, a: tuple[str, int, str | None], b: tuple[str, int, str | None]) -> tuple[str, int, str | None]:
    """The state map of two neighbouring chunks; associative."""
    if a[2] is None:
        head, tokens, tail = chunk_map(fst, a[0] + b[0])
        if b[2] is None:
            return head, tokens, tail
        return (head, b[1], b[2]) if tail is None else (head, tokens + fst.word(tail) + b[1], b[2])
    _, tokens, tail = joined = chunk_map(fst, a[2] + b[0])
    if b[2] is None:
        return (a[0], a[1], joined[0]) if tail is None else (a[0], a[1] + fst.word(joined[0]) + tokens, tail)
    inner = fst.word(joined[0]) + tokens + (fst.word(tail) if tail is not None else 0)
    return a[0], a[1] + inner + b[1], b[2]


def count_tokens(fst: Transducer, text: str, chunk: int = CHUNK) -> int:
    """Tokens of a whole text; none for an empty one."""
    if not text:
        return 0
    text = " " + text.replace(SPACE, " ")  # the vocabulary knows a space only as SPACE
    maps = [chunk_map(fst, text[i:i + chunk]) for i in range(0, len(text), chunk)]
    while len(maps) > 1:
        maps = [compose(fst, *maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    head, tokens, tail = maps[0]
    total = tokens + sum(fst.word(w) for part in (head, tail or "") for w in WORDS.findall(part))
    if len(fst.live) > REMEMBERED:
        fst.forget()
    return total


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row's whole text; null counts as empty."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = compiled(model.value)
        for batch in batches:
            counts = [(len(t or b""), count_tokens(fst, (t or b"").decode())) for t in texts(batch.column(1))]
            both = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(both[:, 0]), pa.array(both[:, 1])], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
