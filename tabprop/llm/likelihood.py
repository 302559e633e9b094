"""Masked pseudo-likelihood of documents under a two-sided window network.

The network embeds the two words on each side of a position and predicts the very word
in between. Every distinct word of the corpus has its own count and its own vectors, one
as a neighbour and one as the word to predict, so the model grows with the corpus. A
document's score is the sum of the log-probabilities of all its words.

1. Documents are dealt into blocks of about 16 MB by a hash of their id and text, so the
   blocks, and with them the scores, don't depend on how the table is split. A task numbers
   the words of a block and trains the vectors of these words on the block. All blocks
   start from the same vectors.
2. Words meet by their digest: counts are added up, vectors averaged by count, and every
   block gets back those of its own words.
3. Each block scores its documents.

A probability is the word's share of the corpus times ``exp(score)``, over the mean of
``exp(score)`` for a fixed draw of 128 words from the corpus: a sampled softmax. The driver
only sees that draw. Words are told apart by 64-bit digests; among a hundred million
words, the chance that any two share one is below one in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import stored, texts

WIDTH = 8
SIDES = (-2, -1, 1, 2)
SIGNS = np.array([[1, 1, 1, 1, -1, -1, -1, -1], [1, 1, 1, 1, 1, 1, 1, 1],
                  [1, -1, 1, -1, 1, -1, 1, -1], [1, -1, -1, 1, 1, -1, -1, 1]], "f4")
BLOCK_BYTES = 1 << 24
BLOCK = 1 << 22  # words after which a block ends early, as one with very long texts does
BATCH = 2048
NOISE = 64
DRAWN = 128
STEPS = 32  # stored vectors are whole multiples of 1/32
EDGE = b""  # stands twice before every text and after the last


def first_vectors(digests: np.ndarray) -> np.ndarray:
    """Where training starts: a neighbour vector that follows from the digest, and zeros."""
    mixed = (digests ^ (digests >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return np.hstack([mixed.view("i1").reshape(-1, WIDTH) / np.float32(256), np.zeros((len(digests), WIDTH), "f4")]).astype("f4")


def hidden_values(vectors: np.ndarray) -> np.ndarray:
    """What the network makes of the neighbours of all but the two outer positions on each side."""
    n = len(vectors) - 4
    return np.tanh(sum(sign * vectors[2 + s:2 + s + n, :WIDTH] for s, sign in zip(SIDES, SIGNS)))


def train(words: np.ndarray, table: np.ndarray, rate: float = 0.15, passes: int = 0) -> None:
    """Fit ``table`` to a run of words, in place; without ``passes``, short runs are read up to ten times."""
    rng = np.random.default_rng(0)
    seen = np.ones((len(table), 2, 1), "f4")
    for _ in range(passes or max(1, min(10, (1 << 20) // len(words)))):
        for at in range(0, len(words) - 4, BATCH):
            own = words[at:at + BATCH + 4]
            noise = words[rng.integers(0, len(words), NOISE)]
            vectors, others = table[own], table[noise, WIDTH:]
            hidden, target = hidden_values(vectors), vectors[2:-2, WIDTH:]
            right, wrong = np.exp((hidden * target).sum(axis=1, keepdims=True)), np.exp(hidden @ others.T)
            total = right + wrong.sum(axis=1, keepdims=True)
            right, wrong = right / total - 1, wrong / total
            back = (right * target + wrong @ others) * (1 - hidden ** 2)
            slope = np.zeros((len(own) + NOISE, 2 * WIDTH), "f4")
            slope[2:len(own) - 2, WIDTH:] = right * hidden
            slope[len(own):, WIDTH:] = wrong.T @ hidden
            for s, sign in zip(SIDES, SIGNS):
                slope[2 + s:2 + s + len(back), :WIDTH] += sign * back
            rows = np.concatenate([own, noise])
            order = np.argsort(rows, kind="stable")
            starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
            moved, slope = rows[order][starts], np.add.reduceat(slope[order], starts).reshape(-1, 2, WIDTH)
            seen[moved] += (slope ** 2).mean(axis=2, keepdims=True)
            table[moved] -= (rate * slope / np.sqrt(seen[moved])).reshape(-1, 2 * WIDTH)


def packed(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(vectors * STEPS), -127, 127).astype("i1")


def in_line(coded: list[np.ndarray]) -> np.ndarray:
    """All texts, which start with two edges each, in one run that also ends with two."""
    return np.concatenate([*coded, coded[0][:2]])


def trained_blocks(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """A row for each document with its word numbers after two edges, and rows with the words of each block.

    ``size`` is the number of bytes in all texts.
    Words are numbered in the order of their digests, whose first ``bits`` are the ``shelf``.
    """
    def finish(block: str, ids: list, coded: list[np.ndarray], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        order = np.argsort(digests)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        digests, coded, doc_ids = digests[order], [place[c] for c in coded], pa.concat_arrays(ids)
        line, table = in_line(coded), first_vectors(digests)
        train(line, table)
        counts, table = np.bincount(line, minlength=len(digests)), packed(table)
        names = ["block", "shelf", "doc_id", "words", "counts", "vectors"]
        for at in range(0, len(coded), 1000):
            some = coded[at:at + 1000]
            none = pa.nulls(len(some), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(some)), pa.nulls(len(some), pa.int64()), doc_ids[at:at + 1000],
                 pa.array([c.tobytes() for c in some], pa.binary()), none, none], names)
        shelves, starts = np.unique(digests >> np.uint64(64 - bits), return_index=True)
        cuts = list(zip(starts, [*starts[1:], len(digests)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(cuts)), pa.array(shelves.astype(np.int64)), pa.nulls(len(cuts), doc_ids.type),
             *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (digests, counts.astype("i4"), table))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, coded, numbers, size, part, piece = [], [], {EDGE: 0}, 0, None, 0
        for batch in batches:
            first = 0
            for row, (text, own) in enumerate(zip(texts(batch.column(1)), batch.column(2).to_pylist())):
                if coded and (own != part or size >= BLOCK):
                    yield from finish(f"{part}-{piece}", [*ids, batch.column(0)[first:row]], coded, numbers)
                    ids, coded, numbers, size, first = [], [], {EDGE: 0}, 0, row
                    piece = piece + 1 if own == part else 0
                part = own
                words = text.split() if text else []
                coded.append(np.array([0, 0, *[numbers.setdefault(w, len(numbers)) for w in words]], np.int32))
                size += len(words)
            ids.append(batch.column(0)[first:])
        if coded:
            yield from finish(f"{part}-{piece}", ids, coded, numbers)

    kind = docs.schema["doc_id"].dataType.simpleString()
    order = F.xxhash64("doc_id", "text")
    dealt = docs.select("doc_id", "text", F.pmod(order, F.lit(-(-size // BLOCK_BYTES) or 1)).alias("part"))
    return dealt.repartition("part").sortWithinPartitions("part", order).mapInArrow(
        run, f"block string, shelf bigint, doc_id {kind}, words binary, counts binary, vectors binary")


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def merge_shelf(rows: pa.Table) -> pa.Table:
    """Counts and vectors over all blocks, for the words of each block; and a draw of words.

    What a single use teaches about a word says nothing about that use, so the vector to
    predict a word shrinks by one part in its count, to nothing for words used once.
    """
    rows = rows.sort_by("block")  # sums of fractions depend on their order
    digests, counts = joined(rows["words"], "u8"), joined(rows["counts"], "i4")
    vectors = joined(rows["vectors"], "i1").reshape(-1, 2 * WIDTH)
    order = np.argsort(digests, kind="stable")
    new = np.diff(digests[order], prepend=~digests[order[:1]]) != 0
    starts, word = np.flatnonzero(new), np.empty(len(order), np.int64)
    word[order] = np.cumsum(new) - 1
    total = np.add.reduceat(counts[order].astype(np.int64), starts)
    mean = np.add.reduceat(vectors[order] * counts[order, None].astype("f4"), starts) / total[:, None]
    mean[:, WIDTH:] *= (1 - 1 / total)[:, None]
    mean = np.clip(np.rint(mean), -127, 127).astype("i1")
    rng = np.random.default_rng(int(digests[order[0]]))
    drawn = np.searchsorted(np.cumsum(total), rng.integers(0, total.sum(), DRAWN), side="right")
    ends = np.cumsum([len(c) // 4 for c in rows["counts"].to_pylist()])
    parts = [word[a:b] for a, b in zip([0, *ends], ends)]
    n, size = len(parts), int(total.sum())
    return pa.table({
        "block": pa.array([*rows["block"].to_pylist(), None], pa.string()),
        "shelf": pa.array([*rows["shelf"].to_pylist(), rows["shelf"][0].as_py()], pa.int64()),
        "counts": pa.array([*(total[p].tobytes() for p in parts), None], pa.binary()),
        "vectors": pa.array([*(mean[p].tobytes() for p in parts), None], pa.binary()),
        "total": pa.array([None] * n + [size], pa.int64()),
        "drawn": pa.array([None] * n + [[v.tobytes() for v in mean[drawn]]], pa.list_(pa.binary()))})


def word_vectors(blocks: DataFrame) -> DataFrame:
    """``merge_shelf`` for all words of all blocks, stored."""
    words = blocks.where(F.col("shelf").isNotNull()).select("block", "shelf", "words", "counts", "vectors")
    return stored(words.groupBy("shelf").applyInArrow(
        merge_shelf, "block string, shelf bigint, counts binary, vectors binary, total bigint, drawn array<binary>"), "word-vectors")


def common_draw(merged: DataFrame) -> tuple[int, np.ndarray]:
    """The number of words in the corpus, and the vectors of words drawn from all of it.

    Every shelf offers a word for each draw. The one whose exponential waiting time, at a
    rate of its number of words, is the shortest wins: a choice in proportion to size.
    """
    offers = merged.where(F.col("block").isNull()).select("shelf", "total", F.posexplode("drawn").alias("draw", "vector"))
    chance = (F.pmod(F.xxhash64("shelf", "draw"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    won = offers.groupBy("draw").agg(F.sum("total").alias("total"), F.min_by(
        "vector", F.struct(-F.ln(chance) / F.col("total"), "shelf")).alias("vector")).orderBy("draw").collect()
    if not won:
        return 0, np.zeros((DRAWN, WIDTH), "f4")
    vectors = np.stack([np.frombuffer(r.vector, "i1") for r in won])
    return won[0].total, vectors[:, WIDTH:].astype("f4") / STEPS


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and its mean ``per_word`` for every row.

    The model comes from all texts of ``docs``. Null and blank texts have no words, a
    likelihood of 0 and a null mean. Repeated rows count and score each time. An empty
    table gives an empty result; other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(trained_blocks(docs, size, bits=max(6, (size >> 24).bit_length())), "word-blocks")
    merged = word_vectors(blocks)
    model = docs.sparkSession.sparkContext.broadcast(common_draw(merged))

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        total, drawn = model.value
        words = words.sort_by("shelf")
        texts = texts.sort_by([("doc_id", "ascending"), ("words", "ascending")])
        share = np.log(joined(words["counts"], "i8") / total)
        table = joined(words["vectors"], "i1").reshape(-1, 2 * WIDTH)
        coded = [np.frombuffer(t, np.int32) for t in texts["words"].to_pylist()]
        line, sums = in_line(coded), np.zeros(sum(map(len, coded)) + 1)
        for at in range(0, len(line) - 4, BATCH):
            own = line[at:at + BATCH + 4]
            vectors = table[own].astype("f4") / STEPS
            hidden = hidden_values(vectors)
            sums[at + 3:at + 3 + len(hidden)] = share[own[2:-2]] + (hidden * vectors[2:-2, WIDTH:]).sum(axis=1) - np.log(
                np.exp(hidden @ drawn.T).mean(axis=1))
        sums, ends = np.cumsum(sums), np.cumsum([len(c) for c in coded])
        starts = np.array([0, *ends[:-1]]) + 2
        return pa.table({"doc_id": texts["doc_id"], "n_words": ends - starts, "log_likelihood": sums[ends] - sums[starts]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = blocks.where(F.col("shelf").isNull()).select("block", "doc_id", "words")
    own = merged.where(F.col("block").isNotNull()).select("block", "shelf", "counts", "vectors")
    scored = coded.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words bigint, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
