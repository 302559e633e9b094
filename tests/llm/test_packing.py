import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabprop.llm.packing import load_encoding, pack_counts, packed_sequences
from tests.llm.rows import documents, prose


@pytest.mark.parametrize("seed", range(12))
def test_counts_pack_tightly(seed):
    rng = random.Random(seed)
    low, high = rng.choice(((1, 2048), (1, 300), (900, 1100), (200, 2048), (1, 900)))
    counts = defaultdict(int)
    for _ in range(rng.choice((1, 30, 3000, 40000))):
        counts[rng.randint(low, high)] += 1
    packed = pack_counts(counts, 2048)
    held = defaultdict(int)
    for run, parts in packed:
        assert run > 0 and sum(s * n for s, n in parts.items()) <= 2048
        for size, n in parts.items():
            held[size] += run * n
    assert held == counts
    bins, halves = sum(run for run, _ in packed), sum(n for s, n in counts.items() if s > 1024)
    least = max(-(-sum(s * n for s, n in counts.items()) // 2048), halves)
    first_fit = 0
    rooms = []
    if sum(counts.values()) <= 3000:
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            at = next((i for i, r in enumerate(rooms) if r >= size), None)
            rooms.append(2048 - size) if at is None else rooms.__setitem__(at, rooms[at] - size)
        first_fit = len(rooms)
        assert bins <= first_fit * 1.01 + 1
    assert bins <= least * 1.35 + 1
    assert len(packed) < 20000


def test_round_trip_to_the_tokenizer_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(2)
    texts = [None, "", " ", "a<|endoftext|>b", "x " * 9000, "née \x85 \xa0　 it's  \n\n 'll 12a"]
    texts += [" " * 2_000_000, "a <|endoftext|>" + "\n \u00a0" * 700_000 + "b"]
    texts += [prose(rng, rng.randrange(1, 900)) for _ in range(60)] + ["same text"] * 20
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("lang", "length").repartition(4)
    rows = packed_sequences(docs, folder).collect()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found, filled = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 2048
        found[r.doc_id][r.piece] = (r.start, ids)
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        parts = [found[i][k] for k in range(len(found[i]))]
        assert np.concatenate([ids for _, ids in parts]).tolist() == want
        assert [s for s, _ in parts] == np.cumsum([0] + [len(ids) for _, ids in parts])[:-1].tolist()
        assert all(len(ids) == 2048 for _, ids in parts[1:])
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packed_sequences(documents(spark, []), folder).count() == 0


def test_both_vocabulary_files_agree_on_odd_text():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = load_encoding(file.read())
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(chr(rng.choice((rng.randrange(0x20, 0x7f), rng.randrange(0xa0, 0xd7ff), rng.randrange(9, 33),
                                       rng.randrange(0xe000, 0x1ffff), 0x2028, 0x85, 0xa0))) for _ in range(30))
        assert encoding.encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids, (text, zlib.crc32(text.encode()))
