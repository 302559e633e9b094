import os
import random

import sentencepiece

from tabprop.llm.tokens import Transducer, count_tokens, token_counts
from tests.llm.rows import documents, prose

PARTS = [" ", "  ", "   \n ", "\n", "▁", "<s>", "<0x0A>", "the", "ing", "é", "中", "\t", "a1", "😀", "²", ".", ", ", ").", "²."]


def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(n):
    rng = random.Random(6)
    return ["".join(rng.choice(PARTS + [chr(rng.randrange(33, 0x3000))]) for _ in range(rng.randrange(25))) for _ in range(n)]


def test_chunks_compose_to_the_library_count():
    plain = sentencepiece.SentencePieceProcessor(model_file=model())
    with open(model(), "rb") as file:
        fst = Transducer(file.read())
    for text in odd_texts(1500):
        assert {count_tokens(fst, text, chunk) for chunk in (1, 3, 7, 1 << 16)} == {len(plain.encode(text))}, text


def test_whole_table(spark):
    rng = random.Random(7)
    texts = [None, "", " ", "a" * 30000, "long text. " * 20000] + odd_texts(100) + [prose(rng, 500) for _ in range(20)]
    docs = documents(spark, list(enumerate(texts)) + [(None, "x"), (5, "")]).withColumnRenamed("lang", "n_tokens")
    plain = sentencepiece.SentencePieceProcessor(model_file=model())
    got = token_counts(docs.repartition(5), model()).where("doc_id is not null").collect()
    want = [(i, len((t or "").encode()), len(plain.encode(t or ""))) for i, t in enumerate(texts)] + [(5, 0, 0)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert token_counts(documents(spark, []), model()).count() == 0
