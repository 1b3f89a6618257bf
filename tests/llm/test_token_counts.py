"""Token counts against the tokenizer's own library."""

import os
import random

import pytest
import sentencepiece

from ordermart.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that meet every rule: spaces, line feeds, unknown letters, names of special tokens."""
    draw = random.Random(3)
    found = ["", " ", "  ", "a", " a", "a ", "a  b", "\n", "a\nb\t c", "\r\n", "ﬁ ①Ａ", "<s> hi </s>", "x▁y", "▁▁a",
             "\x00a", "😀", "a" * 300, "ab" * 200, " " * 100, " " * 77 + "q", " " * 65 + "①", "的的是 的",
             "many words " * 200_000]
    for letters in ["ab ", "abc \n", "etaoin shrdlu", "01 .,-", "的是不 a", "éèü ſtß\t①"] * 200:
        found.append("".join(draw.choices(letters, k=draw.randint(1, 60))))
    return found


def test_counts_equal_the_library(texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    wanted = [len(ids) for ids in model.encode(texts)]
    assert token_counts.Vocabulary(MODEL).count([t.encode() for t in texts]) == wanted
    # A worker that forgets its words counts the same.
    assert token_counts.Vocabulary(MODEL, most=10).count([t.encode() for t in texts]) == wanted


def test_every_row_is_counted(spark):
    rows = [(1, "A b.", 0), (1, "A b.", 0), (2, None, 1), (None, "", 2), (3, "é " * 5000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, MODEL, limit=4096)
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == sorted([(1, 4, 3, False), (1, 4, 3, False), (2, 0, 0, False), (None, 0, 0, False),
                          (3, 15000, 5001, True)], key=str)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0
