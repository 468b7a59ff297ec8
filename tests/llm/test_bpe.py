"""Encoding against the tiktoken library, and exact round trips."""

import hashlib
import random

import pytest
import tiktoken

from telemetra.llm import bpe
from telemetra.llm.pieces import PATTERN, read_ranks, vocabulary_path

# Invented texts: irregular white space, contractions, scripts, digits of other kinds, long runs.
ODD = [
    "", " ", "\n", "  two  blanks ", "a\n\nb\n c\t d\r\n", "it's we'll I'd 's'", "x²½Ⅷ٣ 12,5", "日本語のテキスト 汉字",
    "naïve café fin x\x1c\x1dy", "a" * 3000, "ab" * 700 + " " * 50 + "!?" * 300, "<|endoftext|> end", "🙂👩‍👩‍👧 é é", "one two\nthree four.\nfive", "\x85 \x1f",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(bpe.VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n):
    rng = random.Random(5)
    letters = "aabeehino rst  \n'.,1é日\t"
    return ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(n)]


def test_ids_equal_the_library(ranks, library):
    encoder = bpe.text_encoder(ranks, keep=50)
    for text in ODD + random_texts(2000):
        assert list(memoryview(encoder(text)).cast("I")) == library.encode_ordinary(text), repr(text)


def test_documents_round_trip(spark, ranks, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(99, None, None), (99, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = bpe.encode(docs, ranks)
    found = coded.select("doc_id", "ids", bpe.decode(spark, "ids", ranks).alias("back")).collect()
    assert sorted((r.doc_id, r.ids, bytes(r.back)) for r in found) == sorted(
        (i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows
    )
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_digests(spark, tmp_path, ranks, library):
    spark.createDataFrame([(1, "ab cd"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = bpe.encoded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = library.encode_ordinary("ab cd")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert tuple(one) == (1, len(ids), sha(",".join(map(str, ids)).encode()), sha(b"ab cd"))
    assert tuple(two) == (2, 0, sha(b""), sha(b""))
