"""Encodings and token counts against the tokenizers library."""

import os
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from bolspark.llm import bpe, token_counts

ODD = ["", " ", "Hello, WORLD's  end\n\n", "naïve Straße İΣ", "x<|endoftext|> y <|endof", "a  b \n c", "日本語 🙂!!", "aaaaaaaaa", "don't we'll 1234"]


def texts(seed=3, n=200):
    rng = random.Random(seed)
    letters = list("aAbeéçßΣ' \n\t.,!?<|>019日🙂") + ["<|endoftext|>", "'ll", "  ", "the", "ing"]
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(n)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_library(spark, name):
    library, rows = Tokenizer.from_file(path(name)), [(i, t, "x") for i, t in enumerate([*texts(), None])]
    got = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path(name)).collect()
    for r in got:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens, r.decoded) == (want, len(want), library.decode(want, skip_special_tokens=False))


def test_digests_of_the_report(spark, tmp_path):
    library, rows = Tokenizer.from_file(path("word_bpe_49k.json")), [(i, t) for i, t in enumerate([*ODD, None, "Long word " * 50_000])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in bpe.encoding_report(spark, str(tmp_path)).collect():
        ids = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == sha256(decoded.encode()).hexdigest()


def test_bytes_come_back():
    codec = bpe.Bpe(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    assert [codec.decode(codec.encode(t)) for t in texts()] == texts()


def test_every_prefix():
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    counter = token_counts.PrefixCounter(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in texts(n=60):
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == want and counter.count(text) == want[-1]
        assert counter.fitting(text, 3) == max(k for k, n in enumerate(want) if n <= 3)


def test_count_tokens(spark):
    rows = spark.createDataFrame([(1, "Hello world"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.n_tokens for r in token_counts.count_tokens(rows, path("byte_bpe_50k.json")).collect()] == [2, 0, 0]
