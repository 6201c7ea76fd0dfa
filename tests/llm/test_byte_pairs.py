"""Byte-pair ids against the original library, on texts made up for these tests."""

import base64
import os
import random

import pyarrow as pa
import pytest

from busflow.llm import byte_pairs

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = ["", None, "'", "'s", "x's it're''s 'll'll", "  two  spaces ", "a\tb\n\n c\r\n", "<|endoftext|>", "日本 ١٢ é́ ß\x00", "\n"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def original(ranks):
    import tiktoken

    known = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("original", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def random_text(rng, size, letters=" '\n\tsrevldmtaZ1٣é日.! 　😀\x00"):
    return "".join(rng.choices(letters, k=size))


def test_ids_equal_those_of_the_original_library(ranks, original):
    rng = random.Random(1)
    texts = ODD_TEXTS + [random_text(rng, rng.randrange(40)) for _ in range(5000)]
    own = byte_pairs.BytePairs(ranks)
    ids = own.encode(pa.array(texts))
    assert ids.to_pylist() == [original.encode_ordinary(t or "") for t in texts]
    assert [own.decode(one.values.to_numpy()) for one in ids] == [(t or "").encode() for t in texts]


def test_a_run_of_white_space_of_any_length_is_one_pre_token(ranks):
    own = byte_pairs.BytePairs(ranks)
    text = " " * 1_500_000 + "x"
    assert own.decode(own.encode(pa.array([text]))[0].values.to_numpy()) == text.encode()


def test_long_texts_are_stitched_from_chunks(spark, ranks, original):
    rng = random.Random(2)
    size = byte_pairs.CHUNK_CHARS
    texts = [random_text(rng, size + extra) for extra in (1, 2, 3, 900, size, 3 * size + 17)]
    # Pre-tokens longer than the overlap, at a chunk's end and over whole chunks.
    texts += ["ab " * (size // 3 - 100) + "c" * 5000 + " d\n\n e" * size, "z" * (2 * size + 5) + " it's", "\n" * (size + 2000) + "x"]
    texts += [texts[0], "short", "", None]
    documents = spark.createDataFrame(
        [(i % 11 or None, t, "a", "b", "c") for i, t in enumerate(texts)], "doc_id long, text string, ids string, row string, key string")
    found = byte_pairs.byte_pair_ids(documents, ranks, ["doc_id", "text"])
    found = found.withColumn("back", byte_pairs.decoded(found, ranks)).collect()
    got = sorted((r["row"]["doc_id"] or 0, r["row"]["text"] or "", r["ids"]) for r in found)
    assert got == sorted((i % 11, t or "", original.encode_ordinary(t or "")) for i, t in enumerate(texts))
    assert all(bytes(r["back"]) == (r["row"]["text"] or "").encode() for r in found)


def test_parts_are_encoded_apart(spark):
    text = "some words in a long text, " * 6000
    parts = byte_pairs.stitched(spark.createDataFrame([(b"k", text)], "key binary, text string")).orderBy("part").collect()
    assert len(parts) == len(text) // byte_pairs.CHUNK_CHARS + 1
    assert "".join(p["text"] for p in parts) == text


def test_empty_table(spark, ranks):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.byte_pair_ids(documents, ranks, ["doc_id"]).collect() == []
