"""Token files, piece ids and text scores, on texts made up for these tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from busflow.llm import pieces, preference, token_files, toxicity

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")

ODD_TEXTS = ["", None, "  two  spaces ", "a\tb\n\n c\r\n", "日本  x ▁y", "<s> hi </s>", "   ", "é́ ß\x00z", "\n", "it's It'S  ΑΣ", "plain words, repeated words."]


def test_codes_give_any_token():
    rng = np.random.default_rng(1)
    ids = rng.choice([0, 1, 255, 256, 40_000, 70_000, 2**31], 3000).astype(np.uint32)
    levels = token_files.pack(ids)
    assert token_files.unpack(levels).tolist() == ids.tolist()
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert token_files.unpack(token_files.pack(ids[:1])).tolist() == ids[:1].tolist()


@needs_tokenizers
def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    content = open(os.path.join(FOLDER, "word_bpe_49k.json")).read()
    tokenizer = Tokenizer.from_str(content)
    documents = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, place int")
    token_files.write_token_files(documents, str(tmp_path / "ids"), content, end_id=1)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start = 0
    for row, text in zip(found, reversed(ODD_TEXTS), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@needs_tokenizers
def test_piece_ids_equal_those_of_the_original_library():
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    own = pieces.PieceEncoder(open(path, "rb").read())
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("aab cde  fé\n.;)\r") for _ in range(200)) for _ in range(200)]
    ids, same = own.encode_and_check(pa.array(texts))
    assert ids.to_pylist() == [original.encode(t or "") for t in texts]
    assert all(same.to_pylist())


def test_unigram_model_is_rebuilt():
    def field(number, value):
        return bytes([number << 3 | 2, len(value)]) + value

    def piece(text, score, kind=1):
        return field(1, field(1, text.encode()) + b"\x15" + np.float32(score).tobytes() + bytes([3 << 3, kind]))

    data = piece("<unk>", 0, 2) + piece("▁a", -1) + piece("b", -2) + piece("▁ab", -2.5) + piece("▁", -5) + field(2, bytes([3 << 3, 1]))
    own = pieces.PieceEncoder(data)
    assert own.encode(pa.array(["ab a", "  ab", "", None])).to_pylist() == [[3, 1], [3], [], []]


def labelled_texts(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Invented words; a text labelled 1 holds one of three marker words once."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    label = np.array([i % 2 for i in range(n)])
    texts = []
    for one in label:
        text = [rng.choice(words) for _ in range(rng.randint(5, 80))]
        if one:
            text[rng.randrange(len(text))] = rng.choice(["grumbo", "Flarn", "zwick"])
        texts.append(" ".join(text))
    return texts, label


def test_toxicity_is_learnt():
    texts, label = labelled_texts(900, 1)
    model = toxicity.TextConvolution.fit(pa.array(texts[:600]), label[:600])
    score = model.score(pa.array(texts[600:]))
    assert ((score >= 0.5) == label[600:]).mean() > 0.95
    empty = model.score(pa.array(["", None, " "]))
    assert len(set(empty.tolist())) == 1 and empty[0] < 0.5
    model.calibrate(pa.array(texts[600:]), label[600:], ["xx"] * 250 + [None] * 50)
    assert 0 < model.thresholds["xx"] < 1 and len(model.score(pa.array([], pa.string()))) == 0


def test_toxicity_knows_new_forms_of_a_stem():
    rng = np.random.default_rng(5)
    filler = lambda: " ".join(f"w{i}" for i in rng.integers(0, 300, 40))
    label = np.arange(400) % 2
    # "grumbel" is made up for this test; every text has another ending of it.
    texts = [filler() + f" grumbel{i}x " * int(toxic) + filler() for i, toxic in enumerate(label)]
    model = toxicity.TextConvolution.fit(pa.array(texts[:300]), label[:300])
    score = model.score(pa.array(texts[300:]))
    assert ((score >= 0.5) == label[300:]).mean() > 0.95
    few = toxicity.TextConvolution.fit(pa.array(texts[:100]), label[:100]).score(pa.array(texts[300:]))
    assert few[label[300:] == 0].mean() < 0.3 < few[label[300:] == 1].mean()
    model.weigh(0.5, 0.1)
    assert (model.score(pa.array(texts[300:])) < score).all()


def test_toxicity_is_learnt_from_every_text_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_OF_TASK", 300)
    texts, label = labelled_texts(900, 3)
    rows = [(i, " " * 20_000 + text, "xx") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(one)) for i, one in enumerate(label)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels, F.col("doc_id") < 600)
    score = model.score(pa.array(texts[600:]))
    assert ((score >= 0.5) == label[600:]).mean() > 0.95 and 0 < model.thresholds["xx"] < 1
    without = toxicity.fit_toxicity(documents, labels.where("toxic = 0"))
    assert set(without.thresholds.values()) == {0.5}


def test_preference_separates_poor_texts():
    good = [" ".join(f"word{i * j % 97}" for j in range(60)) + "." for i in range(1, 61)]
    poor = ["### $$$ BUY!! " * (i + 3) for i in range(60)]
    rows = preference.features(pa.array(good[:40] + poor[:40]))
    model = preference.Preference.fit(rows, np.array([1] * 40 + [0] * 40), 0.5)
    assert (model.score(pa.array(good[40:])) > 0.5).all() and (model.score(pa.array(poor[40:])) < 0.5).all()
    assert np.isfinite(model.score(pa.array([None, ""]))).all()


def test_preference_learns_from_every_labelled_text(spark):
    # Made-up texts: all poor ones are longer than 20,000 characters.
    good = [" ".join(f"word{i * j % 97}" for j in range(60)) + "." for i in range(1, 41)]
    poor = ["### $$$ BUY!! " * (i + 1500) for i in range(40)]
    documents = spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    model = preference.fit_preference(documents, labels)
    assert (model.score(pa.array(good)) > 0.5).all() and (model.score(pa.array(poor)) < 0.5).all()


@needs_tokenizers
def test_words_encoded_by_line_equal_words_encoded_alone():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    odd = ["Straße,", "İstanbul", "ΣΑΣ", "don't", "12a", "***", "áb", " ", "x y", "<|endoftext|>", "한국어.", "ᄒ", "ª", "a''", "ﬁn"]
    plain = [f"{a}{b}{end}" for a in ("Wo", "été", "ñan", "q") for b in ("rd", "lich", "zzz") for end in ("", ".", "***", "?!")]
    for words in (odd, plain, plain * 9 + odd + plain, [w for o in odd for w in (o, *plain)], []):
        assert encoder(words) == encoder._ids(words)
    assert encoder.by_line
