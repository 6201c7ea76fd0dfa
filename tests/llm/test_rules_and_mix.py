"""Address rules, source mixing, fingerprints and quality rules, on rows made up for these tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from busflow.llm import fingerprints, mixing, url_rules
from busflow.llm.line_quality import LineField, judge, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_url_verdicts_equal_plain_rules(spark):
    hosts = ["com", "a.com", "example.com", "www.example.com", "x.WWW.example.com", "notexample.com", "b.net", "net", "c.org", "", "com:80"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/fr/", "/en", "/fr/x#y", "/es/", "?x=/", "/EN/")]
    urls += [None, "", "no scheme", "://com/", "http://a.com/://b.net/fr/", urls[3]]
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row in url_rules.judge_urls(pages, rules).collect():
        after = (row.row.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.DEFAULT_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best[1], best[2]), row.row.url


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["word"] * (i % 37)), None if i % 11 == 0 else f"s{i % 4}") for i in range(300)]
    rows += [(900, None, "s0"), (901, "a b", "s1"), (901, "a b", "s1"), (None, "c  d\n", "tiny")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(documents, ["source"]).collect()
    assert len(found) == len(rows)
    taken, targets, shards = Counter(), {}, Counter()
    for r in found:
        words = sum(p.words for p in r.pieces)
        assert words <= 2 * r.size
        taken[r.row.source] += words
        targets[r.row.source] = r.target
        for p in r.pieces:
            shards[p.shard] += p.words
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(r.size for r in found)) < 1
    assert max(shards.values()) - min(shards.values()) <= 6 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(documents.repartition(3), ["source"]).collect()
    assert Counter(map(str, again)) == Counter(map(str, found))


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, f"  a{i} b{i}\nc{i}\t d{i} " * 40, f"s{i % 3}") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = sum(p.words for r in mixing.mix_sources(documents, ["doc_id"]).collect() for p in r.pieces)
    texts = mixing.mixed_texts(documents).collect()
    assert sum(len(WORD.findall(r.text)) for r in texts) == planned
    assert all(r.text in rows[r.doc_id][1] for r in texts)
    assert mixing.mixed_texts(documents.limit(0)).count() == 0


def test_hypergeometric_follows_its_distribution(spark):
    chance = (F.col("id") + 0.5) / 4000
    draws = spark.range(4000).select(mixing.hypergeometric(F.lit(30.0), F.lit(50.0), F.lit(20.0), chance).alias("k")).toPandas().k
    assert abs(draws.mean() - 7.5) < 0.02
    assert abs(draws.var() - 20 * 3 / 8 * 5 / 8 * 60 / 79) < 0.05


def test_fingerprints_follow_edits(spark):
    text = "".join(f"word{i} " + ("\n" if i % 30 == 29 else "") for i in range(900))
    edited = text.replace("word450 ", "other ")
    rows = [("same", text, text), ("edit", text, edited), ("other", text, text[::-1]), ("empty", "", None), ("one", "x", "")]
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    prints = spark.createDataFrame(rows, "name string, a string, b string").select("name", a.alias("a"), b.alias("b"))
    found = {r.name: r for r in prints.select(
        "*", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("edits")).collect()}
    assert found["same"].a == found["same"].b and found["same"].near == 1 and found["same"].edits == []
    assert 0.9 < found["edit"].near < 1 and 1 <= len(found["edit"].edits) <= 2
    assert found["other"].near < 0.1
    assert found["empty"].near == 1 and found["one"].near == 0


def test_counts_of_a_text():
    texts = ["a b c a b c\n\nx #$\nx #$\n", None, "", "é " * 60, "one two three one two"]
    counts, lines = measure(pa.array(texts))
    assert counts["n_words"].tolist() == [10, 0, 0, 60, 5]
    assert counts["word_chars"].tolist() == [12, 0, 0, 60, 17]
    assert counts["n_symbols"].tolist() == [4, 0, 0, 0, 0]
    assert counts["n_dup_lines"].tolist() == [1, 0, 0, 0, 0]
    assert counts["n_repeat_words"].tolist() == [6, 0, 0, 60, 0]
    assert np.diff(lines.bounds).tolist() == [5, 1, 1, 1, 1]


def test_line_field_learns_and_decodes():
    good = "\n".join(" ".join(f"word{i * 9 + k}" for k in range(9)) + "." for i in range(12))
    junk = "\n".join(f"### BUY{i} $$$ | NOW{i} | %%% {i} &&&" for i in range(12))
    counts, lines = measure(pa.array([good, junk] * 10))
    field = LineField.fit(lines, np.repeat([1, 0] * 10, np.diff(lines.bounds)))
    verdicts = judge(pa.array([good, junk, good + "\n" + junk, None]), field).to_pylist()
    assert [v["kept"] for v in verdicts][:2] == [True, False] and not verdicts[3]["kept"]
    assert 0.3 < verdicts[2]["content_share"] < 0.95


def test_best_line_sequence_equals_brute_force():
    rng = np.random.default_rng(3)
    _, lines = measure(pa.array(["a\nb #\nC\n\n1 2", "x", None]))
    field = LineField(rng.normal(size=(lines.features.shape[1], 2)), rng.normal(size=(2, 2)))
    found = field.decode(lines)
    for a, b in zip(lines.bounds[:-1], lines.bounds[1:]):
        states = lines.features[a:b] @ field.states
        paths = [[(m >> k) & 1 for k in range(b - a)] for m in range(1 << (b - a))]
        value = lambda p: sum(states[i, s] for i, s in enumerate(p)) + sum(field.moves[s, t] for s, t in zip(p, p[1:]))
        assert np.isclose(value(found[a:b].tolist()), max(map(value, paths)))
