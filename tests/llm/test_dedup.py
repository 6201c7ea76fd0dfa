"""Near-duplicate groups and passage removal, on small texts made up for these tests."""

import random
import re

from busflow.llm.line_dedup import remove_repeated_chunks
from busflow.llm.near_dedup import link_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key string"


def invented_texts() -> list[tuple]:
    """Random texts, edited copies of some, exact copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.randint(30, 120))] for _ in range(25)]
    texts = [" ".join(b) for b in bases]
    for base in bases[:12]:
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, "   ", "one", "One", "two words", "two  WORDS", "İ é", texts[0].upper()]
    rng.shuffle(texts)
    return [(i * 3, t, None, "clash") for i, t in enumerate(texts)]


def expected_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rows = invented_texts()
    found = link_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_and_repeated_rows(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c d e f", None, None)] * 2 + [(None, "a b c d e f", None, None), (None, None, None, None)]
    found = link_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]


PASSAGE = " ".join(f"shared{i}" for i in range(60))


def test_shared_passage_stays_once(spark):
    rows = [(i, f"own line {i} a\n{PASSAGE}\nown line {i} b", "en", "x") for i in range(5)]
    rows += [(10, "short\nlines stay", None, None), (11, None, None, None), (12, "", None, None), (13, PASSAGE, None, None)]
    found = {r.row.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert found[0].text == rows[0][1] and found[0].removed == []
    for i in range(1, 5):
        assert found[i].text == f"own line {i} a\nown line {i} b" and found[i].removed == [PASSAGE]
    assert found[10].text == "short\nlines stay" and found[11].text is None and found[12].text == ""
    assert found[13].text == "" and found[13].removed_lines == 1 and found[13].row.key is None


def test_passage_of_short_lines_is_found_inside_other_text(spark):
    lines = "\n".join(f"shared line {i} of many" for i in range(40))
    rows = [(i, f"start {i}\nnext {i}\n{lines}\nend {i}", None, None) for i in range(2)]
    second = [r for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect() if r.row.doc_id == 1][0]
    assert second.removed_lines >= 25
    assert "start 1" in second.text and "end 1" in second.text


def cleaned(spark, texts: list[str]) -> list:
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    found = {r.row.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [found[i] for i in range(len(texts))]


def test_passage_inside_a_longer_line_is_removed(spark):
    for_one = [" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "green", "blue", "grey")]
    first, second = cleaned(spark, [f"{for_one[0]} {PASSAGE} {for_one[1]}", f"{for_one[2]} {PASSAGE} {for_one[3]}\nlast line"])
    assert first.removed == [] and PASSAGE in first.text
    assert second.removed == [PASSAGE] and second.text == f"{for_one[2]} {for_one[3]}\nlast line"


def test_passages_of_few_short_lines_are_removed_whole(spark):
    around = lambda name, lines: "\n".join([f"{name} begins here", *lines, f"{name} ends here"])
    passages = [[f"line {i} of {n} " + " ".join(f"w{n}x{i}x{j}" for j in range(8)) for i in range(n)] for n in (5, 8, 10)]
    texts = [around(f"{name}{len(p)}", p) for name in ("first", "second") for p in passages]
    found = cleaned(spark, texts)
    for p, first, second in zip(passages, found[:3], found[3:]):
        assert first.removed == [] and second.removed == ["\n".join(p)] and second.removed_lines == len(p)
        assert second.text == around(f"second{len(p)}", [])


def test_exact_copy_leaves_nothing(spark):
    long_text = f"Lone title\n{PASSAGE}\nlone line\n{PASSAGE[::-1]}\nThe end\n"
    texts = [long_text, "Short title\n\nA few words."]
    found = cleaned(spark, texts * 2)
    assert [r.text for r in found[:2]] == texts and [r.removed for r in found[:2]] == [[], []]
    assert [r.text for r in found[2:]] == ["", ""] and [r.removed for r in found[2:]] == [[t.strip()] for t in texts]
