"""Fingerprints of texts: a Merkle tree over paragraphs and sections.

Leaves are paragraphs.  A paragraph ends at a line break, and in running text after any word
whose hash is divisible by ``MEAN_WORDS``, so an edit moves no boundary far from it.  A
section ends after a paragraph whose hash is divisible by ``MEAN_PARAGRAPHS``.  Sections are
hashed from their paragraphs and the root from the sections: equal roots mean equal texts,
and where roots differ, the branches that differ lead to the edits.

A fingerprint is written as ``root/section:paragraph.paragraph/section:paragraph``, in
hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from busflow.llm.keys import once

MEAN_WORDS = 16
MEAN_PARAGRAPHS = 8
DIGITS = 8


def _grouped(items: Column, ends_here, hash_of) -> Column:
    """Hashes of the runs of ``items`` that end where ``ends_here`` (item, position) holds, and the runs."""
    last = F.size(items) - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | ends_here(F.get(items, i)))

    def runs(ends: Column) -> Column:
        start = lambda at: F.when(at == 0, 0).otherwise(F.get(ends, at - 1) + 1)
        return F.transform(ends, lambda end, at: hash_of(F.slice(items, start(at) + 1, end - start(at) + 1)))

    return once(ends, runs)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one."""
    words = F.split(F.coalesce(text, F.lit("")), r"(?<=[ \n])")
    digits = lambda number: F.right(F.lpad(F.hex(number), 16, "0"), F.lit(DIGITS))
    ends_paragraph = lambda word: F.endswith(word, F.lit("\n")) | (F.pmod(F.xxhash64(word), F.lit(MEAN_WORDS)) == 0)
    ends_section = lambda paragraph: F.pmod(paragraph, F.lit(MEAN_PARAGRAPHS)) == 0

    def tree(paragraphs: Column) -> Column:
        sections = _grouped(paragraphs, ends_section, lambda run: F.struct(
            F.xxhash64(run).alias("hash"), F.array_join(F.transform(run, digits), ".").alias("leaves")))
        # The root covers all bits of the paragraphs' hashes and the text's length.
        root = F.sha2(F.concat_ws(",", F.transform(paragraphs, lambda p: p.cast("string"))), 256)
        return F.lower(F.concat(F.left(root, F.lit(4 * DIGITS)), F.array_join(F.transform(
            sections, lambda s: F.concat(F.lit("/"), digits(s["hash"]), F.lit(":"), s["leaves"])), "")))

    return once(words, lambda w: once(_grouped(w, ends_paragraph, F.xxhash64), tree))


def paragraphs_of(fingerprint: Column) -> Column:
    """The hashes of a fingerprint's paragraphs, in order."""
    return F.regexp_extract_all(fingerprint, F.lit(r"[:.]([0-9a-f]+)"), F.lit(1))


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct paragraphs that two fingerprints have in common, from 0 to 1."""
    common = lambda p, q: F.size(F.array_intersect(p, q)) / F.size(F.array_union(p, q))
    return F.when(a == b, 1.0).otherwise(once(paragraphs_of(a), lambda p: once(paragraphs_of(b), lambda q: common(p, q))))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Positions of the paragraphs of ``a`` that ``b`` lacks: none if the roots are equal."""
    found = once(paragraphs_of(b), lambda others: once(paragraphs_of(a), lambda own: F.filter(
        F.sequence(F.lit(0), F.size(own) - 1), lambda i: ~F.array_contains(others, F.get(own, i)))))
    return F.when(F.substring_index(a, "/", 1) == F.substring_index(b, "/", 1), F.array().cast("array<int>")).otherwise(found)
