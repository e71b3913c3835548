import random
import re

import pytest
from pyspark.sql import functions as F

from mulewatch.llm.fingerprint import PIECE_WORDS, compare_versions


def pieces(text: str) -> set[str]:
    found = set()
    for line in text.split("\n"):
        words = re.findall(r"[^\x20\x09-\x0D]+", line)
        gaps = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", line.strip(" \t\r\x0b\x0c"))
        found |= {"".join(gaps[i:i + PIECE_WORDS]).rstrip(" \t\r\x0b\x0c") for i in range(0, len(words), PIECE_WORDS)}
    return found


def likeness(a: str, b: str) -> float:
    a, b = pieces(a), pieces(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_direct_comparison(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice([f"w{rng.randint(0, 900)} "] * 9 + ["\n", "é😀\t"]) for _ in range(rng.randint(0, n)))
             for n in [5, 60, 400, 3000] * 12]
    texts += [None, "", "one", texts[3], "word " * 5000]
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in compare_versions(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert len(found) == len(rows)
    for k, (i, text) in enumerate(rows):
        own, other = text or "", rows[(k + 1) % len(rows)][1] or ""
        n = len(own) // 4
        edited = own[:len(own) - n] + other[:n]
        assert (found[i].n_chars, found[i].edited) == (len(own), edited)
        assert found[i].near_edited == pytest.approx(likeness(own, edited))
        assert found[i].near_next == pytest.approx(likeness(own, other))
    assert found[9].fingerprint == found[3 * (len(rows) - 2)].fingerprint


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 9, r.near_next) for r in compare_versions(docs).collect()) == [(1, 0), (1, 1), (2, 0), (9, 0)]
    assert compare_versions(docs.where(F.lit(False))).count() == 0
