import random

import pytest

from mulewatch.llm import repeats
from mulewatch.llm.repeated_bytes import blind_trie, remove_repeated_bytes
from mulewatch.llm.repeated_words import remove_repeated_words


def corpus(seed: int) -> list[tuple[int | None, str | None, str]]:
    """Made-up texts with shared passages, periodic parts, copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}é"[:rng.randint(2, 5)] for i in range(60)]
    passages = [[rng.choice(words) for _ in range(rng.randint(8, 40))] for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(parts))
            parts[at:at] = rng.choice(passages)
        if i % 17 == 0:
            parts += ["ab", "c"] * 40
        rows.append((i, rng.choice(" \n\t").join(parts), "x"))
    rows += [(120, None, "x"), (121, "", "x"), (122, rows[5][1], "x"), (7, rows[7][1], "x"), (None, rows[9][1], "x")]
    rng.shuffle(rows)
    return rows


def order(row):
    return (row[0] is None, row[0] or 0)


def brute_words(rows, size):
    seen, out = {}, []
    texts = [(order(r), (r[1] or "").split()) for r in rows]
    for place, words in texts:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            seen[key] = min(seen.get(key, place), place)
    for (place, words), row in zip(texts, rows):
        late = {j for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] < place for j in range(i, i + size)}
        out.append((row[0], " ".join(w for j, w in enumerate(words) if j not in late), len(words), len(late)))
    return sorted(out, key=str)


def brute_bytes(rows, size):
    seen, out = {}, []
    texts = [(order(r), (r[1] or "").encode()) for r in rows]
    for place, text in texts:
        for i in range(len(text) - size + 1):
            key = text[i:i + size]
            seen[key] = min(seen.get(key, (place, i)), (place, i))
    for (place, text), row in zip(texts, rows):
        late = {j for i in range(len(text) - size + 1) if seen[text[i:i + size]] < (place, i) for j in range(i, i + size)}
        spans = sum(j - 1 not in late for j in late)
        out.append((row[0], bytes(b for j, b in enumerate(text) if j not in late), len(text), len(late), spans))
    return sorted(out, key=str)


@pytest.mark.parametrize("hot", [repeats.HOT, 5])
def test_words_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    monkeypatch.setattr(repeats, "BUCKET_ROWS", 50)
    rows = corpus(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    assert sorted(map(tuple, remove_repeated_words(docs).collect()), key=str) == brute_words(rows, 13)


@pytest.mark.parametrize("hot", [repeats.HOT, 5])
def test_bytes_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    rows = corpus(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    found = sorted(((r[0], bytes(r[1]), *r[2:]) for r in remove_repeated_bytes(docs).collect()), key=str)
    assert found == brute_bytes(rows, 100)


def test_empty_table_and_long_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(none).count() == remove_repeated_bytes(none).count() == 0
    long = " ".join(str(i) for i in range(60_000))
    docs = spark.createDataFrame([(1, long), (2, "x " + long)], "doc_id long, text string")
    assert [(r.n_words, r.n_removed) for r in remove_repeated_words(docs).orderBy("doc_id").collect()] == [
        (60_000, 0), (60_001, 60_000)]


def test_blind_trie_groups_equal_strings():
    rng = random.Random(0)
    strings = [bytes(rng.choice(b"\0a") for _ in range(5)) for _ in range(200)]
    assert blind_trie(strings) == [strings.index(s) for s in strings]
