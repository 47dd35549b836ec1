"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from warbler.llm import (
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    text_arrays,
)

SCHEMA = "doc_id bigint, text string, source string, key string, component string, _terms string"
SPACE = " \t\n\x0b\f\r"


def _texts() -> list[str | None]:
    """Made-up texts: prose, copies, near copies, shared lines and passages, and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéñ漢", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    banner = "  A Banner LINE that many texts share\t"
    texts: list[str | None] = [None, "", " \n\t ", "x", "one two", "a" * 500, "\n" * 5, "🎉" * 60]
    texts += [prose(60) + "\n" + banner + "\n" + prose(5) for _ in range(12)]
    long = prose(400)
    texts += [long, long, long.upper()]
    for _ in range(12):
        parts = long.split(" ")
        for _ in range(rng.randint(1, 30)):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(" ".join(parts))
    texts += [prose(20) + long[200:420] + prose(20), "Released under the MIT License.", "the MIT--license\nand gnu general public license"]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {3 * i + 1: text for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["b", "a", None, "c"]
    rows = [(i, text, sources[i % 4], "k", "c", "t") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, k):
    sets = {i: _shingles(text, k) for i, text in texts.items()}
    first = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, k).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), first[i], first[i] == i) for i in texts
    }


def test_near_duplicates_join_when_the_largest_component_changes(spark):
    """Components of 10, 9 and 2 members that share bands. The only link to the first is far down its
    member's list in the second, which grows to the largest by the third."""
    fresh = iter(range(10**6, 10**9))

    def changed(numbers, start, n):
        return [*numbers[:start], *(next(fresh) for _ in range(n)), *numbers[start + n :]]

    middle = list(range(1000))
    close = [changed(middle, 40 * i, 40) for i in range(8)]
    apart = lambda n: [[next(fresh) for _ in range(1000)] for _ in range(n)]
    groups = [[changed(middle, 900, 100), *apart(9)], [middle, *close], [changed(close[0], 500, 100), *apart(1)]]
    rows = []
    for g, group in enumerate(groups):
        for i, numbers in enumerate(group):
            hashes = np.sort(text_arrays.mix(np.array(numbers, np.uint64)) >> np.uint64(12))
            signature = near_duplicates.registers(hashes, np.array([1000]))[0].tobytes()
            rows.append((bytes([g, i]), bytes([g, 0]), signature, hashes.astype(np.int64).tolist()))
    columns = "set_key binary, component binary, registers binary, shingles array<bigint>"
    table = spark.createDataFrame(rows, columns)
    components = table.select(F.col("set_key").alias("node"), "component")
    sets = table.drop("component")
    joined = near_duplicates._joined(near_duplicates._band_members(table), components, sets, 80)
    assert joined.select("component").distinct().count() == 1


@pytest.mark.parametrize("group", [100_000, 7])
def test_repeated_lines_go_and_come_back(spark, docs, texts, monkeypatch, group):
    """With groups of 7 keys and references, shards are many, grow and are cut into parts."""
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", group)
    monkeypatch.setattr(line_dedup, "PART_REFERENCES", group)
    monkeypatch.setattr(line_dedup, "COMMON_KEYS", 1 if group == 7 else 1000)

    def expected(ids):
        seen, out = {}, {}
        for i in sorted(ids):
            out[i] = []
            for line in (texts[i] or "").split("\n"):
                key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
                if len(key) < 10 or seen.setdefault(key, i) == i:
                    out[i].append(line)
        return out

    def kept(index, rows):
        return {r.doc_id: r.kept_lines for r in line_dedup.drop_repeated_lines(rows, index).collect()}

    index = line_dedup.LineIndex.empty(spark).with_documents(docs.where("doc_id < 40"))
    index = index.with_documents(docs.where("doc_id >= 40"))
    assert kept(index, docs) == expected(texts)
    gone = docs.where("doc_id between 20 and 30")
    assert kept(index.without_documents(gone), docs.join(gone, "doc_id", "left_anti")) == expected(
        [i for i in texts if not 20 <= i <= 30]
    )


def test_long_texts_lose_their_lines_quickly(spark):
    """Comparing each line with each lost one would take ten billion steps."""
    text = "\n".join(f"line number {i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nand one more line")], "doc_id bigint, text string")
    left = line_dedup.drop_repeated_lines(docs, line_dedup.LineIndex.empty(spark).with_documents(docs))
    sizes = {r.doc_id: (r.n, r.last) for r in left.select("doc_id", F.size("kept_lines").alias("n"), F.element_at("kept_lines", -1).alias("last")).collect()}
    assert sizes == {1: (100_000, "line number 99999"), 2: (1, "and one more line")}


def test_repeated_passages_match_every_window(docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in texts.items():
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen.update(windows)
        spans = sum(q - 1 not in gone for q in gone)
        expected[i] = (len(data), len(gone), spans, bytes(c for q, c in enumerate(data) if q not in gone))
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_mix_meets_targets(docs, texts):
    sized = mixing.sized_documents(docs)
    rows = mixing.with_repetitions(sized, mixing.plan_mix(sized, mixing.rotating_weights(sized))).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == size
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    weights = dict(zip(["a", "b", "c", None], [1, 2, 3, 1], strict=True))
    level = {s: own[0].target / weights[s] for s, own in by_source.items() if own[0].target < 3 * own[0].source_size - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(size.values()))
    for own in by_source.values():
        taken = sum(r["size"] * r.repetitions for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert max(r.repetitions for r in own) <= 3


def test_fingerprints_follow_the_terms(docs, texts):
    lexicon = fingerprints.build_lexicon(docs, 0.0, 0.5)
    rows = fingerprints.with_fingerprint(docs, "text", lexicon, "print")
    got = {r.doc_id: tuple(r.print) for r in rows.select("doc_id", "print").collect()}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", set()).add(got[i])
    assert all(len(prints) == 1 for prints in groups.values())
    following = {r.doc_id: r.next.text for r in fingerprints.with_successor(docs, ["text"]).collect()}
    ids = sorted(texts, reverse=True)
    assert following == {i: texts[j] for i, j in zip(ids, [*ids[1:], ids[0]], strict=True)}


def test_fingerprints_of_a_large_group_of_near_copies_are_alike(spark):
    """A third of the texts are made-up near copies that differ in one word each."""
    shared = [f"shared{i}" for i in range(120)]
    copies = [" ".join([*shared[:i], f"slip{i}", *shared[i + 1 :]]) for i in range(40)]
    others = [" ".join(f"other{i}x{j}" for j in range(50)) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(copies + others)), "doc_id bigint, text string")
    lexicon = fingerprints.build_lexicon(docs, least=0.02)
    rows = fingerprints.with_fingerprint(docs, "text", lexicon, "own")
    rows = fingerprints.with_successor(rows, ["own"]).select("doc_id", "own", F.col("next.own").alias("other"))
    like = {r[0]: r[1] for r in rows.select("doc_id", fingerprints.likeness("own", "other")).collect()}
    assert all(like[i] >= 0.5 for i in range(1, 40))
    assert all(like[i] == 0 for i in range(41, 120))


def test_license_phrases_and_notices(docs, texts):
    got = {texts[r.doc_id]: r for r in licenses.scan_licenses(docs).collect()}
    assert got["Released under the MIT License."].labels == "mit"
    both = got["the MIT--license\nand gnu general public license"]
    assert (both.n_words, both.n_base, both.first_word, both.last_word, both.base_labels) == (8, 2, 1, 5, "gpl,mit")
    assert (got[None].n_words, got[None].labels, got[None].score, got[None].first_word) == (0, "", 0.0, None)


def test_wrapped_and_short_license_notices(spark):
    """Usual headers of source files, in made-up texts."""
    cases = {
        "x\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted": ("bsd", [1]),
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ("mpl", [0]),
        "Some text.\n\nAll rights reserved.": ("proprietary", [2]),
        "Released under the Apache License": ("apache", []),
        "Released under the MIT License.\nReleased under the MIT License.": ("mit", [0, 1]),
        "Released under the": ("", []),
        "MIT License": ("mit", []),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: (r.labels, [n.line for n in r.notices]) for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_quality_separates_held_out_texts(spark):
    """The texts are made up: prose against shouting."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randint(2, 8)))
    rows = [(i, " ".join(word() if i % 3 else word().upper() + "!!" for _ in range(40))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5, None)], "doc_id bigint, quality int")
    scored = quality.with_score(docs, quality.fit(docs, labels)).withColumn("held_out", quality.held_out()).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= quality.THRESHOLD) == (r.doc_id % 3 > 0) for r in scored if r.held_out and r.doc_id < 600)
    assert scored[-1].score == scored[-2].score


def test_empty_tables_give_empty_results(spark, empty):
    sized = mixing.sized_documents(empty)
    results = [
        near_duplicates.near_duplicates(empty),
        line_dedup.drop_repeated_lines(empty, line_dedup.LineIndex.empty(spark).with_documents(empty)),
        repeated_passages.drop_repeated_passages(empty),
        mixing.with_repetitions(sized, mixing.plan_mix(sized, mixing.rotating_weights(sized))),
        fingerprints.with_successor(fingerprints.with_fingerprint(empty, "text", fingerprints.build_lexicon(empty), "p"), ["p"]),
        licenses.scan_licenses(empty),
        quality.with_score(empty, quality.fit(empty, spark.createDataFrame([], "doc_id bigint, quality int"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_without_id_pass_through(spark):
    same = "the very same text with enough words in it to be a copy of the other one"
    rows = [(None, same), (None, None), (4, same), (4, same)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    near = near_duplicates.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, near), key=str) == sorted([(None, 4, False), (None, None, True), (4, 4, True), (4, 4, True)], key=str)
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.LineIndex.empty(spark).with_documents(docs))
    assert kept.where(F.size("kept_lines") == 1).count() == 4
    assert repeated_passages.drop_repeated_passages(docs).agg(F.sum("n_removed")).first()[0] == 0
    assert hashlib.sha256(same.encode()).hexdigest() in {
        r[0] for r in repeated_passages.drop_repeated_passages(docs).select(F.sha2("kept", 256)).collect()
    }
