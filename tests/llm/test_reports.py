"""The corpus reports over a small stored table, column by column against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from warbler.llm import byte_bpe, fingerprints, licenses, line_dedup, mixing, quality, repeated_passages, token_files

#: A large source, small ones that reach their limit one after the other, and a null one.
SOURCES = [*["a"] * 40, "b", "b", "c", *["d"] * 6, None, None]


def _texts() -> list[str | None]:
    """Made-up prose with license phrases, shared lines and passages, and odd texts."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abdeéñ漢", k=rng.randint(1, 7))) for _ in range(200)]
    words += ["MIT", "license", "License", "apache", "general", "public", "mit-license", "x"] * 4
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, line = prose(40), "\tA line that RECURS in several texts "
    texts: list[str | None] = [None, "", "\n\n", "🎉", "General  PUBLIC\nlicense", "mit licenses"]
    while len(texts) < len(SOURCES) - 2:
        texts.append("\n".join([prose(rng.randint(1, 80)), rng.choice([line, line.lower(), "short", shared]), prose(9)]))
    return [*texts, texts[-1], texts[-1]]


TEXTS = {5 * i - 20: text for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", source, len(text or "")) for (i, text), source in zip(TEXTS.items(), SOURCES, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(3).write.parquet(folder + "/documents.parquet")
    labels = [(i, int(len(text or "") > 60)) for i, text in TEXTS.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(folder + "/labels.parquet")
    return folder


def _rows(report) -> dict:
    rows = report.collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    return {r.doc_id: r for r in rows}


def _sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_mix_targets_stop_at_three_epochs(spark, data_dir):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in TEXTS.items()}
    held: dict = {}
    for i, source in zip(TEXTS, SOURCES, strict=True):
        held[source] = held.get(source, 0) + size[i]
    weights = {s: 1 + k % 3 for k, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    target: dict = {}
    while True:
        open_ones = {s: w for s, w in weights.items() if s not in target}
        left = Fraction(sum(held.values()) - sum(target.values()))
        share = {s: left * w / sum(open_ones.values()) for s, w in open_ones.items()}
        above = {s: Fraction(3 * held[s]) for s in share if share[s] > 3 * held[s]}
        if not above:
            break
        target |= above
    assert len(target) >= 2, "the rows should make sources reach their limit"
    target |= share
    got = _rows(mixing.source_mix(spark, data_dir))
    taken = dict.fromkeys(held, 0)
    for i, source in zip(TEXTS, SOURCES, strict=True):
        row = got[i]
        assert (row["size"], row.source_size) == (size[i], held[source])
        assert row.target == pytest.approx(float(target[source]), rel=1e-9)
        assert row.taken in {n * size[i] for n in range(4)}
        taken[source] += row.taken
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in held)


def test_fingerprint_report_edits_texts_with_the_next_document(spark, data_dir):
    got = _rows(fingerprints.fingerprint_report(spark, data_dir))
    ids = sorted(TEXTS, reverse=True)
    by_text: dict = {}
    for i, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, other = TEXTS[i] or "", TEXTS[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), _sha256(edited))
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        assert edited != text or (got[i].near_edited == 1 and got[i].fingerprint == got[i].edited_fingerprint)
        assert other != text or got[i].near_next == 1
        by_text.setdefault(text, set()).add(got[i].fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_license_phrases_match_word_by_word(spark, data_dir):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    got = _rows(licenses.license_report(spark, data_dir))
    found = 0
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k : k + len(p)]) == p]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        row = got[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        found += len(places)
    assert found > 5


def test_quality_report_holds_out_a_fifth_and_never_reads_its_labels(spark, data_dir, tmp_path):
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in TEXTS}
    got = _rows(quality.quality_report(spark, data_dir))
    assert {i: r.held_out for i, r in got.items()} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())
    turned = [(i, int((len(text or "") > 60) != held_out[i])) for i, text in TEXTS.items()]
    spark.createDataFrame(turned, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(data_dir + "/documents.parquet").write.parquet(str(tmp_path / "documents.parquet"))
    again = _rows(quality.quality_report(spark, str(tmp_path)))
    assert all(again[i].score == pytest.approx(got[i].score, abs=1e-6) for i in TEXTS)


def test_line_and_passage_reports_give_digests_of_what_is_left(spark, data_dir):
    lines = _rows(line_dedup.repeated_line_report(spark, data_dir))
    passages = _rows(repeated_passages.passage_report(spark, data_dir))
    first: dict = {}
    seen: set = set()
    for i in sorted(TEXTS):
        own, kept = (TEXTS[i] or "").split("\n"), []
        for line in own:
            key = _lower(line.strip(" \t\n\x0b\f\r"))
            if len(key) < 10 or first.setdefault(key, i) == i:
                kept.append(line)
        assert (lines[i].n_lines, lines[i].n_dropped) == (len(own), len(own) - len(kept))
        assert lines[i].kept_sha256 == _sha256("\n".join(kept))
        data = (TEXTS[i] or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, window in enumerate(windows) if window in seen for q in range(p, p + 50)}
        seen.update(windows)
        assert (passages[i].n_bytes, passages[i].n_removed) == (len(data), len(gone))
        assert passages[i].kept_sha256 == _sha256(bytes(c for q, c in enumerate(data) if q not in gone))


def test_token_reports_give_digests_of_ids(spark, data_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE))
    round_trip = _rows(byte_bpe.token_round_trip(spark, data_dir))
    files = _rows(token_files.token_file_index(spark, data_dir))
    start = 0
    for i in sorted(TEXTS):
        ids = np.array(library.encode(TEXTS[i] or "", add_special_tokens=False).ids, "<u4")
        assert (round_trip[i].n_tokens, round_trip[i].ids_sha256) == (len(ids), _sha256(ids.tobytes()))
        assert round_trip[i].decoded_sha256 == _sha256(TEXTS[i] or "")
        ended = np.append(ids, 2).astype("<u4")
        assert (files[i].start, files[i].n_tokens, files[i].ids_crc32) == (start, len(ended), zlib.crc32(ended.tobytes()))
        start += len(ended)
