"""End-to-end jobs: write from text files, read the output back, refuse to overwrite."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from sample_capture import LINES

from warbler.plans import jobs
from warbler.sources.files import read_lines


def _write_text(folder: Path, name: str, lines: list[str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def _read_output(path: str) -> list[str]:
    lines = []
    for part in sorted(Path(path).glob("part-*")):
        lines.extend(part.read_text(encoding="utf-8").split("\n")[:-1])
    return lines


@pytest.fixture()
def capture_files(scratch):
    half = len(LINES) // 2
    _write_text(scratch / "in", "a.jsonl", LINES[:half])
    _write_text(scratch / "in", "b.jsonl", LINES[half:])
    return scratch


def test_language_filter_job_writes_export_keys_and_refuses_overwrite(spark, capture_files):
    out = str(capture_files / "out")
    report = jobs.language_filter_job(spark, "es", out, [str(capture_files / "in")])
    assert report.elapsed_seconds >= 0
    objects = [json.loads(line) for line in _read_output(out)]
    assert sorted(o["tweetId"] for o in objects) == sorted(
        [995397243426541569, 2, 4, 4, 9, 10, 11]
    )
    assert list(objects[0]) == ["tweetId", "text", "userId", "userName", "language", "timestampMs"]
    with pytest.raises(AnalysisException):
        jobs.language_filter_job(spark, "es", out, [str(capture_files / "in")])


def test_language_filter_job_reads_globs_and_several_paths(spark, capture_files):
    one = str(capture_files / "glob")
    jobs.language_filter_job(spark, "es", one, [str(capture_files / "in" / "*.jsonl")])
    two = str(capture_files / "paths")
    jobs.language_filter_job(
        spark, "es", two, [str(capture_files / "in" / "a.jsonl"), str(capture_files / "in" / "b.jsonl")]
    )
    assert Counter(_read_output(one)) == Counter(_read_output(two))


def test_html_safe_export(spark, capture_files):
    out = str(capture_files / "html")
    jobs.language_filter_job(spark, "en", out, [str(capture_files / "in")], html_safe=True)
    assert _read_output(out) == [
        '{"tweetId":3,"text":"Rock \\u0026 roll\\u0027s \\u003c3 a\\u003db","userId":3,'
        '"userName":"u3","language":"en","timestampMs":3}'
    ]


def test_top_bigrams_job_writes_ranked_tuples(spark, capture_files):
    out = str(capture_files / "bigrams")
    jobs.top_bigrams_job(spark, "es", out, [str(capture_files / "in")])
    lines = _read_output(out)
    assert len(list(Path(out).glob("part-*"))) == 1
    assert lines[0] == "(2,hola mundo)"
    assert lines[1:] == [
        f"(1,{b})"
        for b in sorted(
            ["co abc", "final hola", "https t", "la canción", "mundo hola", "mundo https", "t co", "¡hola mundo"]
        )
    ]


def test_most_retweeted_job_writes_nested_tuples(spark, capture_files):
    out = str(capture_files / "rt")
    jobs.most_retweeted_job(spark, out, [str(capture_files / "in")])
    assert sorted(_read_output(out)) == ["(10,(100,2))", "(20,(200,1))"]


def test_word_count_job_counts_and_reports_vocabulary(spark, scratch):
    # Made-up text lines with doubled, leading and trailing spaces and tabs.
    text = _write_text(scratch / "text", "t.txt", ["The cat  the", " cat, ", "", "   ", "a\tb \tCAT", "ÑU \t"])
    out = str(scratch / "wc")
    report = jobs.word_count_job(spark, [text], out)
    assert report.distinct_words == 6
    assert Counter(_read_output(out)) == Counter(
        ["(,4)", "(the,2)", "(cat,2)", "(cat,,1)", "(a\tb,1)", "(ñu,1)"]
    )


def test_requested_languages_job_writes_one_folder_per_tag(spark, capture_files):
    tags = spark.createDataFrame(
        [("es", "Spanish", True), ("en", "English", True), ("ca", "Catalan", False)],
        "lang string, lang_name string, requested boolean",
    )
    out = str(capture_files / "requested")
    jobs.requested_languages_job(spark, tags, out, [str(capture_files / "in")])
    folders = sorted(p.name for p in Path(out).iterdir() if p.is_dir())
    assert folders == ["tag=en", "tag=es"]
    es = [json.loads(x) for x in _read_output(str(Path(out) / "tag=es"))]
    assert {o["language"] for o in es} == {"es"} and len(es) == 7


def test_read_lines_keeps_blank_lines(spark, capture_files):
    assert read_lines(spark, str(capture_files / "in")).count() == len(LINES)


def test_ingest_job_writes_a_language_partitioned_table(spark, capture_files):
    from warbler.operators import tweets as W

    out = str(capture_files / "tweets_ext")
    jobs.ingest_job(spark, out, [str(capture_files / "in")], extended=True)
    written = spark.read.parquet(out).select(*W.TWEET_EXT_COLUMNS)
    expected = W.ingest_tweets_ext(read_lines(spark, str(capture_files / "in")))
    assert Counter(tuple(r) for r in written.collect()) == Counter(
        tuple(r) for r in expected.collect()
    )
    assert sorted(p.name for p in Path(out).iterdir() if p.is_dir()) == [
        "tag=ES",
        "tag=ca",
        "tag=en",
        "tag=es",
    ]


def test_quarantine_job_writes_rejected_lines_with_their_file(spark, capture_files):
    out = str(capture_files / "quarantine")
    jobs.quarantine_job(spark, out, [str(capture_files / "in")])
    rows = spark.read.parquet(out).collect()
    assert Counter(r.value for r in rows) == Counter(LINES[12:])
    assert all(r.file_name.endswith((".jsonl")) for r in rows)
