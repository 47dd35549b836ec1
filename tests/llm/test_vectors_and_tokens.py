"""Vector links, cuckoo filters, byte-level BPE and coded token files."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from warbler.llm import byte_bpe, embedding_duplicates, range_coder, text_arrays, token_files
from warbler.llm.cuckoo import CuckooFilter

TEXTS = [None, "", "It's a test,  isn't it?\n\n  Yes", "é漢字🎉 " * 20, "x" * 3000, "<|endoftext|> is text", "a b a b a b"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(50 - i, text, 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(3)


@pytest.mark.parametrize("cell", [1024, 8])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_duplicates, "CELL_VECTORS", cell)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16)).astype("f4")
    near = np.repeat(base[:20], 6, axis=0) + rng.normal(size=(120, 16)).astype("f4") * 0.25
    vectors = [*base.tolist(), *near.tolist(), *base[:3].tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(7 * i, v) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = np.array([*base, *near, *base[:3]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    first = np.arange(len(unit))
    for _ in unit:
        first = np.array([first[row].min() for row in links])
    for i, row in enumerate(links):
        assert (got[7 * i].n_links, got[7 * i].component_id) == (row.sum() - 1, 7 * first[i])
    assert all(got[7 * i].n_links == 0 and got[7 * i].kept for i in range(len(unit), len(rows)))


def test_vector_links_are_complete_in_a_large_group(spark, monkeypatch):
    """Over a million pairs lie close to the threshold."""
    monkeypatch.setattr(embedding_duplicates, "CELL_VECTORS", 64)
    rng = np.random.default_rng(2)
    vectors = (np.full(64, 1.0) + rng.normal(size=(1500, 64)) * 0.22).astype("f4")
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r.n_links for r in embedding_duplicates.near_duplicate_vectors(table).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [got[i] for i in range(1500)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_cuckoo_filter_keeps_what_was_added():
    keys = [uuid.UUID(int=random.Random(i).getrandbits(128)).bytes for i in range(3000)]
    built = CuckooFilter.for_keys(3000)
    assert built.add(keys[:2500])
    built.discard(keys[:500])
    again = CuckooFilter.from_bytes(built.to_bytes())
    assert all(key in again for key in keys[500:2500])
    assert sum(key in again for key in keys[2500:] + keys[:500]) < 10


def test_bpe_equals_the_library_and_decodes(spark, docs):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    bpe = byte_bpe.ByteBPE.from_file(_file(byte_bpe.VOCABULARY_FILE))
    encoded = byte_bpe.encode_documents(docs, bpe)
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_documents(encoded, bpe).collect()}
    for row in encoded.collect():
        text = TEXTS[50 - row.doc_id] or ""
        assert row.token_ids == library.encode(text, add_special_tokens=False).ids
        assert decoded[row.doc_id] == text.encode()


@pytest.mark.parametrize("n", [0, 1, 2048, 5000])
def test_coded_blocks_decode_alone(n):
    ids = np.random.default_rng(n).integers(0, range_coder.MAX_ID, n).astype(np.uint32)
    ids[n // 2 :] = 7
    frequency = range_coder.frequencies(ids)
    payloads = range_coder.encode_blocks(ids, frequency)
    assert np.array_equal(range_coder.decode_blocks(payloads, frequency)[:n], ids)
    for i, payload in enumerate(payloads[:2]):
        own = ids[i * range_coder.BLOCK_TOKENS : (i + 1) * range_coder.BLOCK_TOKENS]
        assert np.array_equal(range_coder.decode_blocks([payload], frequency)[: len(own)], own)


@pytest.mark.parametrize("kinds", [1, 2, 300, 60_000])
def test_coded_blocks_hold_likely_and_rare_ids(kinds):
    """Long runs of one id with single others drive the coder to its narrowest intervals."""
    rng = np.random.default_rng(kinds)
    ids = np.where(rng.random(400_000) < 0.002, rng.integers(0, kinds, 400_000), 0).astype(np.uint32)
    ids[::2][:100_000] = rng.integers(0, kinds, 100_000)
    frequency = range_coder.frequencies(ids)
    payloads = range_coder.encode_blocks(ids, frequency)
    assert np.array_equal(range_coder.decode_blocks(payloads, frequency)[: len(ids)], ids)


def test_coded_blocks_are_smaller_than_deflated_ones(data_root):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet", columns=["text"])["text"].to_pylist()
    ids = np.concatenate([library.encode(text or "", add_special_tokens=False).ids for text in texts]).astype(np.uint32)
    frequency = range_coder.frequencies(ids)
    coded = sum(map(len, range_coder.encode_blocks(ids, frequency))) + len(zlib.compress(frequency.tobytes()))
    blocks = [ids[i : i + range_coder.BLOCK_TOKENS] for i in range(0, len(ids), range_coder.BLOCK_TOKENS)]
    assert coded < sum(len(zlib.compress(block.astype("<u2").tobytes())) for block in blocks)


def test_joined_pieces_are_encoded_as_the_library_encodes_texts():
    """Made-up texts with blanks, quotes and letters at the borders of pre-tokens."""
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "a", "É", "'s", "'", "don't", "12", "½", "漢", "🎉", "\x1c", "\x85", "\u3000", "!?", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.PieceTokenizer(file.read())
    for _ in range(2):
        (_, _, data, at), = text_arrays.slices(pa.array(texts))
        ids, bounds = tokenizer.encode(data, at)
        for text, i, j in zip(texts, bounds, bounds[1:], strict=False):
            assert ids[i:j].tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids


def _encoded(tokenizer, texts):
    (_, _, data, at), = text_arrays.slices(pa.array(texts))
    ids, bounds = tokenizer.encode(data, at)
    return [ids[i:j].tolist() for i, j in zip(bounds, bounds[1:], strict=False)]


def test_known_pieces_stay_right_when_old_ones_are_overwritten(monkeypatch):
    """Made-up words, more than the memory holds, of which many share a slot."""
    monkeypatch.setattr(token_files.PieceMemory, "SLOT_BITS", 7)
    monkeypatch.setattr(token_files.PieceMemory, "RING", 500)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 9))) for _ in range(400)]
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.PieceTokenizer(file.read())
    for n in [5, 20, 20, 60, 3, 900, 5] * 5:
        texts = [" ".join(rng.choices(words[: 2 * n], k=n)) for _ in range(3)]
        assert _encoded(tokenizer, texts) == [tokenizer.library.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_are_encoded_once_while_remembered():
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.PieceTokenizer(file.read())
    first = _encoded(tokenizer, ["some words, and others"])
    tokenizer.model = None
    assert _encoded(tokenizer, ["some words, and others"]) == first


@pytest.mark.parametrize("change", ["prefix", "lower"])
def test_tokenizers_that_change_texts_get_whole_texts(change):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    if change == "prefix":
        library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    else:
        library.normalizer = normalizers.Lowercase()
    texts = ["Some words", "", "others, İ and MORE"]
    got = _encoded(token_files.PieceTokenizer(library.to_str()), texts)
    assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_files_hold_all_documents_in_order(spark, docs, tmp_path):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    token_files.write_token_files(docs, _file("byte_bpe_50k.json"), str(tmp_path / "files"))
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for doc_id in sorted(rows):
        ids = [*library.encode(TEXTS[50 - doc_id] or "", add_special_tokens=False).ids, 2]
        assert rows[doc_id].start == start
        assert np.frombuffer(rows[doc_id].token_ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(docs.limit(0), _file("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_no_small_segment_is_left_at_the_end_of_a_part(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 100)
    texts = [" a" * n for n in [9] * 11 + [700, 300] + [9] * 24]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    token_files.write_token_files(table, _file("byte_bpe_50k.json"), str(tmp_path / "files"))
    segments = spark.read.parquet(str(tmp_path / "files")).orderBy("part", "segment").collect()
    assert [i for s in segments for i in s.doc_ids] == list(range(len(texts)))
    assert all(s.n_tokens >= 50 or s.segment == 0 for s in segments)
    # Without its last document and a small rest, a segment is not yet full.
    assert all(s.n_tokens - max(s.lengths) < 150 for s in segments)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    assert [len(r.token_ids) // 4 for r in rows] == [text.count(" ") + 1 for text in texts]
    assert [r.start for r in rows] == [sum(text.count(" ") + 1 for text in texts[:i]) for i in range(len(texts))]
