import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import bpe, packing, token_store
from shelfwise.llm.vocabulary import TextEncoder
from tests.llm.tables import ODD_TEXTS, documents, odd_documents

TEXTS = [
    *ODD_TEXTS,
    "aaaaaaa aaaaaaaaaaaa hahahahaha hend lowered",
    "x\ny\nz w\n\nlast",
    "a <|endoftext|>b c<|endoftext|> d <|startoftext|>",
    "a,b.c;d 12,5. www.x.com/y?z=1 12. x². end.",
]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def library(file):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(folder, name):
    import pyarrow as pa

    file = os.path.join(folder, name)
    ids, bounds = TextEncoder(file).encode(pa.array([t or "" for t in TEXTS]))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [ids_of(library(file), t) for t in TEXTS]


def test_guessed_tokens_equal_merged_ones(spark, folder):
    file = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = library(file)
    rows = bpe.decode(bpe.encode(documents(spark, TEXTS), file), file).collect()
    for row in rows:
        expected = ids_of(tokenizer, TEXTS[row["doc_id"]])
        assert row["ids"] == expected
        assert row["decoded"] == tokenizer.decode(expected, skip_special_tokens=False)
    odd = odd_documents(spark)
    assert bpe.encode(odd, file).count() == odd.count()
    assert bpe.decode(bpe.encode(odd.limit(0), file), file).count() == 0


def test_idle_processes_hold_no_words(spark, folder):
    file = os.path.join(folder, "word_bpe_49k.json")
    assert bpe.encode(documents(spark, TEXTS), file).count() == len(TEXTS)

    def held(batches):
        for batch in batches:
            words = sum(len(c.known._recent) + len(c.known._older) for c in bpe._CODECS.values())
            yield batch.from_arrays([[words] * batch.num_rows], ["words"])

    assert {r["words"] for r in spark.range(8).mapInArrow(held, "words long").collect()} == {0}


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.random.default_rng(3).integers(-(2**62), 2**62, 5000)
    hashed = token_store.PerfectHash.build(np.unique(keys))
    assert sorted(hashed.slots(np.unique(keys))) == list(range(len(np.unique(keys))))
    assert token_store.PerfectHash.build(np.empty(0, np.int64)).slots(keys).max() == -1


@pytest.mark.parametrize("shard", [4, 1000])
def test_store_finds_every_document(spark, folder, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(token_store, "SHARD_DOCUMENTS", shard)
    file = os.path.join(folder, "word_bpe_49k.json")
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(None, "no key", None, 1, None)], odd_documents(spark).schema))
    token_store.write_store(docs.repartition(3), str(tmp_path / "store"), file, end_id=2)
    asked = spark.createDataFrame([*[(i,) for i in range(-3, 40)], (5,), (None,)], "doc_id long")
    found = sorted(map(tuple, token_store.read_documents(spark, str(tmp_path / "store"), asked).collect()))
    expected, at = [], 0
    for i, text in [*enumerate(ODD_TEXTS), (len(ODD_TEXTS) - 1, ODD_TEXTS[-1])]:
        ids = np.array([*ids_of(library(file), text), 2], "<u4")
        expected.append((i, at, bytearray(ids.tobytes())))
        at += len(ids)
    assert found == expected


@pytest.mark.parametrize("per_range", [1, 100])
def test_shards_hold_equal_numbers_of_documents(spark, monkeypatch, per_range):
    monkeypatch.setattr(token_store, "SHARD_DOCUMENTS", 10)
    monkeypatch.setattr(token_store, "RANGE_SHARDS", per_range)
    keys = spark.range(0, 300, 3).orderBy(F.rand(1)).withColumnRenamed("id", "_key")
    assert token_store.shard_borders(keys).tolist() == list(range(27, 300, 30))
    assert len(token_store.shard_borders(keys.limit(0))) == 0


def test_pieces_and_packing(spark, folder):
    file = os.path.join(folder, "byte_bpe_50k.json")
    docs = documents(spark, TEXTS)
    rows = packing.pack(packing.cut(docs, file, 64, end_id=0), 64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.array([*ids_of(library(file), text), 0], "<u4")
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 64)))
        assert all(r["length"] == 64 for r in own[1:])
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) for r in own)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    odd = odd_documents(spark)
    assert packing.pack(packing.cut(odd.limit(0), file, 64, end_id=0), 64).count() == 0


@pytest.mark.parametrize("group", [40, 10_000])
def test_groups_reach_the_bound_or_exchange(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack(rows, 100).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(400))
    used = len({r["sequence_id"] for r in packed})
    assert packing.lower_bound(lengths, 100) <= used <= 1.1 * packing.lower_bound(lengths, 100)


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 13, rng.integers(1, 12))
        row, offset = packing.best_fit(lengths, 12)
        assert all(np.sum(lengths[row == r]) <= 12 for r in set(row))
        assert packing.lower_bound(lengths, 12) <= len(set(row))
    assert packing.lower_bound(np.array([7, 7, 7]), 12) == 3
    assert packing.lower_bound(np.array([5, 5, 5, 5]), 12) == 2


