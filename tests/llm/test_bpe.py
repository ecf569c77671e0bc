"""Encoding, decoding and token files, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedforge.llm.bpe import ChunkEncoder, encode_documents, encoding, read_vocabulary
from feedforge.llm.token_files import Shard, read_token_files, write_token_files

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    pieces = ["word", "Words,", " ", "  ", "\n", "\n\n", "\t", "don't", "12½", "é　ß", "漢字かな", "\x1c", " ", "!!", SPECIAL, "<|endof", "🙂", "\r\n"]
    passages = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(200)) for _ in range(10)]
    texts = ["".join(rng.choice(passages)[rng.randint(0, 99) :] for _ in range(rng.randint(1, 6))) for _ in range(80)]
    odd = [None, "", " ", "\n", "a", SPECIAL, "a" * 50_000, " " * 50_000, "a b " * 20_000, "漢" * 9_000]
    return list(enumerate(odd + texts, start=-5))


def test_chunks_give_the_ids_of_whole_texts(docs, library):
    encoder = ChunkEncoder(encoding(read_vocabulary()), chunk=32, kept_bytes=20_000)
    for _, text in docs * 2:
        assert encoder.encode((text or "").encode()).tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert encoder.held <= 20_000


def test_documents(spark, docs, library):
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id bigint, text string, IDS string").repartition(3)
    got = encode_documents(table, read_vocabulary(), decode=True)
    assert got.columns == ["doc_id", "text", "ids", "decoded"]
    for row in got.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_token_files_read_back(spark, docs, library, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([*docs, (None, "lost")], "doc_id bigint, text string").repartition(4), folder, read_vocabulary())
    got, before = {r.doc_id: r for r in read_token_files(spark, folder).collect()}, 0
    assert len(got) == len(docs)
    for doc_id, text in sorted(docs):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[doc_id].start, zlib.crc32(got[doc_id].ids)) == (before, zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_token_files_notice_another_dictionary(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([(1, "one text")], "doc_id bigint, text string"), folder, read_vocabulary())
    shard = next(str(p) for p in (tmp_path / "tokens").glob("*.tok"))
    with pytest.raises(ValueError, match="dictionary"):
        Shard(shard, b"another", "<u2")


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_documents(empty, read_vocabulary()).count() == 0
    write_token_files(empty, str(tmp_path / "none"), read_vocabulary())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
