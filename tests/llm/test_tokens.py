"""Word BPE and token shards against the tokenizers library."""

import gc
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sanitas.llm.shared import shared_folder, tokenizer_file
from sanitas.llm.token_shards import ChunkEncoder, WaveletShard, read_token_shards, wavelet_shard, write_token_shards
from sanitas.llm.word_bpe import WordBpe, encode_words, encoded_documents

PIECES = ["a", "B", "'s", "'LL", " ", "  ", "\n", "\t", "1", "½", "é", "é", "İ", "Σ", "ß", "日", "😀", "\x1c", "\x85", "\xa0", "<|endoftext|>", "<|", "!", "_", "\x00", "the", "ing"]


def made_up_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(n)]


def test_word_bpe_equals_library():
    path = tokenizer_file("word_bpe_49k.json")
    own, lib = WordBpe(path), Tokenizer.from_file(path)
    for text in made_up_texts(3000):
        ids = own.encode(text)
        expected = lib.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert own.decode(ids) == lib.decode(expected, skip_special_tokens=False)


def test_encode_words_of_odd_documents(odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    lib = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, np.array(lib.encode(r.text or "", add_special_tokens=False).ids, "<u4").tobytes()) for r in odd_docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in encode_words(odd_docs, path).collect()) == expected
    assert encode_words(odd_docs.limit(0), path).count() == 0


def test_workers_keep_no_encoder(spark, odd_docs):
    encode_words(odd_docs, tokenizer_file("word_bpe_49k.json")).count()

    def kept(batches):
        for batch in batches:
            n = sum(type(x).__name__ == "WordBpe" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": [n] * batch.num_rows})

    assert spark.range(0, 64, 1, 16).mapInArrow(kept, "n long").where("n > 0").count() == 0


def test_encoded_documents(spark, sf0001):
    lib = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = encoded_documents(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = lib.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(lib.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("tokens", [[], [7], [7] * 20, [50256, 0, 3, 3, 50256], np.random.default_rng(3).zipf(1.3, 300_000).clip(0, 50_000)])
def test_wavelet_shard(tokens):
    tokens = np.array(tokens, np.uint16)
    shard = WaveletShard(wavelet_shard(tokens))
    assert (shard.tokens() == tokens).all() and len(shard) == len(tokens)
    for i in range(0, len(tokens), max(1, len(tokens) // 9)):
        token = int(tokens[i])
        assert shard.token(i) == token
        assert shard.count(token) == (tokens == token).sum() and shard.count(token, i // 2, i) == (tokens[i // 2 : i] == token).sum()
    rare = int(tokens.max()) if len(tokens) else 1
    assert list(shard.positions(rare)) == np.flatnonzero(tokens == rare).tolist()
    assert shard.count(49_999) == (tokens == 49_999).sum()


def test_chunk_encoder_equals_library():
    path = tokenizer_file("byte_bpe_50k.json")
    own, lib = ChunkEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(6)
    lines = ["".join(rng.choices(["the", "ing", ".", "'s", "7", "é", " ", "\n"], k=12)) for _ in range(3000)]
    texts = [*made_up_texts(3000), *lines, "a b  c", "a \nb", "a\n b", " a\n\nb ", "<|endoftext|>", "to the end. of, it's?! so\n\nthen", f"a {'x' * 500}"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u2").tolist() == lib.encode(text, add_special_tokens=False).ids, text


def test_chunk_encoder_remembers_words_at_line_ends_one_by_one():
    own = ChunkEncoder(tokenizer_file("byte_bpe_50k.json"))
    own.encode("to the end.\nThen on\nto more")
    assert set(own.later) == {"the", "end", "end.", "on", "more"} and set(own.first) == {"to", "Then"}


def test_shards_keep_every_document_in_order(spark, odd_docs):
    path, folder = tokenizer_file("byte_bpe_50k.json"), shared_folder(spark)
    write_token_shards(odd_docs, path, folder, shard_tokens=50)
    lib = Tokenizer.from_file(path)
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    expected, start = [], 0
    for r in rows:
        ids = [*lib.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_shards(spark, folder).collect()), key=lambda r: r[1]) == expected
    empty = shared_folder(spark)
    write_token_shards(odd_docs.limit(0), path, empty)
    assert read_token_shards(spark, empty).count() == 0
