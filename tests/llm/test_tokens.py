"""Token counts, token files and sampled pieces against the tokenizer libraries."""

import hashlib
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import jobs
from starmart.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from starmart.llm.sampled_pieces import PieceSampler, decode_pieces, encode_pieces, piece_texts
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_files import BLOCK, pack, read_token_files, unpack, write_token_files

TEXTS = [
    None, "", " ", "a  b \n c\n\n d ", "don't we'LL", "a<|endoftext|> b", "日本語 テスト 😀", "é ̈x İ ΑΣ", "a\x1cb \x85c", "▁ ▁▁x",
    "aab" * 900, "12345 ½", "\ttab \t", "word " * 5000,
]
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(50 - i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts(docs):
    own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = {r[0]: (r[1], r[2]) for r in count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()}
    assert got == {50 - i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_files_give_back_all_tokens(docs, scratch):
    own = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    files = write_token_files(docs, vocabulary("word_bpe_49k.json"), scratch, end_id=1)
    got, at = sorted(read_token_files(files).collect()), 0
    for (doc, start, n, ids), text in zip(got, reversed(TEXTS), strict=True):
        want = [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert (start, n, zlib.crc32(ids)) == (at, len(want), zlib.crc32(np.array(want, "<u4").tobytes())), doc
        at += n


@pytest.mark.parametrize("high", [1, 2, 300, 2**16, 2**32])
def test_blocks(high):
    ids = np.random.default_rng(1).integers(0, high, 3 * BLOCK, dtype=np.uint32)
    ids[::50] = high - 1
    assert np.array_equal(np.concatenate([unpack(b) for b in pack(ids)]), ids)


def test_sampled_pieces_are_lossless_and_reproducible(docs):
    model = vocabulary("piece_bpe_32k.model")
    first = decode_pieces(encode_pieces(docs, model), model).collect()
    assert {r["doc_id"]: r["text"] for r in first} == {50 - i: t or "" for i, t in enumerate(TEXTS)}
    again = encode_pieces(docs.repartition(3), model).collect()
    assert {r[0]: r[1] for r in again} == {r[0]: r[1] for r in first}
    other = encode_pieces(docs, model, seed=1).collect()
    assert {r[0]: r[1] for r in other} != {r[0]: r[1] for r in first}


def _weight_of_cuts(sampler, word):
    """The weight of each way to cut a word, by following all of them."""
    codes = np.array([0x2581, *map(ord, word)], np.uint64)
    pieces = list(zip(*sampler._edges(codes, np.arange(len(codes), 0, -1))))

    def cuts(at):
        if at == len(codes):
            return {(): 1.0}
        return {(int(p), *rest): np.exp(w) * x for start, n, p, w in pieces if start == at for rest, x in cuts(at + n).items()}

    return cuts(0)


@pytest.mark.parametrize("longest", [64, 3])
def test_pieces_are_drawn_by_their_weight(monkeypatch, longest):
    monkeypatch.setattr("starmart.llm.sampled_pieces._LONG_WORD", longest)
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        sampler = PieceSampler(f.read(), sharpness=0.5)
    for word in ("there", "x1,a7"):
        weights, n = _weight_of_cuts(sampler, word), 40_000
        ids, offsets = sampler.encode([word] * n, np.arange(n))
        drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:]))
        assert set(drawn) <= set(weights) and len(drawn) > 1
        for cut, weight in weights.items():
            share = weight / sum(weights.values())
            assert abs(drawn[cut] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_long_text_without_spaces():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    draw = np.random.default_rng(3)
    text = "".join(map(chr, draw.integers(0x4E00, 0x5200, 300_000))) + "ab" * 40 + "é" * 70
    sampler, begun = PieceSampler(model), time.process_time()
    ids, _ = sampler.encode([text, "a " + text[:100]], np.array([1, 2]))
    assert time.process_time() - begun < 10
    texts = piece_texts(SentencePieceProcessor(model_proto=model))
    assert b"".join(texts[i] for i in ids).decode() == f" {text} a {text[:100]}"


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, vocabulary("byte_bpe_50k.json")).collect() == []
    assert read_token_files(write_token_files(none, vocabulary("word_bpe_49k.json"), scratch)).collect() == []
    assert encode_pieces(none, vocabulary("piece_bpe_32k.model")).collect() == []


def test_byte_pairs_match_the_tokenizers_library_both_ways(docs, spark):
    file = vocabulary("byte_bpe_50k.json")
    own = Tokenizer.from_file(file)
    got = {r.doc_id: (r.token_ids, r.text) for r in decode_texts(encode_texts(docs, file), file).collect()}
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[50 - i][0], "<u4").tolist() == ids
        assert got[50 - i][1] == own.decode(ids, skip_special_tokens=False)
    repeated = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "c"), (2, None)], "doc_id long, text string")
    assert sorted(r.text for r in decode_texts(encode_texts(repeated, file), file).collect()) == ["", "a b", "a b", "c"]


def test_byte_pairs_with_a_small_memory_of_words_and_broken_characters(monkeypatch):
    monkeypatch.setattr("starmart.llm.byte_pairs.RECENT_WORDS", 2)
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        text = f.read()
    pairs, own = BytePairs(text), Tokenizer.from_str(text)
    for t in ["one two three", "two four " + "x" * 100, "é one", "two"]:
        ids = own.encode(t).ids
        assert np.frombuffer(pairs.encode(t), "<u4").tolist() == ids
    half = pairs.encode("\U0001f600 a")[:4]
    assert pairs.decode(half) == own.decode(np.frombuffer(half, "<u4").tolist())


def test_byte_pair_job(spark, sf0001):
    own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = jobs.byte_pairs(spark, sf0001)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    got = {r[0]: r[1:] for r in found.collect()}
    for doc_id, text in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect():
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                               hashlib.sha256(own.decode(ids, skip_special_tokens=False).encode()).hexdigest())
