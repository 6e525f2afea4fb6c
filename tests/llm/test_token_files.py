import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creatorlens.llm.token_files import (MIN_COUNT, SHARD_SCHEMA, Shard, WordEncoder, _pack, compress, expand,
                                         read_token_files, write_token_files)
from llm.texts import documents, odd_texts


def test_files_give_back_what_the_tokenizer_returns(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + ["don't <|ENDOFTEXT|> STOP <|endoftext|>x", "Σας ΣΑΣ   a̸ é", "... ?!, a,b"]
    docs = documents(spark, texts, ids=F.lit("clash"))
    write_token_files(docs, scratch_dir + "/tokens", file)
    tokenizer, at = Tokenizer.from_file(file), 0
    got = {r.doc_id: r for r in read_token_files(spark, scratch_dir + "/tokens").collect()}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[r.doc_id].ids, "<u4").tolist() == want, (r.text or "")[:60]
        assert got[r.doc_id].start == at
        at += len(want)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(scratch_dir + "/tokens").collect()
    for row in shards:
        shard = Shard(row.asDict())
        for doc in shard.doc_ids.tolist():
            assert shard.document(doc).tobytes() == bytes(got[doc].ids)
    write_token_files(docs.limit(0), scratch_dir + "/none", file)
    assert read_token_files(spark, scratch_dir + "/none").count() == 0


def test_latin_words_are_looked_up_without_the_whole_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    tokenizer, asked = encoder.known.tokenizer, []

    class Spy:
        def encode(self, text, **options):
            asked.append(text)
            return tokenizer.encode(text, **options)

    encoder.known.tokenizer = Spy()
    text = "Word*** word$$$ \u00c9t\u00e9 \u00c9t\u00e9%% don't end's x<|y"
    want = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want
    assert sorted(asked) == sorted(["***", "$$$", "%%", "don't", "end's", "x<|y"])


def test_each_distinct_word_is_looked_up_once():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    asked = []

    class Counted(type(encoder.known)):
        def __getitem__(self, word):
            asked.append(bytes(word))
            return super().__getitem__(word)

    encoder.known = Counted(encoder.known.tokenizer, encoder.known.ignores_case)
    texts = [" the  cat\tThe cat", "", "\n", "cat <|endoftext|>The", "d\u00e9j\u00e0\x0bvu the\x0c"] * 50
    want = [encoder.known.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want
    assert len(asked) == len(set(asked)) and b"cat" in asked
    column = pa.array(["x", *texts]).slice(1)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(column)] == want
    assert encoder.encode([]) == [] and encoder.encode(["", " "]) == [b"", b""]


def test_pairs_of_large_ids_are_counted_alike():
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 30, 20_000).astype("<u4")
    _, rules, symbols = compress(ids)
    large, wide_rules, wide = compress(ids + np.uint32(1 << 30))
    assert len(rules) == len(wide_rules) and len(symbols) == len(wide)
    assert (expand(wide.astype(np.int64), large, wide_rules.astype(np.int64)) == ids + np.uint32(1 << 30)).all()


def test_grammars_shorten_repetitive_ids_and_expand_to_them():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 500, 12) for _ in range(20)]
    for ids in (np.concatenate([phrases[i] for i in rng.integers(0, 20, 3000)]), np.full(5000, 7), np.arange(100),
                np.array([3]), np.array([], int)):
        first, rules, symbols = compress(ids.astype("<u4"))
        assert (expand(symbols.astype(np.int64), first, rules.astype(np.int64)) == ids).all()
        if len(ids) > 1000:
            assert rules.size + len(symbols) < len(ids) / 4
        if len(ids):
            shard = Shard(_pack([1], [ids.astype("<u4").tobytes()]))
            for a, b in ((0, 1), (len(ids) // 3, len(ids) // 2), (0, len(ids)), (5, 5)):
                assert (shard.read(a, b) == ids[a:b]).all()


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(6)
    ids = np.minimum(rng.zipf(1.3, 200_000), 40_000).astype("<u4")
    first, rules, symbols = compress(ids)
    pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    assert np.unique(pairs, return_counts=True)[1].max() < MIN_COUNT
    assert (expand(symbols.astype(np.int64), first, rules.astype(np.int64)) == ids).all()
