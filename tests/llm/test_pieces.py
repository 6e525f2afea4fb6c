import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from creatorlens.llm.pieces import MARKER, PieceModel, best_pieces, best_pieces_of_one, decode, encode, encode_texts
from llm.texts import by_id, documents, odd_texts, sentence


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library_for_the_same_scores(model_file):
    """The library, given a unigram model with the scores used here, gives the expected pieces."""
    model = PieceModel(model_file)
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    for p, score in zip(proto.pieces, model.scores):
        p.score = float(score)
        if p.type == 4:  # pieces of several blanks, which the library would not score
            p.type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(4)
    english = "the quick brown fox jumps over a lazy dog and questions international organizations".split()
    texts = [t or "" for t in odd_texts()] + [" ".join(rng.choices(english, k=30)) for _ in range(20)]
    texts += ["a   b    c  ", "tab\tand\n\nlines \n x", sentence(rng, 200), "日本語のテキスト", "ᚠᛇᚻ rare 🜁"]
    total = lambda ids: sum(float(model.scores[i]) for i in ids)
    for t, got in zip(texts, encode_texts(model, texts, {})):
        want = library.encode(t)
        assert got.tolist() == want or total(got) == pytest.approx(total(want), abs=1e-3), t[:80]


def test_chunks_searched_alone_or_together_give_the_same_pieces(model_file):
    model, rng = PieceModel(model_file), random.Random(8)
    chunks = [(" " + "".join(rng.choices("aeinrst. é日\U0001f600", k=rng.randint(1, 60)))).encode() for _ in range(300)]
    chunks += [b" " + b"a" * 700, b" ", "ᚠ".encode(), ("und" * 400 + "é").encode()]
    assert best_pieces(model, chunks) == [best_pieces_of_one(model, c) for c in chunks]


def test_models_that_change_texts_are_refused(model_file, scratch_dir):
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with open(f"{scratch_dir}/other.model", "wb") as f:
        f.write(proto.SerializeToString())
    with pytest.raises(ValueError, match="supported"):
        PieceModel(f"{scratch_dir}/other.model")


def test_decoding_restores_the_texts(spark, model_file):
    texts = odd_texts() + ["x" + MARKER + "y"]
    docs = documents(spark, texts, piece_ids=F.lit("clash"), _source=F.lit(1))
    coded = encode(docs, model_file)
    assert coded.columns == [c for c in docs.columns if c != "piece_ids"] + ["piece_ids"]
    got = by_id(decode(coded, model_file))
    for r in docs.collect():
        assert got[r.doc_id].decoded == (r.text or "").replace(MARKER, " ")
        assert (not got[r.doc_id].piece_ids) == (not r.text)
    assert decode(encode(docs.limit(0), model_file), model_file).count() == 0
