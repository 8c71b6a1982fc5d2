"""Token files and SentencePiece ids: exact round trips and agreement with the libraries."""

import binascii
import os
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import pieces, repair, token_files

TEXTS = [None, "", " ", "one", "One two, three! <|endoftext|> 12", "a  b\n\n c\t" + " " * 20 + "d", "naïve 日本 \U0001F600 \x00",
         "word " * 3000, "<s> </s> <0x41>", "Ä̈ ς Σ", "word " * 3000]


@given(st.lists(st.lists(st.integers(0, 3), max_size=60), max_size=8))
@settings(max_examples=80, deadline=None)
def test_a_grammar_gives_back_every_sequence(sequences):
    sequences = [np.array(s * 9, np.uint32) for s in sequences]
    grammar = repair.compress(sequences, 4)
    for k, (whole, wanted) in enumerate(zip(grammar.sequences(), sequences, strict=True)):
        assert whole.tolist() == wanted.tolist() == grammar.sequence(k).tolist()
        if len(wanted) > 5:
            assert grammar.id_between(k, 2, 5).tolist() == wanted[2:5].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    docs = spark.createDataFrame([(k * 7, t) for k, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    from lakeload.session import new_run_folder
    path = new_run_folder(spark, "tokens")
    token_files.write_token_files(docs, path, shard_ids=2500)
    start = 0
    for row, text in zip(token_files.read_token_index(spark, path).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), binascii.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_an_empty_corpus_has_no_token_files(spark):
    from lakeload.session import new_run_folder
    path = new_run_folder(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_token_index(spark, path).count() == 0


def test_pieces_agree_with_sentencepiece_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    reference = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    encoded = pieces.encode(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    for row in encoded.collect():
        text = TEXTS[row["doc_id"]]
        assert row["ids"] == (None if text is None else reference.encode(text))
        assert row["round_trip"] is (None if text is None else True) and row["agrees"] is (None if text is None else True)
    assert {r["doc_id"]: r["text"] for r in pieces.decode(encoded).collect()} == dict(enumerate(TEXTS))


def test_unigram_models_keep_their_scores(tmp_path):
    # A tiny made-up unigram model with byte fallback.
    sentencepiece_model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.escape_whitespaces = True, True
    model.normalizer_spec.remove_extra_whitespaces = False
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{b:02X}>", 6) for b in range(256))):
        model.pieces.add(piece=piece, score=0, type=kind)
    for k, piece in enumerate(["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]):
        model.pieces.add(piece=piece, score=-1.5 - 0.37 * k)
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    ours, reference = pieces.Pieces(path), SentencePieceProcessor(model_file=path)
    for text in ("ab", "abba ab  b", "aé b", "bab\nab"):
        ids, agrees = ours.encode([text])[0]
        assert agrees and ids.tolist() == reference.encode(text) and ours.decode(ids) == text


def test_plain_words_with_accents_go_to_the_model_as_they_are():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    text = "été, straße naïve... señor ÿ"
    words = token_files.WordEncoder(path)
    words._whole = None  # the tokenizer that also normalises
    assert words.ids([text.encode()])[0].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


MANY_NEW_WORDS = """
import random, re
import pyarrow as pa
from lakeload.llm import pieces

def peak():
    return int(re.search(r"VmHWM:\\s+(\\d+)", open("/proc/self/status").read())[1]) >> 10

# Made-up words, nearly all of them different.
made = random.Random(1)
texts = [" ".join("".join(made.choices("abcdefghij", k=8)) for _ in range(150)) for _ in range(2000)]
batch = pa.record_batch([pa.array(range(2000)), pa.array(texts)], ["doc_id", "text"])
before = peak()
assert sum(b.num_rows for b in pieces._encode(None)(iter([batch]))) == 2000
print(peak() - before)
"""


@pytest.mark.skipif(not os.path.exists("/proc/self/status"), reason="reads memory figures of Linux")
def test_many_new_words_take_little_memory():
    run = subprocess.run([sys.executable, "-c", MANY_NEW_WORDS], capture_output=True, text=True, check=True)
    assert int(run.stdout) < 120  # MB
