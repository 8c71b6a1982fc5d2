"""Encode and decode texts with a SentencePiece model through the tokenizers library.

The model file is parsed as a protocol buffer, and its normaliser, white-space marker, pieces with
scores and byte fallback are rebuilt as a tokenizer: a unigram model keeps its scores, and a BPE
model's scores become the order of its merges. Every distinct chunk is encoded by that model and
compared with the ids that SentencePiece itself gives.

Defined results: a null text has null ids and null decoded text; an empty text has no ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.chunks import ChunkEncoder, encoder, returning_memory, tokenizer_file
from lakeload.tables import read_table

MODEL = "piece_bpe_32k.model"
MARK = "▁"
# Documents per output batch. All their chunks are in memory at once.
ROWS = 100
# Bytes of distinct chunks that a worker remembers, beside the two models.
REMEMBERED = 32 << 20
_NORMAL, _UNKNOWN, _BYTE, _UNIGRAM, _BPE = 1, 2, 6, 1, 2


def read_model(path: str):
    """The parsed model: pieces with scores and types, trainer and normaliser settings."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def _merges(pieces: list[tuple[str, float]], ids: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs of pieces that make a piece, best score first; among equal scores the longer piece first."""
    found = []
    for piece, score in pieces:
        for cut in range(1, len(piece)):
            if piece[:cut] in ids and piece[cut:] in ids:
                found.append((-score, -len(piece), ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:]))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(path: str):
    """The model as a tokenizer."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = read_model(path)
    if any(p.type == 4 for p in model.pieces):
        raise ValueError("models with user-defined pieces are not supported")
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == _UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], unknown, fallback)
    elif model.trainer_spec.model_type == _BPE:
        normal = [(p.piece, p.score) for p in model.pieces if p.type == _NORMAL]
        ids = {p.piece: i for i, p in enumerate(model.pieces)}
        core = models.BPE(ids, _merges(normal, {k: ids[k] for k, _ in normal}), byte_fallback=fallback,
                          unk_token=model.pieces[unknown].piece, fuse_unk=True)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    spec = model.normalizer_spec
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    if spec.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    decode = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    if spec.add_dummy_prefix:
        decode.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(decode)
    return tokenizer


class Pieces:
    """A model ready to encode, decode and compare with SentencePiece."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.whole = build_tokenizer(path)
        self._reference = SentencePieceProcessor(model_file=path)
        spec = read_model(path).normalizer_spec
        self._prefix = spec.add_dummy_prefix
        self._plain = (self._prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces
                       and not spec.precompiled_charsmap)
        # A piece that has marks or line ends only at its start cannot cross the start of a word or line.
        inner = any(c in p[len(p) - len(p.lstrip(c)):] for p in self.whole.get_vocab() for c in (MARK, "\n"))
        self._cut = re.compile("(?s).+" if inner else f"{MARK}+[^{MARK}\n]*|\n+[^{MARK}\n]*|[^{MARK}\n]+").findall
        self._differing: set[str] = set()
        self._chunks = ChunkEncoder(self._encode_chunks, REMEMBERED)
        vocabulary = [self.whole.id_to_token(i) for i in range(self.whole.get_vocab_size())]
        self._bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", p) else p.replace(MARK, " ").encode()
                       for p in vocabulary]

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        # Chunks are normalised and carry their marks, so the model takes them as they are.
        tokens = self.whole.model.tokenize
        found = [[t.id for t in tokens(chunk)] for chunk in chunks]
        plain = [(c[1:] if self._prefix and c[0] == MARK else c).replace(MARK, " ") for c in chunks]
        expected = self._reference.encode(plain, num_threads=1)
        for chunk, ids, wanted, text in zip(chunks, found, expected, plain):
            if text and ids != (wanted if chunk[0] == MARK or not self._prefix else wanted[1:]):
                self._differing.add(chunk)
        return found

    def _normal(self, text: str) -> str:
        if self._plain:
            return MARK + text.replace(" ", MARK) if text else ""
        return self.whole.normalizer.normalize_str(text) if text else ""

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """The ids of each text, and whether SentencePiece gives the same for each of its chunks."""
        chunks = [self._cut(self._normal(text)) for text in texts]
        return [(ids, self._differing.isdisjoint(own)) for ids, own in zip(self._chunks.ids(chunks), chunks)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not valid UTF-8 become replacement characters."""
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


def _encode(path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path or tokenizer_file(MODEL)
        pieces = encoder(("pieces", file), lambda: Pieces(file))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, same, back = [], [], []
                texts = part.column(1).to_pylist()
                for text, (found, agrees) in zip(texts, pieces.encode([t or "" for t in texts])):
                    if text is None:
                        found = agrees = None
                    ids.append(found)
                    same.append(agrees)
                    back.append(None if text is None else pieces.decode(found) == text)
                sizes = [0 if x is None else len(x) for x in ids]
                flat = np.concatenate([np.empty(0, np.uint32), *[x for x in ids if x is not None]]).astype(np.int32)
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32),
                                   mask=np.append([x is None for x in ids], False))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(flat)),
                     pa.array([None if x is None else len(x) for x in ids], pa.int64()),
                     pa.array(same, pa.bool_()), pa.array(back, pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "agrees", "round_trip"])
    return returning_memory(run)


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids, n_tokens, agrees (with SentencePiece) and round_trip (ids decode to the text).

    ``model`` is a SentencePiece model file, the same on every machine; by default the BPE model in
    TOKENIZER_DIR. A text that itself holds white-space marks does not survive the round trip.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encode(model), "doc_id long, ids array<int>, n_tokens long, agrees boolean, round_trip boolean")


def _decode(path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path or tokenizer_file(MODEL)
        pieces = encoder(("pieces", file), lambda: Pieces(file))
        for batch in batches:
            texts = [None if not row.is_valid else pieces.decode(row.values.to_numpy(zero_copy_only=False))
                     for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return run


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and text of encoded documents."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(model), "doc_id long, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode(read_table(spark, tables_dir, "documents"))
