"""Write token ids of a corpus as compressed shards in document order, and read them back.

A shard is one row of a Parquet table: the document ids it holds, and their token ids as a Re-Pair
grammar (rules, expansion lengths, symbols and where each document's symbols end). One document or
a range of its ids can be decoded without the rest of the shard.

Defined results: a null or empty text is a document with the end id alone; repeated rows are
documents of their own; an empty table gives no shard.
"""

from __future__ import annotations

import binascii
import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.chunks import ChunkEncoder, encoder, tokenizer_file
from lakeload.llm.repair import Grammar, compress
from lakeload.llm.running import running_total
from lakeload.session import new_run_folder
from lakeload.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARD_IDS = 2_000_000
# Documents encoded at once.
ROWS = 500
# Lower-case letters that normalising leaves as they are, next to each other too.
_LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xDF, 0x100))).replace("÷", "")
# Marks that tokenizers keep apart from letters; an apostrophe may start a token of its own with letters.
_MARKS = string.punctuation.replace("'", "")
_LETTERS_AND_MARKS = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)").fullmatch

SHARD_SCHEMA = ("task int, shard int, n_ids long, doc_ids array<long>, first_rule int, rules binary, "
                "lengths binary, symbols binary, ends binary")
_DOC_SCHEMA = "doc_id long, task int, shard int, ids_before long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers

        tokenizer = Tokenizer.from_file(path)
        # Normalising does not change printable ASCII without capitals if it does no more than these steps.
        normalizer = json.loads(tokenizer.to_str())["normalizer"] or {"type": "Sequence", "normalizers": []}
        steps = normalizer.get("normalizers", [normalizer])
        self._plain = None
        if all(s["type"] in ("NFC", "NFKC", "Lowercase") or s.get("pattern") == {"Regex": r"\s+"} for s in steps):
            self._plain = Tokenizer.from_file(path)
            self._plain.normalizer = normalizers.Sequence([])
            self._marks = lru_cache(1 << 16)(lambda marks: self._plain.encode(marks, add_special_tokens=False).ids)
        # Where letters and the marks after them are split in any case, the model can take the letters as they are.
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: []
        # Some tokenizers spell a letter by its bytes.
        self._spelling = str.maketrans({c: "".join(part for part, _ in split(c)) for c in _LETTERS if not c.isascii()})
        letters = _LETTERS.translate(self._spelling)
        self._splits = self._plain is not None and all(
            [part for part, _ in split(_LETTERS + 2 * mark)] == [letters, 2 * mark] for mark in _MARKS)
        self._whole = tokenizer
        upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.size = tokenizer.get_vocab_size()
        self._lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(upper) == upper.lower()
        self._special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._words = ChunkEncoder(self._encode)

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        # Tasks already use all cores, and threads of their own would only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        texts = [w.decode("utf-8", "replace") for w in words]
        found: list[list[int] | None] = [None] * len(texts)
        if self._splits:
            tokens = self._plain.model.tokenize
            for k, match in enumerate(map(_LETTERS_AND_MARKS, texts)):
                if match:
                    letters, marks = match.groups()
                    if not letters.isascii():
                        letters = letters.translate(self._spelling)
                    found[k] = [t.id for t in tokens(letters)]
                    if marks:
                        found[k] += self._marks(marks)
        rest: dict[bool, list[int]] = {}
        for k, text in enumerate(texts):
            if found[k] is None:
                plain = self._plain is not None and text.isascii() and text.isprintable() and text == text.lower()
                rest.setdefault(plain, []).append(k)
        for plain, places in rest.items():
            encoded = (self._plain if plain else self._whole).encode_batch_fast(
                [texts[k] for k in places], add_special_tokens=False)
            for k, encoding in zip(places, encoded):
                found[k] = encoding.ids
        return found

    def ids(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The uint32 ids of each text."""
        # Splitting looks at ASCII white space alone, so the bytes need not be valid UTF-8.
        cut = pc.ascii_split_whitespace(pa.array([self._folded(t or b"") for t in texts], pa.binary()).view(pa.string()))
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_pylist()
        found = self._words.look_up(distinct)
        # Each word then copies its part of the distinct words' ids.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = words.indices.to_numpy()
        width = sizes[which]
        after = np.append(0, np.cumsum(width))
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - after[:-1], width) + np.arange(after[-1])
        ids = np.frombuffer(b"".join(found), np.uint32)[place]
        ends = after[np.cumsum(pc.list_value_length(cut).to_numpy())]
        return np.split(ids, ends[:-1]) if texts else []

    def _folded(self, text: bytes) -> bytes:
        """The text without differences in case that the tokenizer ignores."""
        low = text.lower()
        return low if self._lowers and not any(s in low for s in self._special) else text


def _shard_row(task: int, shard: int, doc_ids: list[int | None], ids: list[np.ndarray], first_rule: int) -> dict:
    grammar = compress(ids, first_rule)
    return {"task": task, "shard": shard, "n_ids": sum(map(len, ids)), "doc_ids": doc_ids,
            "first_rule": first_rule, "rules": grammar.rules.tobytes(),
            "lengths": grammar.lengths.astype(np.uint32).tobytes(), "symbols": grammar.symbols.tobytes(),
            "ends": grammar.ends.tobytes()}


def read_grammar(row: dict) -> Grammar:
    """The grammar of a shard row."""
    return Grammar(row["first_rule"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                   np.frombuffer(row["lengths"], np.uint32).astype(np.int64),
                   np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["ends"], np.int64))


def _encode(path: str | None, end_id: int, shard_ids: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file = path or tokenizer_file(TOKENIZER)
        words = encoder(("words", file), lambda: WordEncoder(file))
        first_rule = max(words.size, end_id + 1)
        task, shard, docs, held, n = TaskContext.get().partitionId(), 0, [], [], 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                found = words.ids(part.column(1).to_pylist())
                for doc_id, ids in zip(part.column(0).to_pylist(), found):
                    docs.append(doc_id)
                    held.append(np.append(ids, end))
                    n += len(held[-1])
                    if n >= shard_ids:
                        yield pa.RecordBatch.from_pylist([_shard_row(task, shard, docs, held, first_rule)], schema)
                        shard, docs, held, n = shard + 1, [], [], 0
        if docs:
            yield pa.RecordBatch.from_pylist([_shard_row(task, shard, docs, held, first_rule)], schema)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                      shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each, and write shards in doc_id order.

    ``tokenizer`` is a file of the tokenizers library, the same on every machine; by default the
    word-level BPE vocabulary in TOKENIZER_DIR. ``shard_ids`` bounds a shard, except for one longer
    document.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(tokenizer, end_id, shard_ids, schema), SHARD_SCHEMA)
     .write.option("parquet.block.size", 32 << 20).parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
            before, out = 0, []
            for doc_id, ids in zip(row["doc_ids"], read_grammar(row).sequences()):
                ids = ids.astype("<u4", copy=False)
                out.append((doc_id, row["task"], row["shard"], before, len(ids), binascii.crc32(ids.tobytes())))
                before += len(ids)
            columns = list(zip(*out))
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in _DOC_SCHEMA.split(", ")])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: where its ids start in the corpus, how many, and their CRC-32."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    starts = running_total(shards.select("task", "shard", "n_ids"), [], ["task", "shard"], "n_ids", "after")
    starts = starts.select("task", "shard", (F.col("after") - F.col("n_ids")).alias("shard_start"))
    return (shards.mapInArrow(_decode, _DOC_SCHEMA).join(starts, ["task", "shard"])
            .select("doc_id", (F.col("shard_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, write the token files, and index what they hold."""
    path = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_index(spark, path)
