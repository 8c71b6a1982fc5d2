"""Documents to training tokens, in five stages.

1. Texts without a recognisable language go.
2. Lines that recur across documents are cut from the texts.
3. One document of each group of near duplicates stays.
4. Sources are mixed to their target weights; a document that the mix takes twice is there twice.
5. The mix is encoded as SentencePiece ids.

Each stage takes ``(spark, docs, tables_dir)``. Its result is written as Parquet and read back as the
next stage's documents, so a lost executor costs part of one stage. All stages but the last keep the
columns of the documents; a null ``doc_id`` is a document without partners in stages 2 and 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import jaccard, language, mixing, pieces, templates
from lakeload.llm.tables import keys, stored
from lakeload.tables import read_table

# A text is kept if at least this share of its words is in one language.
MIN_LANGUAGE_SHARE = 0.3
# Documents are near duplicates if they share this percentage of their sequences of so many words.
DUPLICATE_WORDS = 5
DUPLICATE_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognised language."""
    unknown = (language.identify(docs)
               .where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SHARE))
               .select("doc_id").distinct())
    return docs.join(keys(stored(unknown, "unknown-language")), "doc_id", "left_anti").select(*docs.columns)


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return (templates.drop_recurring_lines(docs)
            .select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without near duplicates of an earlier one."""
    return jaccard.first_of_each_group(docs, DUPLICATE_WORDS, DUPLICATE_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return pieces.encode(docs)


STAGES = [
    ("language", keep_known_languages),
    ("recurring_lines", cut_recurring_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
