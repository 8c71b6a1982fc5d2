"""Group spelling variants: words that differ from a much more frequent word by one letter.

Words near each other are found through a trie whose edges are a distributed table. A state says how
far into a word a walk has come, at which node of the trie it stands and that it has made its one
edit; the states of all words, the frontier, are joined with the edges level by level. Every edge leads
on by 1, 2, 4 or more letters, so the levels grow with the logarithm of the longest word. Walks that
end at the last node of a word have found a neighbour.

A word and its neighbour agree in the first half or in the last half of the word. The trie therefore
holds words forwards and backwards, walks start in the middle, and no node near the root is ever crowded.

A word gives many edges and states, which Spark's size estimates leave out. All joins are therefore merge
joins: a table that only looks small is never collected to be broadcast.

Defined results: a null or empty text has no words; repeated rows are documents of their own; words
compare by code point, and only the letters A to Z lose their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_USES = 5
# A form is used at least so many times as often as its variant.
TIMES = 5


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES) -> DataFrame:
    """word and n (uses in all texts) of the words that are long and frequent enough."""
    run = F.col("run")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(run) == F.length(run)
    return (docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
            .where(F.length(run) >= min_letters)
            .select(F.when(plain, F.lower(run)).otherwise(F.translate(run, upper, upper.lower())).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_uses))


def _node(at: Column | int) -> Column:
    """The trie node that the first ``at`` letters of ``path`` lead to."""
    return F.xxhash64("side", F.substr("path", F.lit(1), at))


def _label(at: Column, step: Column) -> Column:
    """The next ``step`` letters of ``path`` as an edge's label."""
    return F.xxhash64(F.substr("path", at + 1, step))


def _edges(paths: DataFrame) -> DataFrame:
    """node, step, label and child of every edge below the upper half of the trie."""
    at, step = F.col("at"), F.col("step")
    longest = F.length(F.bin(F.col("size") - at)) - 1
    return (paths.withColumn("at", F.explode(F.sequence(F.floor((F.col("size") - 1) / 2).cast("int"), F.col("size") - 1)))
            .withColumn("step", F.explode(F.transform(F.sequence(F.lit(0), longest), lambda k: F.pow(F.lit(2), k).cast("int"))))
            .select(_node(at).alias("node"), "step", _label(at, step).alias("label"), _node(at + step).alias("child"))
            .distinct())


def near_words(words: DataFrame) -> DataFrame:
    """word and near, for every two of the distinct ``words`` that are one edit apart, both ways round."""
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    size, at, left = F.col("size"), F.col("at"), F.col("left")
    paths = (words.select(F.length("word").alias("size"), F.posexplode(F.array("word", F.reverse("word"))).alias("side", "path")))
    edges = stored(_edges(paths), "trie-edges")
    # Walks stand at every letter of the second half of their word and make their edit there.
    exact = paths.withColumn("at", F.explode(F.sequence(F.floor((size + F.col("side")) / 2).cast("int"), size - 1)))
    rest = [(at + 1).alias("at"), (size - at - 1).alias("left")]
    dropped = exact.select("side", "path", _node(at).alias("node"), *rest)
    # Of two words with different letters in one place, the word with the greater label finds the other.
    replaced = (exact.withColumn("node", _node(at)).join(edges.where("step = 1").hint("merge"), "node")
                .where(F.col("label") < _label(at, F.lit(1)))
                .select("side", "path", F.col("child").alias("node"), *rest))
    frontier = dropped.unionByName(replaced)
    for step in (1 << k for k in reversed(range(longest.bit_length()))):
        due = left.bitwiseAND(F.lit(step)) != 0
        there = edges.where(F.col("step") == step).select("node", "label", "child")
        moved = (frontier.where(due).withColumn("label", _label(at, F.lit(step))).join(there.hint("merge"), ["node", "label"])
                 .select("side", "path", F.col("child").alias("node"), (at + step).alias("at"), (left - step).alias("left")))
        frontier = stored(moved.unionByName(frontier.where(~due)), "frontier")
    ends = paths.select(_node(size).alias("node"), F.when(F.col("side") == 0, F.col("path")).otherwise(F.reverse("path")).alias("near"))
    # Nodes are checksums of letters, so the words themselves decide.
    pairs = (frontier.select("node", F.when(F.col("side") == 0, F.col("path")).otherwise(F.reverse("path")).alias("word"))
             .join(ends.hint("merge"), "node").where(F.levenshtein("word", "near", 1) == 1))
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
                        .alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame, most: int, times: int) -> DataFrame:
    """word and root, where its forms lead in the end; each pass doubles the forms followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    followed = 1
    # Every form is used so many times as often as the one before it.
    while times ** followed < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further.hint("merge"), "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root")), "forms")
        followed *= 2
    return roots


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near and form_n of each of the distinct ``words`` (word, n).

    ``form`` is the most frequent near word if it is used ``times`` as often or more, the first in
    code-point order among equals. ``root`` is the word that forms lead to in the end.
    """
    words = stored(words.select("word", "n"), "words")
    near = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    fits = -F.col("best.n") >= times * F.col("n")
    found = stored(words.join(near.hint("merge"), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
                           F.when(fits, -F.col("best.n")).alias("form_n")), "word-forms")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form is not null"), most, times)
    return (found.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts."""
    return spelling_variants(count_words(docs))
