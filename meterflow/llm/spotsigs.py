"""SpotSigs fingerprints: what follows common words tells texts apart and finds them again."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import settle


#: Common words of English, German, French and Spanish. A signature starts at each of them.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
auf das den der die ein eine er es ich ist mit nicht sich sie und von zu
au ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
al con del el las los no o para por se su y
""".split()
#: Content words in a signature, and how far after the anchor they may stand.
CHAIN, REACH = 2, 10


def spot_signatures(text: str) -> Column:
    """The set of a text's signatures, as hashes.

    A signature is a common word with the next two words after it that are not common. A text without
    any has one signature, its whole self, so short texts are alike only if equal; null counts as empty.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")

    def chain(words: Column) -> Column:
        def signature(word: Column, at: Column) -> Column:
            content = F.slice(F.filter(F.slice(words, at + 2, REACH), lambda w: ~w.isin(*ANCHORS)), 1, CHAIN)
            return F.when(word.isin(*ANCHORS), F.when(F.size(content) == CHAIN, F.xxhash64(word, content)))

        return F.array_distinct(F.array_compact(F.transform(words, signature)))

    # The one-element array hands the words, split once, to the expressions above.
    found = F.transform(F.array(words), chain)[0]
    return F.transform(F.array(found), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.xxhash64(F.coalesce(text, F.lit(""))))))[0]


def fingerprint(signatures: str) -> Column:
    """32 hexadecimal digits that are equal for equal signature sets."""
    return F.transform(F.array(F.array_sort(signatures)), lambda s: F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(i), s)), 16, "0") for i in (0, 1)))))[0]


def likeness(left: str, right: str) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def similar_texts(queries: DataFrame, docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Distinct texts of ``docs`` like those of the query set: ``query``, ``match`` (fingerprints), ``likeness``.

    Both tables need ``text``; join the fingerprints back for the rows behind them. Sets fall into partitions
    by length, each ``1 / least`` times as wide as the one before, so a set meets only its own and the two
    next to it. Two sets as alike as asked share one of their first signatures in hash order, too few of the
    rest being left otherwise; these are joined, lengths that cannot reach the likeness are dropped, and the
    others are compared whole. Texts equal in all signatures are compared once.
    """

    def sets(df: DataFrame) -> DataFrame:
        df = df.select(F.array_sort(spot_signatures("text")).alias("s"))
        return settle(df.select(fingerprint("s").alias("id"), "s").dropDuplicates(["id"]).withColumn("n", F.size("s")))

    left, right = sets(queries), sets(docs)
    part = F.floor(F.log("n") / math.log(1 / least) + 1e-9)
    first = F.slice("s", 1, (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int"))
    probes = left.select(F.col("id").alias("query"), F.col("n").alias("m"), F.explode(F.sequence(part - 1, part + 1)).alias("part"), first.alias("first"))
    held = right.select(F.col("id").alias("match"), "n", part.alias("part"), F.explode(first).alias("spot"))
    pairs = (
        probes.withColumn("spot", F.explode("first"))
        .join(held, ["part", "spot"])
        .where((F.least("m", "n") >= F.greatest("m", "n") * least - 1e-9))
        .select("query", "match")
        .distinct()
    )
    return (
        pairs.join(left.select(F.col("id").alias("query"), F.col("s").alias("a")), "query")
        .join(right.select(F.col("id").alias("match"), F.col("s").alias("b")), "match")
        .select("query", "match", likeness("a", "b").alias("likeness"))
        .where(F.col("likeness") >= least - 1e-9)
    )
