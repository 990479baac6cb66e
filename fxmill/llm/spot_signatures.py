"""SpotSigs document fingerprinting (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stopwords are frequent in prose but rare in menus and advertisements, so they serve as anchors. A signature is an
anchor plus the chain of content words that follows it, and a fingerprint is the set of a text's signatures. Sets are
bucketed by size, since sets of very different sizes cannot be similar, and compared by Jaccard similarity.

No stopword list covers every language, so a hash-based sample of all words is also used as anchors.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm.frames import join_aggregate, let, store, stores_result, sanitized_text
from fxmill.llm.linking import (
    as_fraction,
    ceil_multiply,
    similar_groups,
    passes_length_filter,
)
from fxmill.llm.tables import read_table

# Articles, conjunctions, prepositions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it of on that the this to was were with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el las los no para por se su una y"
).split()
# On average, one in this many words is selected as an anchor by its hash.
ANCHOR_ODDS = 12
CHAIN_LENGTH = 2
SPOT_DISTANCE = 1
THRESHOLD = 0.8


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose spot signatures have a Jaccard similarity of at least 0.8."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = SPOT_DISTANCE,
    anchor_modulus: int = ANCHOR_ODDS,
) -> Column:
    """Return the full text's signatures as a sorted, non-empty array of distinct 64-bit hashes.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th non-anchor word.
    If the text has no anchors, every word starts a chain. If it has no words, the hash of the text is its only
    signature. Null is treated as empty.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(*anchors) | (
            F.crc32(word.cast("binary")) % anchor_modulus == 0
        )

    def hash_chain(first_word: Column, chain_words: Column, start: Column) -> Column:
        return F.xxhash64(
            first_word,
            *[F.get(chain_words, start + i * distance) for i in range(chain_length)]
        )

    def build_from_words(words: Column) -> Column:
        def build_from_mask(anchor_mask: Column) -> Column:
            anchor_indices = F.filter(
                F.transform(anchor_mask, lambda flag, i: F.when(flag, i)),
                Column.isNotNull,
            )

            def build_from_content(content_words: Column) -> Column:
                # The n-th anchor, at index i, has i - n content words before it.
                anchored = F.transform(
                    anchor_indices,
                    lambda i, n: hash_chain(words[i], content_words, i - n),
                )
                unanchored = F.transform(
                    words, lambda word, i: hash_chain(word, words, i + 1)
                )
                return F.when(
                    F.size(content_words) < F.size(words), anchored
                ).otherwise(unanchored)

            return let(
                F.filter(words, lambda _, i: ~anchor_mask[i]), build_from_content
            )

        signatures = let(F.transform(words, is_anchor), build_from_mask)
        return F.when(F.size(words) > 0, signatures).otherwise(
            F.array(F.xxhash64(text))
        )

    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(let(words, build_from_words)))


def to_fingerprint(signatures: Column) -> Column:
    """Serialize signatures to a space-separated hex string. Inverse of ``parse_fingerprint``."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def parse_fingerprint(fingerprint: Column) -> Column:
    return F.transform(
        F.split(fingerprint, " "),
        lambda signature: F.conv(signature, 16, -10).cast("long"),
    )


def length_class(size: Column, threshold: float = THRESHOLD) -> Column:
    """Return the length bucket for a set size. Sets that meet the similarity ``threshold`` are at most one apart."""
    return F.floor(F.log(size) / (1e-6 - math.log(threshold)))


def jaccard_similarity(
    left: Column, right: Column, threshold: float | None = None
) -> Column:
    """Compute Jaccard similarity. With a ``threshold``, pairs that fail the length filter short-circuit to 0."""
    n_left, n_right = F.size(left), F.size(right)
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (n_left + n_right - overlap),
    )
    if threshold is None:
        return jaccard
    return F.when(
        passes_length_filter(n_left, n_right, as_fraction(threshold)), jaccard
    ).otherwise(0.0)


def with_fingerprints(docs: DataFrame, **settings) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns, computed deterministically from each row's text alone.

    Texts are not truncated and null is treated as empty. Empty input produces empty output.
    """
    signatures_df = docs.withColumn(
        "signatures", spot_signatures(sanitized_text(), **settings)
    )
    return signatures_df.withColumn("fingerprint", to_fingerprint(F.col("signatures")))


@stores_result
def fingerprint_groups(
    docs: DataFrame, threshold: float = THRESHOLD, **settings
) -> DataFrame:
    """Return ``doc_id, group_id`` for every row, where ``group_id`` is the minimum id in its connected component.

    Documents are connected if their similarity is at least ``threshold``. Null and empty texts are treated as equal.
    Duplicate rows are preserved, and null ids are ignored when choosing ``group_id``. Empty input produces empty
    output.
    """
    exact_threshold = as_fraction(threshold)
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), **settings)
    members = store(
        fingerprinted.select(
            "doc_id", "signatures", F.sha2("fingerprint", 256).alias("set_name")
        )
    )
    sets = members.dropDuplicates(["set_name"]).select(
        "set_name", F.col("signatures").alias("tokens")
    )
    sets = store(
        sets.withColumns(
            {
                "size": F.size("tokens").cast("long"),
                "node": F.monotonically_increasing_id(),
            }
        )
    )

    def has_min_overlap(left: Column, right: Column, min_overlap: Column) -> Column:
        return F.size(F.array_intersect(left, right)) >= min_overlap

    groups = similar_groups(
        sets, _build_postings(sets, exact_threshold), exact_threshold, has_min_overlap
    )
    roots = sets.join(groups, "node", "left").select(
        "set_name", F.coalesce("root", "node").alias("root")
    )
    labelled = store(join_aggregate(members.drop("signatures"), roots, ["set_name"]))
    group_ids = labelled.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    return join_aggregate(labelled, group_ids, ["root"]).select("doc_id", "group_id")


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index per length bucket, prefix-filtered to the rarest signatures of each set.

    Each set is indexed in its own bucket and also probes the next one.
    """
    postings = sets.select("node", "size", F.explode("tokens").alias("token"))
    counted = join_aggregate(postings, postings.groupBy("token").count(), ["token"])
    ordered = counted.groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("all")
    )
    prefix = F.slice(
        "all",
        1,
        (F.col("size") - ceil_multiply(F.col("size"), threshold) + 1).cast("int"),
    )
    prefix_postings = ordered.select(
        "node", "size", F.posexplode(prefix).alias("position", "use")
    ).filter(F.col("use.count") > 1)
    probes = prefix_postings.withColumn("step", F.explode(F.lit([0, 1])))
    key = F.xxhash64(
        "use.token", length_class(F.col("size"), float(threshold)) + F.col("step")
    )
    return probes.select(
        key.alias("key"),
        "node",
        "size",
        "position",
        (F.col("step") == 0).alias("indexed"),
    )
