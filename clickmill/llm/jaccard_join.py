"""Group documents by the exact Jaccard similarity of their sets of word n-grams.

The join is vertically partitioned (Rong et al., 2017). The global ordering of n-gram hashes is
split into fragments, and each set into one segment per fragment. The overlap of two sets is
computed per fragment, and the partial overlaps are summed for each pair.

Candidate pairs are pruned without false negatives: identical sets are deduplicated, and a pair
must share a rare n-gram (prefix filtering) and pass the size, positional and signature filters.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
)

from clickmill.llm import shingles
from clickmill.llm.frames import (
    document_key,
    select_corpus_columns,
    salted_join,
    store,
    row_struct,
    workspace,
)
from clickmill.llm.grouping import cluster_members, with_pair_values, with_leaders
from clickmill.operators.ordering import first_per_group


def find_similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Return each row's `doc` key, shingle count `n_shingles` and near-duplicate group `leader`.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingles are the distinct runs of
    `shingle_words` words; a shorter text forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least `threshold`, and groups are the connected components.

    `doc` and `leader` are structs with a `doc_id` field. The leader has the lowest id, with nulls
    last. Texts are never truncated; a null or blank text matches nothing and is its own leader.
    There is one output row per input row, including duplicates, so empty input gives empty output.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1 or min(shingle_words, fragments) < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and the other settings at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    docs = select_corpus_columns(docs)
    set_size = col("n_shingles")
    has_words = col("n_shingles") > 0
    with workspace(docs.sparkSession) as materialize:
        signatures = materialize(shingles.compute_set_signatures(docs, shingle_words))
        distinct_sets = materialize(
            signatures.filter(has_words)
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc").alias("first"), count("*").alias("size"))
            .withColumn("id", monotonically_increasing_id())
        )
        num_postings = signatures.agg(F.sum(set_size)).first()[0] or 0
        prefixes = shingles.shared_prefixes(docs, shingle_words, ratio, num_postings)
        candidate_sets = materialize(distinct_sets.join(prefixes, "digest"))
        texts = docs.select(document_key().alias("first"), "text").dropDuplicates(
            ["first"]
        )
        segments = materialize(
            shingles.split_into_segments(
                texts.join(candidate_sets, "first"), shingle_words, fragments
            )
        )

        suffix_size = set_size - col("unshared") - col("place")
        members = candidate_sets.select(
            "*", posexplode("prefix").alias("place", "bucket")
        ).select(
            "bucket",
            "id",
            # A similar pair first matches within the smaller set's prefix for equal-sized sets.
            _meets_threshold(suffix_size, 2 * set_size, ratio).alias("anchor"),
            col("unshared").alias("rank"),
            struct(set_size, suffix_size.alias("from_here"), "signature").alias("item"),
        )
        verify = partial(_links, segments, fragments, ratio)
        groups = cluster_members(
            members, partial(_is_candidate_pair, ratio), verify, materialize
        )

        leaders = with_leaders(distinct_sets, groups, materialize).select(
            "digest", "leader"
        )
        grouped_docs = salted_join(
            signatures.filter(has_words), leaders, "digest", "doc", distinct_sets
        )
        empty_docs = signatures.filter(~has_words).withColumn("leader", col("doc"))
        return store(
            grouped_docs.unionByName(empty_docs).select("doc", set_size, "leader")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per group leader from `find_similar_groups`."""
    groups = find_similar_groups(docs, shingle_words, threshold)
    duplicates = groups.filter(col("doc") != col("leader")).select("doc")
    tiebreaker = col("row").dropFields("text").cast("string")
    distinct_docs = first_per_group(
        docs.select(row_struct(docs), document_key()), ["doc"], [tiebreaker]
    )
    return distinct_docs.join(duplicates, "doc", "anti").select("row.*")


def _meets_threshold(overlap: Column, total_size: Column, ratio: Fraction) -> Column:
    return overlap * ratio.denominator >= (total_size - overlap) * ratio.numerator


def _is_candidate_pair(ratio: Fraction, a: Column, b: Column) -> Column:
    total_size = a["n_shingles"] + b["n_shingles"]
    hamming_distance = sum(
        bit_count(a["signature"][word].bitwiseXOR(b["signature"][word]))
        for word in range(shingles.SIGNATURE_WORDS)
    )
    max_overlap = least(
        a["from_here"], b["from_here"], shiftright(total_size - hamming_distance, 1)
    )
    return _meets_threshold(max_overlap, total_size, ratio)


def _links(
    segments: DataFrame, fragments: int, ratio: Fraction, pairs: DataFrame
) -> DataFrame:
    """Sum each pair's overlap across fragments and keep pairs that meet the Jaccard threshold."""
    fragment = explode(sequence(lit(0), lit(fragments - 1))).alias("fragment")
    segment_pairs = pairs.select("*", fragment).select(
        struct("source", "target").alias("pair"),
        *(
            (col(side) * fragments + col("fragment")).alias(side)
            for side in pairs.columns
        ),
    )
    values = segments.select("segment", struct("n_shingles", "shingles"))
    intersection = array_intersect("source_value.shingles", "target_value.shingles")
    partial_overlaps = with_pair_values(segment_pairs, values).select(
        "pair.*",
        (col("source_value.n_shingles") + col("target_value.n_shingles")).alias(
            "both_sizes"
        ),
        size(intersection).alias("overlap"),
    )
    overlaps = partial_overlaps.groupBy("source", "target", "both_sizes").agg(
        F.sum("overlap").alias("overlap")
    )
    return overlaps.filter(_meets_threshold(col("overlap"), col("both_sizes"), ratio))
