"""Exact deduplication using only built-in Spark functions.

Rows are grouped by a 128-bit hash of their text, without shuffling the text itself. Texts in groups with more than one
member are then compared byte by byte, so a hash collision cannot drop a document. A second scan selects these
candidates with a Bloom filter on their ids. All texts are shuffled for the join only if there are too many candidate
ids for a Bloom filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import named
from wardlight.llm.bloom import might_contain
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources.scratch import stored

# Matches any run of ASCII whitespace except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space. Null is treated as an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def exact_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents by their text after `normalize_whitespace`, and mark the smallest id in each group as kept.

    The columns are the id, `keep_id`, `group_size`, `kept` and `text_sha256`. The content hash is the first
    `hash_bytes` of that digest; fewer bytes mean more collisions to resolve, but the same result.

    Null and empty texts are equal, and long texts are never truncated. Rows with the same id and text count as one
    document. A row with a null id cannot be referenced, so it is never compared and always kept. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    content = normalize_whitespace(F.col("text")).cast("binary")
    content_hash = F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))

    digests = stored(
        texts.select("id", F.sha2(content, 256).alias("text_sha256")).distinct()
    )
    hashed = digests.filter("id IS NOT NULL").withColumn("hash", content_hash)
    hash_groups = stored(
        hashed.groupBy("hash").agg(*named(size="count(*)")).filter("size > 1")
    )
    hot_keys = select_hot_keys(hash_groups, "hash", "size")
    candidate_ids = stored(
        join_salted(hashed, hash_groups.select("hash"), "hash", "id", hot_keys).select(
            "id"
        )
    )

    # Map-side aggregation combines identical texts, so a large group shuffles only one text per task.
    candidates = texts.filter(might_contain(candidate_ids, F.col("id"))).join(
        candidate_ids, "id", "left_semi"
    )
    candidates = candidates.select("id", content.alias("content")).distinct()
    candidates = stored(
        candidates.withColumn("text_sha256", F.sha2("content", 256))
    ).withColumn("hash", content_hash)
    variants = candidates.groupBy("hash", F.col("content").alias("variant")).agg(
        *named(keep_id="min(id)", group_size="count(*)")
    )
    decisions = join_salted(candidates, variants, "hash", "id", hot_keys).filter(
        "content = variant"
    )

    return digests.join(
        decisions.select("id", "text_sha256", "keep_id", "group_size"),
        ["id", "text_sha256"],
        "left",
    ).select(
        F.col("id").alias(id_column),
        *named(keep_id="coalesce(keep_id, id)", group_size="coalesce(group_size, 1L)"),
        *named(kept="coalesce(keep_id = id, true)"),
        "text_sha256",
    )


def apply_dedup_decisions(
    documents: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return rows whose id has at least one `kept` decision or no decision at all, deduplicated by id and text.

    If duplicates differ in other columns, a hash of the whole row breaks the tie so that reruns are deterministic.
    Only rows whose id may be dropped or duplicated are shuffled.
    """
    doc_id = F.col(id_column)
    decisions_by_id = decisions.groupBy(doc_id.alias("id")).agg(
        *named(kept="bool_or(kept)")
    )
    duplicate_ids = (
        documents.groupBy(doc_id.alias("id"))
        .count()
        .filter("count > 1")
        .selectExpr("id", "true AS kept")
    )
    affected_ids = stored(decisions_by_id.filter("NOT kept").union(duplicate_ids))
    is_affected = might_contain(affected_ids.select("id"), doc_id)

    keyed_df = documents.filter(is_affected).select(
        doc_id, F.sha2(F.col(text_column), 256), F.struct("*")
    )
    deduplicated_df = (
        keyed_df.toDF("id", "digest", "row")
        .groupBy("id", "digest")
        .agg(*named(row="min_by(row, md5(string(row)))"))
    )
    retained_df = deduplicated_df.join(
        affected_ids.filter("NOT kept"), "id", "left_anti"
    ).select("row.*")
    return documents.filter(~is_affected).union(retained_df)


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that `exact_copies` keeps, with all columns. Rows sharing an id are kept or dropped together."""
    return apply_dedup_decisions(
        documents,
        exact_copies(documents, id_column, text_column),
        id_column,
        text_column,
    )
