"""Pipeline from raw documents to training batches: filter by language, deduplicate, mix and pack.

Each stage consumes the full output of the previous one, and all but the last preserve the document schema.
The first stage drops null and empty texts. The second drops duplicate rows, using a hash as the tie-breaker. Rows are
not dropped for having a null language, source or id, and no stage truncates long texts. Extra columns of any name pass
through the first four stages unchanged and are ignored by the last. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.exact_dedup import drop_exact_duplicates
from wardlight.llm.language import fit_language_model, filter_by_language_score
from wardlight.llm.mixing import apply_mix, plan_mix, word_count
from wardlight.llm.near_dedup import drop_near_duplicates
from wardlight.llm.packing import plan_batches
from wardlight.llm.queries import MIX_SETTINGS, read_corpus_table
from wardlight.llm.tokens import Tokenizer
from wardlight.sources.scratch import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' language labels and drop texts with a low confidence score."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Upsampled rows keep their original id."""
    size = word_count(F.col("text"))
    return apply_mix(docs, plan_mix(docs, size, **MIX_SETTINGS), size)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every sequence of every row, including upsampled rows, to a batch in its length bucket."""
    return plan_batches(docs, Tokenizer.load().count(F.col("text")))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
