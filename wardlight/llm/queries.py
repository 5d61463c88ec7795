"""Queries that run each corpus operator with its production settings on the full tables of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.clustering import KMeansSettings, cluster_vectors
from wardlight.llm.decontamination import find_contamination
from wardlight.llm.exact_dedup import exact_copies
from wardlight.llm.fill_in_middle import FimSettings, fill_in_middle, restored
from wardlight.llm.language import fit_language_model
from wardlight.llm.licenses import scan_licenses
from wardlight.llm.main_text import with_main_text
from wardlight.llm.mixing import plan_mix, word_count
from wardlight.llm.multi_index import MultiIndex
from wardlight.llm.near_dedup import near_copies
from wardlight.llm.packing import plan_batches
from wardlight.llm.tokens import Tokenizer
from wardlight.llm.toxicity import fit_toxicity_model
from wardlight.llm.warc import read_archive, write_archive
from wardlight.sources import files
from wardlight.sources.scratch import new_scratch_folder

# Source weights cycle through 3, 1 and 2. The mix targets 1.5x the corpus size and uses each document at most twice.
MIX_SETTINGS = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}
NUM_NEIGHBOURS = 20
QUERY_INTERVAL = 20
TOXICITY_THRESHOLD = 0.7
K_MEANS = KMeansSettings(clusters=40, dimensions=64, rounds=5, scale=256, seed=2)
FIM_SETTINGS = FimSettings(percent=100, suffix_first_percent=50, seed=7)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = fit_language_model(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out, model.identify(F.col("text")).alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.family",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license text and notice with its position and coverage, or a row of nulls for a document with none."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, at a weighted Jaccard threshold of 0.8 over five-word shingles."""
    return near_copies(read_corpus_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = MultiIndex.build(embeddings)
    queries = embeddings.filter(F.col("vec_id") % QUERY_INTERVAL == 0)
    return index.search(
        queries, NUM_NEIGHBOURS, index.depth_for_recall(queries, NUM_NEIGHBOURS)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read back each page's record."""
    folder = new_scratch_folder(spark)
    write_archive(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder, payloads=False).selectExpr(
        "id AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal after whitespace normalisation, and flag the one to keep."""
    return exact_copies(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        word_count(F.col("text")),
        **MIX_SETTINGS,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out, model.score(F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each sequence of BPE tokens in the documents."""
    return plan_batches(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.load().count(F.col("text")),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, with a digest of the matched items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster after five iterations of exact k-means, with inertias and a centroid digest."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), K_MEANS
    )
    # Small enough to broadcast: one row per centroid.
    clusters = clustering.clusters().selectExpr(
        "*",
        "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
    )
    return clustering.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents at line boundaries for fill-in-the-middle training, with digests of the output and restored text."""
    examples = fill_in_middle(
        read_corpus_table(spark, data_dir, "documents"), FIM_SETTINGS
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form"), FIM_SETTINGS), 256).alias(
            "restored_sha256"
        ),
    )
