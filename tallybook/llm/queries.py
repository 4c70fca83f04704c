"""Queries that run the corpus operators on a source directory's tables with production settings.

The directory contains ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``). Where an operator returns texts or
ids, its query reports a digest of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import packing, url_filter
from tallybook.llm.decontamination import detect_contamination
from tallybook.llm.exact_dedup import find_exact_duplicates
from tallybook.llm.lm_scoring import cross_entropy_difference
from tallybook.llm.quality import fit_quality, score_quality
from tallybook.llm.simhash import find_near_duplicates
from tallybook.llm.substring_dedup import remove_repeated_passages
from tallybook.llm.token_files import read_tokens, write_tokens
from tallybook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallybook.llm.training import is_in_fold
from tallybook.operators.lookups import join_lookup
from tallybook.sources.files import join_path
from tallybook.sources.scratch import create_scratch_folder, stage

END_ID = 2
STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_LIMITS = packing.PackingLimits(
    tokens=4096, segments=256, loss_tokens=4096, padding=8
)

# (number of folds, index of the fold held out for evaluation)
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (5, 0)

# The verdict, host and path of each site rule.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(join_path(source_dir, f"{table}.parquet"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as range-coded token blocks, read them back and checksum the ids."""
    path = join_path(create_scratch_folder(spark), "tokens")
    write_tokens(read(spark, source_dir), path, STORAGE_TOKENIZER, END_ID)
    return read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    overlaps = detect_contamination(
        read(spark, source_dir), read(spark, source_dir, "benchmark"), window=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and summarize the remaining text."""
    deduplicated = remove_repeated_passages(read(spark, source_dir), window=50)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    docs = read(spark, source_dir)
    held_out = is_in_fold(*QUALITY_HOLD_OUT)
    model = fit_quality(docs, read(spark, source_dir, "labels").filter(~held_out))
    return _predictions(score_quality(docs, model), held_out)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    return piece_report(read(spark, source_dir))


def piece_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production settings, and return each piece's position and checksum."""
    pieces = packing.pack(docs, PACKING_TOKENIZER, END_ID, PACKING_LIMITS)
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read(spark, source_dir)).drop("text_hash")


def domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality. Lower is more similar."""
    high_quality_ids = (
        read(spark, source_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    docs = read(spark, source_dir).select("doc_id", "text")
    flagged_docs = join_lookup(
        docs, stage(high_quality_ids.withColumn("good", F.lit(True))), "doc_id", "left"
    )
    return cross_entropy_difference(flagged_docs, F.col("good")).drop("text_hash")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    groups = find_near_duplicates(
        read(spark, source_dir), shingle_words=4, max_distance=4
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on four fifths of the labels."""
    scores = score_toxicity(read(spark, source_dir), toxicity_model(spark, source_dir))
    return _predictions(scores, is_in_fold(*TOXICITY_HOLD_OUT))


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the source documents, excluding the held-out labels."""
    train_labels = read(spark, source_dir, "labels").filter(
        ~is_in_fold(*TOXICITY_HOLD_OUT)
    )
    return fit_toxicity(read(spark, source_dir), train_labels)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL by site ``rule``, falling back to the host word blocklist."""
    sites = spark.createDataFrame(
        SITE_RULES, "verdict string, host string, path string"
    )
    blocklist_rows = [("block", word) for word in url_filter.BLOCKED_HOST_WORDS]
    host_words = spark.createDataFrame(blocklist_rows, "verdict string, word string")
    rules = url_filter.build_site_rules(sites).union(
        url_filter.build_host_word_rules(host_words)
    )
    is_site_rule = F.col("priority") >= 0
    return url_filter.classify_urls(read(spark, source_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("host_word"),
    )


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
