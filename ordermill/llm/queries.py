"""Entry points of the form ``query(spark, source_dir)`` that run each operator on a full source table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import recipe, warc
from ordermill.llm.mixing import select_mixture
from ordermill.llm.neighbours import find_nearest_neighbours
from ordermill.llm.passages import find_repeated_passages
from ordermill.llm.pieces import tokenize_documents
from ordermill.llm.quality import evaluate_quality
from ordermill.llm.simhash import find_near_duplicate_groups
from ordermill.llm.toxicity import fit_tagger, score_documents
from ordermill.llm.urls import apply_url_rules, build_rule_table
from ordermill.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's spans of repeated 200-byte substrings, their total size, and a hash of the remainder."""
    return find_repeated_passages(
        read_table(spark, source_dir, "documents"), recipe.MIN_PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "spans",
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its component's lowest id (Hamming distance <= 3)."""
    docs = read_table(spark, source_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them splittable, and read each record's metadata back by offset."""
    scratch_dir = create_scratch_folder(spark, "archives")
    pages = read_table(spark, source_dir, "pages")
    streams = warc.write_archives(
        pages, f"{scratch_dir}/streams", captured_at=datetime.now(timezone.utc)
    )
    warc.normalise_archives(streams, f"{scratch_dir}/members")
    records = warc.read_records(
        warc.read_index(spark, f"{scratch_dir}/members"), with_payload=False
    )
    return warc.resolve_revisits(records).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page AS refers_to",
        "url",
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts, its fixed-rule result, and its outlier status within its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_table(spark, source_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the deciding site ``rule`` or, failing that, ``pattern``."""
    rules = build_rule_table(spark, recipe.SITE_RULES, recipe.URL_PATTERNS)
    return apply_url_rules(read_table(spark, source_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select training documents and their epochs to match the target domain and language weights."""
    return select_mixture(
        read_table(spark, source_dir, "documents"), recipe.training_mixture()
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    tagger = fit_tagger(
        docs,
        read_table(spark, source_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic"),
    )
    scored = score_documents(docs, tagger).withColumn("held_out", held_out)
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "toxic_tokens",
        "spans",
    )


def dropout_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with seeded BPE dropout, and report whether they decode to its text."""
    docs = read_table(spark, source_dir, "documents")
    return tokenize_documents(
        docs, recipe.load_training_vocabulary(), recipe.MERGE_DROPOUT, recipe.SEED
    )
