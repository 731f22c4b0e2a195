"""Training corpus pipeline: quality filtering, document and passage deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Long texts are not truncated, extra columns are dropped, and empty input gives empty
output. Settings are defined in ``ordermill.llm.recipe``. Usage: ``corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import recipe
from ordermill.llm.documents import document_key
from ordermill.llm.mixing import mix_documents
from ordermill.llm.passages import remove_repeated_passages
from ordermill.llm.pieces import tokenize_documents
from ordermill.llm.quality import drop_low_quality
from ordermill.llm.queries import read_table
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.session import build_session
from ordermill.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null id, language or source is allowed. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the lowest id in each cluster.

    Null ids sort last, duplicate rows are reduced to one, and all null or empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that become empty as a result.

    Null text is kept as an empty string. Duplicate rows count as repeated text, and null ids get no special handling.
    """
    return remove_repeated_passages(docs, recipe.MIN_PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture weights. A document sampled in two epochs appears twice.

    Null and empty texts are never sampled. Duplicate rows count as one document, and a null source counts as web.
    """
    return mix_documents(docs, recipe.training_mixture())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row. Copies of a document are numbered in ``reading`` and get independent merge dropout.

    Null text gives null token ids, and empty text gives an empty array.
    """
    copy_number = F.row_number().over(
        Window.partitionBy(document_key("text")).orderBy("doc_id")
    )
    numbered_docs = docs.select("doc_id", "text", copy_number.alias("reading"))
    vocabulary = recipe.load_training_vocabulary()
    return tokenize_documents(
        numbered_docs,
        vocabulary,
        recipe.MERGE_DROPOUT,
        recipe.SEED,
        keys=("doc_id", "reading"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source_dir).write.parquet(
        args.output_dir
    )
