"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, including extra ones, and every stage returns an
empty DataFrame for empty input. See the operator docstrings for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from surgecast.llm.jaccard_join import drop_near_duplicates
from surgecast.llm.mixing import cycling_schedule, training_order
from surgecast.llm.packing import pack_documents, stored_order
from surgecast.llm.pii.detection import default_tagger, mask_personal_data
from surgecast.llm.quality import drop_low_quality
from surgecast.llm.queries import END_OF_DOCUMENT, read_corpus_table, training_labels
from surgecast.session import get_session
from surgecast.sources.scratch import materialize, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the ``labels`` table.

    The full text is scored, null text is treated as empty, and duplicate rows get the same result.
    Nothing is dropped unless the documents include both positive and negative labels.
    """
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates by full text, keeping the smallest id in each cluster.

    Duplicate rows collapse to one. Documents with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in the full text of each document and recompute ``n_chars``.

    No rows are dropped, and rows with null text keep their original ``n_chars``.
    """
    masked = mask_personal_data(docs, default_tagger())
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, in training order.

    Null is a separate source, duplicate rows count individually, and texts with no words are
    dropped.
    """
    return training_order(docs, cycling_schedule())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids.

    Rows read from Parquet keep their stored (curriculum) order; other rows are ordered by id.
    Every row is packed without truncation, including duplicates. Null or empty text produces only
    the end-of-document token.
    """
    segments = pack_documents(docs, stored_order(docs, col("doc_id")), END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.out_dir)
