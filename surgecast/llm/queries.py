"""Queries that apply the corpus operators to the input tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from surgecast.llm import extraction, mixing, packing, quality, search, sharding
from surgecast.llm.jaccard_join import near_duplicate_groups
from surgecast.llm.language_model import score_documents
from surgecast.llm.pii.detection import default_tagger, find_personal_data
from surgecast.llm.pii.patterns import PATTERN_KINDS
from surgecast.llm.support.columns import text_or_empty
from surgecast.sources.scratch import materialize
from surgecast.sources.tables import table_path

N_SHARDS = 16
END_OF_DOCUMENT = 1
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(doc_id, quality)`` labels in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(QUALITY_FOLDS)).select("doc_id", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights trained on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extraction.extract_main_text(pages, extraction.learn_weights(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards, with a text checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(
        docs, sharding.content_key(), sharding.stored_size(), N_SHARDS
    )
    return sharded.select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_documents(read_corpus_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    scored = quality.with_strength(docs, quality.fit_to_labels(docs, labels))
    strengths = materialize(scored.select("doc_id", "strength"), "strengths")
    predictions = quality.with_prediction(
        strengths, quality.quantile_threshold(strengths, labels)
    )
    held_out = is_held_out(QUALITY_FOLDS).alias("held_out")
    return predictions.select("doc_id", held_out, "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents in id order into 2048-token sequences and return the pieces with checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, col("doc_id"), END_OF_DOCUMENT)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's usage in a curriculum with weights 1, 2, 3, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_curriculum(docs, mixing.cycling_schedule())
    first_position = get("positions", 0).alias("first_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, default_tagger()).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
