"""Pipeline from raw documents to training tokens: filter, deduplicate, mask PII, mix and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. Results are materialized between stages, so executor loss only reruns tasks of the current one.
An empty corpus passes through every stage as an empty DataFrame. See each operator's module for how
it handles nulls and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.lineage import staged
from kerbpin.llm.byte_bpe import ByteBpe
from kerbpin.llm.columns import text_or_empty
from kerbpin.llm.jobs import read_documents
from kerbpin.llm.mixing import SourceMixer, assign_cyclic_weights
from kerbpin.llm.pii import PiiDetector
from kerbpin.llm.quality_ranker import drop_low_quality
from kerbpin.llm.simhash import drop_near_duplicates
from kerbpin.llm.vocabularies import vocabulary_path
from kerbpin.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on ``labels``. No-op without usable labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id per cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    masked_df = docs.withColumn("text", PiiDetector.fit(docs).masked("text"))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights 1, 2, 3, 1, ..., with at most three copies of each document."""
    mixer = SourceMixer(docs)
    return mixer.mixed(mixer.plan(assign_cyclic_weights(mixer.sources)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and flag whether they decode to its text. Null text has no tokens."""
    round_trip = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken")).round_trip(
        "text"
    )
    return docs.select("doc_id", "source", "text", round_trip.alias("trip")).select(
        "doc_id",
        "source",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        "trip.ids",
        (F.col("trip.decoded") == text_or_empty("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
