"""Jobs that run the corpus operators on an input directory's tables, with production parameters.

Each job returns one row per input row, containing the operator's result and digests of its larger
outputs for comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbpin.lake import Lake
from kerbpin.lineage import new_temp_path, staged
from kerbpin.llm.byte_bpe import ByteBpe
from kerbpin.llm.capture_index import index_captures
from kerbpin.llm.columns import to_hex64
from kerbpin.llm.embedding_dedup import link_embeddings
from kerbpin.llm.mixing import SourceMixer, assign_cyclic_weights
from kerbpin.llm.pii import PiiDetector
from kerbpin.llm.pii_labelers import BASE_KINDS
from kerbpin.llm.quality_ranker import score_quality
from kerbpin.llm.quality_rules import apply_policy, build_ledger
from kerbpin.llm.simhash import group_near_duplicates
from kerbpin.llm.substring_dedup import remove_repeated_passages
from kerbpin.llm.token_counts import count_tokens
from kerbpin.llm.vocabularies import vocabulary_path
from kerbpin.llm.warc import read_archives, write_archives
from kerbpin.sources.tables import read_table, repartition_input


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read and repartition the ``documents`` table in ``folder``."""
    return repartition_input(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mix of the same size as the corpus.

    Sources are weighted 1, 2, 3, 1, ... in name order, and each is capped at three epochs.
    """
    mixer = SourceMixer(read_documents(spark, input_dir))
    return mixer.selection(mixer.plan(assign_cyclic_weights(mixer.sources))).drop(
        "budget"
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over 512 tokens."""
    return count_tokens(
        read_documents(spark, input_dir), vocabulary_path("byte_bpe_50k.json")
    )


def quality_rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the quality rule ledger and evaluate each document against the prose policy."""
    results_df = apply_policy(staged(build_ledger(read_documents(spark, input_dir))))
    return results_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failures", "policy_version"),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_documents(spark, input_dir))
    return groups_df.withColumn("fingerprint", to_hex64("fingerprint"))


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    round_trip_df = read_documents(spark, input_dir).select(
        "doc_id", bpe.round_trip("text").alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.n_split_tokens",
    )


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each label's embeddings at a cosine similarity of 0.98, and mark one per cluster as kept."""
    return link_embeddings(read_table(spark, input_dir, "embeddings"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in an earlier document."""
    return remove_repeated_passages(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a ranker on 80% of the quality labels and score every document."""
    return score_quality(
        read_documents(spark, input_dir), read_table(spark, input_dir, "labels")
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and index the captures by URL key and time.

    The index is stored alongside the archives, and is globally sorted when its files are read in name order.
    """
    folder = output_dir or new_temp_path(spark, "archives")
    write_archives(read_table(spark, input_dir, "pages"), folder)
    index_df = (
        Lake(spark, folder)
        .table("index")
        .overwrite(index_captures(read_archives(spark, folder)))
    )
    return index_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "date",
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect PII in each document, and count the spans of each kind identifiable by format alone."""
    docs_df = read_documents(spark, input_dir)
    pii_df = docs_df.select(
        "doc_id", PiiDetector.fit(docs_df).spans("text").alias("found")
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_KINDS),
        F.sha2(format_spans(F.filter("found", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )
