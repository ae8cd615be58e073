"""Mix sources to target weights with hash-threshold histograms, using only built-in Spark functions.

Every document gets a hash-based sampling key (``draw``). A source meets its target with some full
epochs over all its documents, plus a partial epoch over those whose key is below a threshold. The
threshold comes from a histogram of word counts by hash bucket, in which only the boundary bucket
is refined. This requires neither sorting the documents nor shuffling their text.

A sampling key is a hexadecimal string, and a bucket is a key prefix. The first half of the key
hashes the id and the text. The second half hashes the row position, and only acts as a tiebreaker
when a threshold has to split a group of duplicate rows.

Sampling keys do not depend on the budget, so a smaller budget's mix is a subset of a larger one's.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbpin.functions.common import total
from kerbpin.lineage import checkpoint_frame, checkpoint_with_metrics, staged
from kerbpin.llm.columns import to_hex64, split_words
from kerbpin.operators.joins import Lookup
from kerbpin.operators.shuffles import join_null_safe

_BUCKET_DIGITS = 3
_HEX_UPPER_BOUND = "g"
_QUOTA_KEYS = ["source", "budget"]


class SourceMixer:
    """Computes sizes once for a corpus of ``doc_id``, ``text`` and ``source``, and plans mixes from them.

    A document's size is its word count, which is 0 for null or blank text. Null is treated as a
    regular source. A source with no words or no positive weight gets a target of 0 and is excluded.
    Each source is within half a document of its target, even with duplicate rows (same id and text)
    or null ids. An empty corpus gives empty results.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs = docs
        content_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
        position_hash = F.xxhash64(F.monotonically_increasing_id())
        self._draw = F.concat(to_hex64(content_hash), to_hex64(position_hash))
        word_count = F.size(split_words("text")).cast("long")
        self._sizes = staged(
            docs.select(
                "doc_id", "source", word_count.alias("size"), self._draw.alias("draw")
            )
        )
        self.sources = checkpoint_frame(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def plan(
        self, weights: DataFrame, budgets: Sequence[float] = (1.0,), max_epochs: int = 3
    ) -> DataFrame:
        """Return ``source_size``, ``target``, ``epochs`` and ``threshold`` per ``source`` and ``budget``.

        ``weights`` has ``source`` and ``weight`` columns; weights of duplicate sources are summed. A
        budget is a multiple of the corpus size and is allocated by weight. Targets are capped at
        ``max_epochs`` times the source size, and the excess is redistributed to other sources by weight.
        """
        weights = weights.groupBy("source").agg(
            F.sum(F.col("weight").cast("double")).alias("weight")
        )
        sources = join_null_safe(self.sources, weights, ["source"], "left").withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "limit": F.col("source_size") * float(max_epochs),
            }
        )
        sources, corpus_metrics = checkpoint_with_metrics(
            sources, size=total("source_size")
        )

        def build_quota(budget: float) -> Column:
            target = F.least(
                F.col("weight")
                * _solve_words_per_weight(sources, budget * corpus_metrics["size"]),
                "limit",
            )
            return F.struct(
                F.lit(float(budget)).alias("budget"), target.alias("target")
            )

        quotas = sources.select(
            "source",
            "source_size",
            F.inline(F.array(*map(build_quota, sorted(set(budgets))))),
        )
        quotas = quotas.withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        plan = join_null_safe(quotas, self._thresholds(quotas), _QUOTA_KEYS, "left")
        return checkpoint_frame(plan.fillna({"threshold": ""}))

    def selection(self, plan: DataFrame) -> DataFrame:
        """Return ``size``, source totals, sampled words (``taken``) and ``copies`` per document and budget."""
        joined = (
            Lookup(plan, ["source"], match_nulls=True)
            .inner(self._sizes)
            .withColumn("copies", _copies())
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "budget",
        )

    def mixed(self, plan: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the documents sampled for ``budget``, with all their columns and one row per copy.

        This rescans the corpus. If the row order has changed, duplicate rows that straddle a
        threshold are sampled at random in the planned proportion.
        """
        rows = self._docs.select(
            F.struct("*").alias("row"), "source", self._draw.alias("draw")
        )
        joined = Lookup(
            plan.filter(F.col("budget") == budget), ["source"], match_nulls=True
        ).inner(rows)
        return joined.select(F.inline(F.array_repeat("row", _copies())))

    def _thresholds(self, quotas: DataFrame) -> DataFrame:
        """Find each quota's sampling key threshold, which selects the words still needed after full epochs."""
        remaining_words = (
            F.col("target") - F.col("epochs") * F.col("source_size")
        ).alias("wanted")
        boundaries = quotas.select(*_QUOTA_KEYS, remaining_words).filter("wanted > 0")
        doc_sizes = self._sizes.filter("size > 0").select("source", "draw", "size")
        candidates = Lookup(boundaries, ["source"], match_nulls=True).inner(doc_sizes)

        resolved = []
        for prefix_length in count(_BUCKET_DIGITS, _BUCKET_DIGITS):
            candidates = candidates.withColumn(
                "bucket", F.substring("draw", 1, prefix_length)
            )
            boundaries, metrics = checkpoint_with_metrics(
                _find_boundary_buckets(candidates),
                open=F.count_if(F.isnull("threshold")),
            )
            resolved.append(
                boundaries.filter(F.isnotnull("threshold")).select(
                    *_QUOTA_KEYS, "threshold"
                )
            )
            if not metrics["open"]:
                break
            unresolved = boundaries.filter(F.isnull("threshold")).drop("threshold")
            candidates = Lookup(
                unresolved, [*_QUOTA_KEYS, "bucket"], match_nulls=True
            ).inner(candidates.drop("wanted"))
            candidates = checkpoint_frame(candidates)
        return reduce(DataFrame.unionByName, resolved)


def assign_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to distinct sources in code point order, nulls last."""
    sorted_sources = sources.select("source").orderBy(F.asc_nulls_last("source"))
    sorted_sources = checkpoint_frame(
        sorted_sources.withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    # One row per partition, so neither the window nor the broadcast grows with the number of sources.
    partition_stats = sorted_sources.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = F.broadcast(
        partition_stats.select("part", (preceding_rows - F.col("first")).alias("shift"))
    )
    cycle_index = (F.col("serial") + F.col("shift")) % len(cycle)
    weight = F.array(*(F.lit(float(weight)) for weight in cycle))[cycle_index]
    return sorted_sources.join(offsets, "part").select("source", weight.alias("weight"))


def _copies() -> Column:
    return (F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _solve_words_per_weight(sources: DataFrame, target_words: float) -> float:
    """Solve for the words per unit weight that yield ``target_words``, capping each source at its ``limit``."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= F.col("limit")
        capped_words, uncapped_weight = sources.agg(
            total("limit", is_capped), total("weight", ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (target_words - capped_words) / uncapped_weight <= rate
        ):
            return rate
        rate = (target_words - capped_words) / uncapped_weight


def _find_boundary_buckets(candidates: DataFrame) -> DataFrame:
    """Find the ``bucket`` where the cumulative word count reaches each quota, and the words ``wanted`` from it.

    A single-row bucket resolves the ``threshold``: the row is included or excluded, whichever is closer to the target.
    """
    histogram = candidates.groupBy(*_QUOTA_KEYS, "wanted", "bucket").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(*_QUOTA_KEYS).orderBy("bucket")
    ) - F.col("words")
    boundary = histogram.withColumn("wanted", F.col("wanted") - preceding_words).filter(
        "wanted > 0 AND wanted <= words"
    )
    suffix = F.when(2 * F.col("wanted") >= F.col("words"), _HEX_UPPER_BOUND).otherwise(
        ""
    )
    threshold = F.when(F.col("rows") == 1, F.concat("bucket", suffix))
    return boundary.select(
        *_QUOTA_KEYS, "bucket", "wanted", threshold.alias("threshold")
    )
