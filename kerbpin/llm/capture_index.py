"""An index of archived captures sorted by URL key and time, built with an external merge sort.

Each task that reads an archive sorts its captures into bounded-size runs, which are staged. Spark then
range-partitions the captures into roughly equal partitions, and each task merges its segment of every
run with a loser tree. The result is globally sorted, so all captures of a URL are contiguous. The sort
key ends with the record's archive and offset, so a hot URL can be split across partitions.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName
from kerbpin.lineage import staged
from kerbpin.llm.batches import bounds_of

SORT_KEYS = ("url_key", "date", "archive", "offset")

# Capture groups: host (without scheme, user, "www." or default port), path and query.
_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?=[/?#]|$))?([^?#]*)\??([^#]*)"

Item = TypeVar("Item")


def url_key(url: ColumnOrName) -> Column:
    """Return a canonical SURT-style key, so equivalent URLs match and a site's pages sort together.

    ``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    """
    host, path, query = (
        F.regexp_extract(F.lower(url), _URL, group) for group in (1, 2, 3)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def index_captures(captures: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Add ``url_key`` to the output of ``warc.read_archives``, drop the payload, and sort globally.

    Each task holds one partition of about ``range_rows`` captures in memory. Ties on URL key and time
    are broken by archive and offset. Empty input produces an empty index.
    """
    keyed_df = captures.drop("payload").withColumn("url_key", url_key("url"))
    runs_df = staged(
        keyed_df.mapInArrow(
            _create_sorted_runs, f"{keyed_df.schema.toDDL()}, run string, position long"
        )
    )
    n_ranges = max(
        math.ceil(runs_df.count() / range_rows),
        captures.sparkSession.sparkContext.defaultParallelism,
    )
    return runs_df.repartitionByRange(n_ranges, *SORT_KEYS).mapInArrow(
        _merge_range_partition, keyed_df.schema
    )


def merge_sorted(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and heads[run] < heads[other]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in reversed(range(1, n_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _create_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run = batch.sort_by([(key, "ascending") for key in SORT_KEYS])
        run = run.append_column("run", pa.repeat(uuid.uuid4().hex, run.num_rows))
        yield run.append_column("position", pa.array(np.arange(run.num_rows)))


def _merge_range_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    captures = pa.concat_batches(batches)
    keys = list(
        zip(
            *(captures[key].to_pylist() for key in SORT_KEYS),
            range(captures.num_rows),
            strict=True,
        )
    )
    merged = merge_sorted(
        [
            map(keys.__getitem__, row_indices)
            for row_indices in _group_rows_by_run(captures)
        ]
    )
    yield captures.drop_columns(["run", "position"]).take([key[-1] for key in merged])


def _group_rows_by_run(captures: pa.RecordBatch) -> list[list[int]]:
    """Return each run's row indices in their pre-shuffle order.

    A range partition holds a contiguous segment of each run, so rows can be placed directly by ``position``.
    """
    run_ids = captures["run"].dictionary_encode().indices.to_numpy()
    positions = captures["position"].to_numpy()
    bounds = bounds_of(np.bincount(run_ids))
    min_positions = np.full(len(bounds) - 1, positions.max())
    np.minimum.at(min_positions, run_ids, positions)
    row_indices = np.empty(len(run_ids), dtype=np.int64)
    row_indices[bounds[run_ids] + positions - min_positions[run_ids]] = np.arange(
        len(run_ids)
    )
    return [row_indices[start:end].tolist() for start, end in pairwise(bounds)]
