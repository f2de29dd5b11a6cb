"""Pack document pieces into as few fixed-length sequences as possible.

Spark builds a histogram of piece lengths, with at most one row per possible length, from which
``packing_plan`` computes the sequence layouts. Spark then ranks the pieces within each length, and
a piece's rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.packing_plan import Layout, plan_layouts
from shoptrail.llm.prefix_sums import with_prefix_sum
from shoptrail.plans.scratch import materialize

_RUN_COLUMNS = (
    "run_length first_rank stop_rank per_sequence first_sequence first_offset".split()
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequence IDs start at 0, and each sequence's pieces are contiguous from offset 0. Every row gets
    its own slot, including duplicates. Existing ``sequence_id`` and ``offset`` columns are replaced;
    other columns are passed through. Raises ``ValueError`` for a length outside 1 to ``capacity``.
    """
    # Salt the hash with the row ID so that copies of a document are not packed next to each other.
    sort_key = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()).alias(
        "key"
    )
    payload = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize(
        payload.select("length", sort_key, F.struct("*").alias("row"))
    )
    counts = keyed_pieces.groupBy(
        F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    ).count()
    histogram = Counter(dict(counts.collect()))
    layouts = plan_layouts(histogram, capacity)
    columns = (
        np.array(list(_iter_layout_runs(layouts)), np.int64)
        .reshape(-1, len(_RUN_COLUMNS))
        .T
    )
    runs = pieces.sparkSession.createDataFrame(pa.table(list(columns), _RUN_COLUMNS))

    counts_by_length = F.lit(
        np.array([histogram[length] for length in range(capacity + 1)])
    )
    row_fraction = F.get(counts_by_length, "length") / max(histogram.total(), 1)
    join_condition = F.expr(
        "length = run_length AND rank >= first_rank AND rank < stop_rank"
    )
    return (
        with_prefix_sum(keyed_pieces, "rank", F.lit(1), "length", row_fraction, ["key"])
        .join(F.broadcast(runs), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark piece boundaries for attention masking during training.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_layout_runs(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_COLUMNS`` tuple with the rank range and start position of each layout run."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * layout.repeats
            yield length, first_rank, next_rank[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += layout.repeats
