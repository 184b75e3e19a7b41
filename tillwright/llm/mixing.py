"""Mix sources to target weights using deterministic hash-based sampling.

Each document has a fixed sample hash (``draw``) of its id and text. A source is repeated for a whole number of epochs,
and documents whose hash is below the source's threshold are included once more. The threshold is found with histograms:
sizes are summed by source and leading hash bits, and only the bucket where the budget runs out is refined with more
bits. Documents are never sorted, and each source's histogram has a bounded length regardless of its size.

Increasing the budget only raises the thresholds, so mixes are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import total
from tillwright.llm.documents import text_or_empty
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.ranking import with_position
from tillwright.operators.staging import Store, materialize, working_tables

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_BUDGET_KEYS = ["source", "share"]


def word_count() -> Column:
    """Count the words in a document, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_null_safe(sources, weight_lookup, ["source"], "left").fillna(
            0.0, "weight"
        )

    return add_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        numbered = with_position(sources, [F.asc_nulls_last("source")], "position")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("position")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``.

    ``plan`` has one row per source and share, with ``source_size``, ``target``, ``epochs`` and ``threshold``.
    """

    sizes: DataFrame
    plan: DataFrame
    shares: tuple[float, ...]
    seed: int

    def allocation(self, share: float = 1.0) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source``."""
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        rows = self._with_copies(self.sizes, share)
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def apply(self, documents: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the sampled documents with all columns, each repeated as many times as the plan specifies."""
        rows = documents.select(
            _source_column(), _sample_hash(self.seed), F.struct("*").alias("document")
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            self._with_copies(rows, share)
            .select("document", repeats)
            .select("document.*")
        )

    def _with_copies(self, rows: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"The mix was planned for the shares {self.shares}, not for {share}"
            )
        with_plan = join_null_safe(
            rows, self.plan.filter(F.col("share") == share), ["source"]
        )
        return with_plan.withColumn(
            "copies",
            F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long"),
        )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per share of the total corpus size, for documents with ``doc_id``, ``text`` and ``source``.

    The budget is split across sources by weight. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources by weight. The sampled size of each source is within half a
    document of its target, and results are deterministic.

    ``size`` defaults to ``word_count``; a null size counts as 0. Null is treated as its own source, and a source of
    size 0 gets no budget. Rows with a null id are included. Duplicate rows have the same hash and are sampled together.
    Other columns are ignored, and empty input produces an empty mix.
    """
    size_column = F.coalesce(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    ).alias("size")
    sizes = materialize(
        documents.select("doc_id", _source_column(), size_column, _sample_hash(seed))
    )
    shares = tuple(sorted(set(map(float, shares))))
    with working_tables(documents.sparkSession) as store:
        sources = store(
            weight_fn(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
        targets = reduce(
            DataFrame.union,
            [_allocate_targets(sources, share, max_epochs) for share in shares],
        )
        targets = targets.withColumn(
            "wanted", F.round("target").cast("long")
        ).withColumns(
            {
                "epochs": F.expr("wanted div nullif(source_size, 0)"),
                "rest": F.try_mod("wanted", "source_size"),
            }
        )
        thresholds = _compute_thresholds(
            sizes,
            targets.filter(F.col("rest") > 0).select(*_BUDGET_KEYS, "rest"),
            store,
        )
        plan = join_null_safe(targets, thresholds, _BUDGET_KEYS, "left").fillna(
            0, ["epochs", "threshold"]
        )
        return MixPlan(sizes, materialize(plan.drop("wanted", "rest")), shares, seed)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sample_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty())
    return F.shiftrightunsigned(hashed, 64 - SAMPLE_HASH_BITS).alias("draw")


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: redistribute the excess from capped sources until no more reach their cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    proposed_target, n_capped = F.lit(0.0), -1
    while True:
        is_capped = cap < proposed_target
        totals = sources.agg(
            total("source_size").alias("size"),
            total(F.when(is_capped, cap)).alias("spent"),
            total(F.when(~is_capped, weight)).alias("open_weight"),
            F.count_if(is_capped).alias("n_full"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.withColumns(
                {
                    "share": F.lit(share),
                    "target": F.least(cap.cast("double"), proposed_target),
                }
            )
        proposed_target = (
            weight * (share * totals.size - totals.spent) / totals.open_weight
        )
        n_capped = totals.n_full


def _compute_thresholds(
    sizes: DataFrame, budgets: DataFrame, store: Store
) -> DataFrame:
    """For each budget, find the hash threshold below which the source's document sizes sum closest to ``rest``."""
    bucket_window = Window.partitionBy(*_BUDGET_KEYS).orderBy("bucket")
    unresolved = budgets.withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        rows = sizes.filter(F.col("size") > 0).withColumn(
            "prefix", F.shiftright("draw", shift + BUCKET_BITS)
        )
        bucketed = join_null_safe(rows, unresolved, ["source", "prefix"]).withColumn(
            "bucket", F.shiftright("draw", shift)
        )
        histogram = bucketed.groupBy(*_BUDGET_KEYS, "rest", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("draw"),
            (F.min("draw") == F.max("draw")).alias("is_one"),
        )
        histogram = histogram.withColumn(
            "rest", F.col("rest") - F.sum("size").over(bucket_window) + F.col("size")
        )
        boundaries = store(
            histogram.filter((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))
        )

        include_boundary = (2 * F.col("rest") >= F.col("size")).cast("long")
        resolved.append(
            boundaries.filter("is_one").select(
                *_BUDGET_KEYS, (F.col("draw") + include_boundary).alias("threshold")
            )
        )
        unresolved = boundaries.filter(~F.col("is_one")).select(
            *_BUDGET_KEYS, "rest", F.col("bucket").alias("prefix")
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
