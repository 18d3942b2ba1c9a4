"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal blocks of tokens.

Each source's documents are laid end to end in a seeded order and read round and round, block by
block. Blocks are handed out like seats: the next goes to the source with the highest quotient
`target / (2 * blocks so far + 1)`. Consecutive seats form a shard, so every shard has whole
quotas, and the shards up to any point are themselves a fair mix. Only built-in functions run.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm.corpus import with_row_key, row_key
from rosterlake.llm.offsets import with_offsets
from rosterlake.operators.joins import Lookup
from rosterlake.session import shuffle_partitions
from rosterlake.sources.scratch import materialize, materialize_with_metric

_DEFAULT_BLOCK_TOKENS = 2048
# Documents meet quotas in stretches of so many blocks, so that no source is one key of a join.
_SEATS_PER_BUCKET = 64
_MAX_SEQUENCE_LENGTH = 1 << 10


@dataclass(frozen=True)
class Mix:
    """A planned mix. Its tables hold no text; `documents` fetches that."""

    sources: DataFrame
    """Per `source`: the columns of `targets`, and the number of tokens that it is `granted`."""
    shards: DataFrame
    """Per `shard` and `source_id`: a quota of `blocks`, from the source's `first_seat` on."""
    laid_out: DataFrame
    """Per input row: its `size`, and the `start` of its first reading among its source's tokens."""
    block_tokens: int
    max_epochs: int

    @property
    def targets(self) -> DataFrame:
        """Per `source`: its `weight`, its `source_size` and its `target`, in tokens."""
        return self.sources.select("source", "weight", "source_size", "target")

    def quotas(self) -> DataFrame:
        """The number of `blocks` that each `shard` takes from each `source`."""
        return self.shards.join(self.sources, "source_id").select(
            "shard", "source", "blocks"
        )

    def pieces(self) -> DataFrame:
        """What fills the quotas of each `shard`: `tokens` of a document, from its `first_token` on.

        A piece lies within one block, whose number among those of its source is the `seat`.
        """
        block = self.block_tokens
        # A source's first block may start inside a document, which then began a lap earlier.
        laps = F.explode(F.sequence(F.lit(-1), F.lit(self.max_epochs - 1)))
        readings = (
            self.laid_out.withColumn("lap", laps)
            .withColumn("start", F.expr("start + lap * source_size"))
            .withColumn("low", F.greatest("start", F.lit(0)))
            .withColumn("high", F.least(F.col("start") + F.col("size"), "granted"))
            .filter("low < high")
        )
        readings = _split_ranges_by_bucket(
            readings, "read", f"low div {block}", f"(high - 1) div {block}"
        )
        quotas = _split_ranges_by_bucket(
            self.shards, "due", "first_seat", "first_seat + blocks - 1"
        )
        seats = F.sequence(
            F.greatest("read.first", "due.first"), F.least("read.last", "due.last")
        )
        first = F.greatest("low", F.col("seat") * block)
        end = F.least("high", (F.col("seat") + 1) * block)
        return (
            readings.join(quotas.hint("merge"), ["source_id", "stretch"])
            .filter("read.first <= due.last AND due.first <= read.last")
            .withColumn("seat", F.explode(seats))
            .select(
                *("shard", "source", "seat", "row_id", "row_key.doc_id"),
                (first - F.col("start")).alias("first_token"),
                (end - first).alias("tokens"),
            )
        )

    def taken(self) -> DataFrame:
        """Per input row: `doc_id`, `size`, `source_size`, `target`, and the tokens `taken`."""
        return self._taken().select(
            "row_key.doc_id", "size", "source_size", "target", "taken"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The planned rows with all their columns, each as often as the mix takes it.

        Documents stay whole, so the two at which a source's quota starts and ends are rounded.
        """
        times = (
            F.sum(F.round(F.try_divide("taken", "size"))).cast("bigint").alias("times")
        )
        wanted = self._taken().groupBy("row_key").agg(times).filter("times > 0")
        rows = with_row_key(docs).dropDuplicates(["row_key"])
        return _replicate_rows(rows.join(wanted, "row_key"), "times").select("row.*")

    def _taken(self) -> DataFrame:
        """Each input row, with the tokens `taken` of it by all shards together."""
        sums = self.pieces().groupBy("row_id").agg(F.sum("tokens").alias("taken"))
        return self.laid_out.join(sums, "row_id", "left").fillna({"taken": 0})


def word_count(text: Column) -> Column:
    """The number of runs of characters between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int | None = None,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the corpus's tokens, by the `weight` of each `source`.

    `size` gives a document's tokens; by default they are the words of its `text`, and null is 0.
    No token is read more than `max_epochs` times. What a source cannot supply for that reason is
    shared among the others by weight, so the mix is smaller only if all are used up. Each source
    gets its target to about a block, however long its documents are.

    Given `block_tokens`, sources win whole blocks of that size, and one whose target is below about
    half a block wins none. Otherwise blocks have 2,048 tokens, and each source's last one is cut
    short at its target, so that no source is too small for one.

    Null is a source like any other. One without a positive weight supplies nothing, and repeated
    weights add up. Empty documents are never taken, repeated rows are separate documents, and on
    equal quotients the first source by name wins. The plan depends on the rows and the seed, not
    on their order. One task sees one row per source; nothing else is gathered.
    """
    size = word_count(docs["text"].cast("string")) if size is None else size
    sized = docs.select(
        row_key(docs).alias("row_key"),
        docs["source"].cast("string"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    sized = materialize(sized)
    measures = F.struct(F.sum("target").alias("budget"), F.count("*").alias("sources"))
    sources = _compute_token_targets(sized, weights, share, max_epochs)
    sources, (budget, count) = materialize_with_metric(sources, measures)
    block = block_tokens or _DEFAULT_BLOCK_TOKENS
    unit = block_tokens or 1
    sources = _apportion(sources, count, round(budget or 0), unit)
    supply = F.col("source_size") * max_epochs
    sources = sources.withColumn("granted", F.least(F.col("seats") * unit, supply))
    blocks = F.expr(f"(seats * {unit} + {block - 1}) div {block}")
    return Mix(
        sources=sources,
        shards=_shard_quotas(sources.withColumn("blocks", blocks), blocks_per_shard),
        laid_out=_assign_token_offsets(sized, sources, unit, seed),
        block_tokens=block,
        max_epochs=max_epochs,
    )


def _compute_token_targets(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's `target`: its weight times one common level, or all that it can supply.

    Sources run out in the order of supply per weight. Assuming that those before some source
    have run out and the others have not gives a level that is right or too low, so the true level
    is the highest of these.
    """
    weighed = weights.select(
        weights["source"].cast("string"), weights["weight"].cast("double")
    )
    sources = (
        sized.select("source", "size")
        .unionByName(weighed, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.expr("greatest(sum(weight), 0D) AS weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    supply = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    by_name = Window.orderBy("source")
    everything = Window.partitionBy()
    running_out = Window.orderBy(F.try_divide(supply, "weight"), "source")
    spent = F.sum(supply).over(running_out) - supply
    # A running sum in reverse, as a frame that reaches to the end is summed anew for each row.
    lasting = Window.orderBy(F.try_divide(supply, "weight").desc(), F.desc("source"))
    left = F.sum("source_size").over(everything) * float(share) - spent
    return sources.withColumn(
        "level", F.try_divide(left, F.sum("weight").over(lasting))
    ).select(
        *sources.columns,
        F.row_number().over(by_name).alias("source_id"),
        (F.sum("source_size").over(by_name) - F.col("source_size")).alias(
            "source_start"
        ),
        F.least(supply, F.col("weight") * F.max("level").over(everything)).alias(
            "target"
        ),
    )


def _apportion(sources: DataFrame, count: int, budget: int, unit: int) -> DataFrame:
    """Add the `seats` of `unit` tokens that each of `count` sources wins by highest quotients.

    No source wins more seats than if all the others were rounded down by half a seat, nor fewer
    than if they were rounded up. Only the seats in between, a few per source, have to be ranked.
    """
    house = math.floor(budget / unit + 0.5)
    part = F.col("target") / max(budget, 1)
    fewest = F.greatest(F.floor(part * (house - count / 2)) - 1, F.lit(0))
    most = F.ceil(part * (house + count / 2)) + 1
    bidders = sources.filter("target > 0").select("source_id", "target")
    open_seats = house - (bidders.agg(F.sum(fewest)).first()[0] or 0)
    bids = _replicate_rows(bidders.withColumn("bids", most - fewest), "bids")
    ranked = _with_rank(bids.withColumn("seat", fewest + F.col("number")))
    won = ranked.filter(F.col("rank") < open_seats).groupBy("source_id").count()
    seats = (fewest + F.zeroifnull("count")).alias("seats")
    return materialize(
        sources.join(won, "source_id", "left").select(*sources.columns, seats)
    )


def _shard_quotas(sources: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Hand out the `blocks` of all sources by the highest quotients, filling shard after shard."""
    winners = sources.filter("blocks > 0").select("source_id", "target", "blocks")
    seats = _replicate_rows(winners, "blocks", spread=True).withColumnRenamed(
        "number", "seat"
    )
    return materialize(
        _with_rank(seats)
        .groupBy(F.expr(f"rank div {blocks_per_shard}").alias("shard"), "source_id")
        .agg(F.min("seat").alias("first_seat"), F.count("*").alias("blocks"))
    )


def _with_rank(seats: DataFrame) -> DataFrame:
    """Add each seat's `rank` from 0, by descending quotient."""
    order = [F.expr("target / (2 * seat + 1)").desc(), "source_id"]
    return with_offsets(seats, "rank", F.lit(1), order)[0]


def _assign_token_offsets(
    sized: DataFrame, sources: DataFrame, unit: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents, and count its tokens from a seeded multiple of `unit`."""
    order = [
        "source",
        F.xxhash64(F.lit(seed), "row_key.doc_id"),
        "size",
        "row_key",
        "row_id",
    ]
    placed, _ = with_offsets(sized, "offset", F.col("size"), order)
    named = {"name": F.struct("source")}
    lookup = Lookup(sources.withColumns(named).drop("source"), ["name"])
    size = F.greatest("source_size", F.lit(1))
    origin = F.pmod(F.xxhash64(F.lit(seed), "source"), F.ceil(size / unit)) * unit
    start = F.pmod(F.col("offset") - F.col("source_start") - origin, size)
    return materialize(
        lookup.join(placed.withColumns(named), "inner").select(
            *sized.columns,
            "source_id",
            "source_size",
            "target",
            "granted",
            start.alias("start"),
        )
    )


def _split_ranges_by_bucket(
    rows: DataFrame, name: str, first: str, last: str
) -> DataFrame:
    """Split each row's range of seats by `stretch`; `name` holds a part's `first` and `last`."""
    stretches = F.expr(
        f"explode(sequence(({first}) div {_SEATS_PER_BUCKET}, ({last}) div {_SEATS_PER_BUCKET}))"
    )
    begin = F.col("stretch") * _SEATS_PER_BUCKET
    part = F.struct(
        F.greatest(F.expr(first), begin).alias("first"),
        F.least(F.expr(last), begin + _SEATS_PER_BUCKET - 1).alias("last"),
    )
    return rows.withColumn("stretch", stretches).withColumn(name, part)


def _replicate_rows(rows: DataFrame, count: str, spread: bool = False) -> DataFrame:
    """Each row `count` times, with a `number` from 0, without building one long array."""
    last = F.col(count) - 1
    runs = rows.withColumn(
        "number", F.explode(F.sequence(F.lit(0), last, F.lit(_MAX_SEQUENCE_LENGTH)))
    )
    if spread:
        runs = runs.repartition(shuffle_partitions(rows.sparkSession))
    run = F.sequence(
        "number", F.least(F.col("number") + _MAX_SEQUENCE_LENGTH - 1, last)
    )
    return runs.withColumn("number", F.explode(run)).drop(count)
