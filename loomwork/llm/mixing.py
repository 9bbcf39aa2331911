"""Corpus mixing: document rates that give every source its target number of words.

The rates are found by entropy balancing. Of all rates between 0 and the largest
allowed repeat that meet a source's word target, those that stay closest to "take each
document once" (least relative entropy) have the form ``exp(tilt * size)``, cut off at
that repeat. One tilt for each source solves the convex dual; Newton steps over the
whole corpus find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.rows import ROW_KEY, stored, with_row_keys
from loomwork.llm.words import spaced_words
from loomwork.session import cut_lineage

#: Rates are rounded to this part, so later sums are whole numbers and don't depend on their order.
_PART = 1_000_000
#: Documents of one source and size that are ranked together.
_RANKED_TOGETHER = 10_000


def cyclic_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``(source, weight)``: the weights dealt in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*(F.lit(float(w)) for w in weights))
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return sources.select("source", F.get(table, place % len(weights)).alias("weight"))


def _targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target``: shares by weight, where none exceeds ``most`` times its source's size.

    Sources are few beside documents. In order of the level at which they reach their
    limit, each is either full or all later ones share what is left by weight.
    """
    order = Window.orderBy("full_at", "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * F.lit(most)
    return (
        sources.withColumn("full_at", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("weights_left", F.sum("weight").over(after))
        .withColumn("level", F.when(F.col("weights_left") > 0, F.col("left") / F.col("weights_left")).otherwise(F.lit(0.0)))
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("weight") > 0, F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit))).otherwise(F.lit(0.0)))
        .select("key", "source_size", "target")
    )


def _tilts(classes: DataFrame, sources: DataFrame, most: int, tolerance: float = 1e-7, steps: int = 60) -> DataFrame:
    """``(key, source_size, target, scale, tilt)``: the tilt that makes each source's expected words its target.

    Every step evaluates the dual's slope and curvature over all classes of the corpus.
    A Newton step that leaves the known bracket is replaced by halving it.
    """
    # Beyond these tilts even the smallest document is at its limit, or below target.
    state = cut_lineage(
        classes.where("size > 0").groupBy("key").agg(F.min("size").alias("least"), F.sum("n").alias("docs"))
        .join(sources.where("target > 0"), "key")
        .withColumn("scale", F.col("source_size") / F.col("docs"))
        .select(
            "key", "source_size", "target", "scale",
            F.lit(0.0).alias("tilt"),
            (F.least(F.log(F.col("target") / F.col("source_size")), F.lit(0.0)) * F.col("scale") / F.col("least") - 1).alias("low"),
            (F.log(F.lit(float(most))) * F.col("scale") / F.col("least") + 1).alias("high"),
            F.lit(None).cast("double").alias("error"),
        )
    )
    rate = _rate(F.col("tilt"), F.col("size") / F.col("scale"), most)
    words = F.col("n") * F.col("size") * rate
    for _ in range(steps):
        sums = (
            classes.join(state.select("key", "tilt", "scale"), "key")
            .groupBy("key")
            .agg(
                F.sum(F.round(words).cast("decimal(38,0)")).cast("double").alias("got"),
                F.sum(F.when(rate < most * _PART, F.round(words * F.col("size") / F.col("scale"))).otherwise(0).cast("decimal(38,0)")).cast("double").alias("slope"),
            )
        )
        gap = F.col("got") / _PART - F.col("target")
        state = cut_lineage(
            state.join(sums, "key")
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("error", F.abs(gap) / F.col("target"))
            .withColumn("step", F.when(F.col("slope") > 0, F.col("tilt") - gap * _PART / F.col("slope")))
            .withColumn(
                "tilt",
                F.when(F.col("error") <= tolerance, F.col("tilt"))
                .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .select(*state.columns)
        )
        if not state.where((F.col("error") > tolerance) & (F.col("high") - F.col("low") > 1e-9)).head(1):
            break
    return state.select("key", "scale", "tilt")


def _rate(tilt, relative_size, most: int):
    """Whole parts of a copy that each document of this size is worth."""
    return F.round(F.least(F.exp(F.least(tilt * relative_size, F.lit(50.0))), F.lit(float(most))) * _PART).cast("long")


def _copies(classes: DataFrame, most: int) -> DataFrame:
    """Round each class's expected copies to a whole number so that its source's words meet the target.

    Rounding the running total from long to short documents leaves a gap below one long
    document; copies of the shortest documents then close it.
    """
    longest = Window.partitionBy("key").orderBy(F.desc("size"))
    shortest = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("key")
    upto = F.sum(F.col("n") * F.col("rate")).over(longest)
    rounded = lambda parts: F.floor((parts + _PART // 2) / _PART)
    gap = F.round("target") - F.sum(F.col("size") * F.col("copies")).over(whole)
    room = F.when(F.col("size") == 0, 0).when(F.col("gap") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    left = F.abs("gap") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(shortest), F.lit(0))
    return (
        classes.withColumn("copies", rounded(upto) - rounded(upto - F.col("n") * F.col("rate")))
        .withColumn("gap", gap)
        .withColumn("room", room)
        .withColumn("moved", F.when(F.col("size") > 0, F.least("room", F.floor(F.greatest(left, F.lit(0)) / F.col("size")))).otherwise(0))
        .withColumn("copies", (F.col("copies") + F.signum("gap") * F.col("moved")).cast("long"))
        .select("key", "size", "n", "copies", "source_size", "target")
    )


def _measured(row: list[str], id_col: str, text_col: str, source_col: str) -> list:
    """Columns that the mix knows of a document: the row, its id, source, size and a hash that orders equal sizes."""
    return [
        *row,
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
        F.size(spaced_words(F.col(text_col))).cast("long").alias("size"),
        F.xxhash64(id_col, text_col).alias("tie"),
    ]


def _ranked(docs: DataFrame, weights: DataFrame, share: float, most: int, row: list[str], columns: tuple[str, str, str]) -> DataFrame:
    """Each document's class (source and size) with its copies, and the document's rank and the quota in its part of the class."""
    own = cut_lineage(docs.select(*_measured(row, *columns)))
    classes = cut_lineage(own.groupBy("key", "size").agg(F.count("*").alias("n")))
    weighted = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"), "weight")
    sources = cut_lineage(
        _targets(
            classes.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
            .join(weighted, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0))),
            share, most,
        )
    )
    rate = F.when(F.col("target") >= most * F.col("source_size"), F.lit(most * _PART)).otherwise(
        F.coalesce(_rate(F.col("tilt"), F.col("size") / F.col("scale"), most), F.lit(0))
    )
    solved = classes.join(sources, "key").join(
        _tilts(classes, sources.where(F.col("target") < most * F.col("source_size")), most), "key", "left"
    )
    planned = _copies(solved.withColumn("rate", rate.cast("long")), most).withColumn(
        "parts", F.ceil(F.col("n") / _RANKED_TOGETHER)
    )
    # Each document gets the class's whole share of copies; what is left over goes to the first by hash.
    dealt = own.join(planned, ["key", "size"]).withColumn("part", F.pmod("tie", "parts"))
    extra = F.col("copies") % F.col("n")
    upto = F.sum("members").over(Window.partitionBy("key", "size").orderBy("part"))
    quotas = (
        dealt.groupBy("key", "size", "part", "n", extra.alias("extra")).agg(F.count("*").alias("members"))
        .withColumn("upto", upto)
        .select("key", "size", "part", (F.floor(F.col("extra") * F.col("upto") / F.col("n"))
                - F.floor(F.col("extra") * (F.col("upto") - F.col("members")) / F.col("n"))).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("tie", "id", *row))
    return dealt.withColumn("rank", rank).join(quotas, ["key", "size", "part"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How often to take each document so that the sources' words meet weighted targets.

    A document's size is its number of words (runs of anything but ASCII white space).
    The sources of ``weights (source, weight)`` share ``share`` times all words by weight;
    a target stops at ``most`` times its source's size and the excess goes to the others.
    A source without a weight gets nothing. No document is taken more than ``most`` times.

    Returns one row per input row: the id, ``size``, ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (``copies * size``), and ``row_col`` if given, a key that
    tells rows apart where ids do not; it has no say in the choice. Null sources are one source, null
    texts have size 0, repeated rows count each. A rerun gives the same copies. Other columns
    are not read. Documents are first counted by source and size, so a large source costs
    no more than a small one after that; where many documents share both, they are ranked in parts.
    """
    row = [row_col] if row_col else []
    times = F.floor(F.col("copies") / F.col("n")) + F.when(F.col("rank") <= F.col("quota"), 1).otherwise(0)
    return (
        _ranked(docs, weights, share, most, row, (id_col, text_col, source_col))
        .select(*row, F.col("id").alias(id_col), "size", "source_size", "target", times.cast("int").alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def take_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes it.

    The plan for single rows would grow with the corpus, and joining it would move all texts. So it is
    put as one row for each source and size, and the last row that gets one more copy in each part of these.
    Both tables are far smaller than the corpus, and documents look their copies up where they are read.
    """
    rows = with_row_keys(docs)  # ids may be missing or repeated
    columns = (id_col, text_col, source_col)
    place = F.struct("tie", "id", ROW_KEY)
    parts = stored(
        _ranked(rows, weights, share, most, [ROW_KEY], columns)
        .groupBy("key", "size", "part")
        .agg(
            F.first("parts").alias("parts"),
            F.first(F.floor(F.col("copies") / F.col("n"))).cast("int").alias("each"),
            F.max(F.when(F.col("rank") <= F.col("quota"), place)).alias("last"),
        ),
        "mix",
    )
    classes = stored(parts.groupBy("key", "size").agg(F.first("parts").alias("parts"), F.first("each").alias("each")), "mix-classes")
    lasts = stored(parts.where("last is not null").select("key", "size", "part", "last"), "mix-lasts")
    found = (
        rows.select(F.struct(*docs.columns).alias("doc"), *_measured([ROW_KEY], *columns))
        .join(classes, ["key", "size"], "left")
        .withColumn("part", F.pmod("tie", "parts"))
        .join(lasts, ["key", "size", "part"], "left")
    )
    copies = F.col("each") + F.when(place <= F.col("last"), 1).otherwise(0)
    taken = found.select("doc", copies.alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
