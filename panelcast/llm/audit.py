"""How filters interact: what each one removes in every order they could run in.

Which filters a document fails does not depend on their order, so documents are first counted per
part of the corpus and mask of failed filters: at most 2 ** (number of filters) cells a part, times
the few kinds of labels. Each cell is then folded over all orders with higher-order functions, which
gives one struct per order and step, and the structs of a part's cells are added up.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter: A too short, B repetitive, C capitals, D symbols."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    n, length = F.size(words), F.length(text)
    capitals = length - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": n < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < LEAST_DISTINCT_PERCENT * n.cast("long"),
        "C": 100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * length.cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame) -> DataFrame:
    """`doc_id`, `part`, and `mask` of the failed filters, whose bit k stands for the k-th letter of ABCDE.

    E fails where a smaller id has the same text. A text's first id is looked up by id and text
    together, so many copies of one text do not meet in one task. Documents without an id have no
    smaller one and are no one's original.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(text_filters(text).values())), F.lit(0))
    each = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), mask.alias("mask")).checkpoint()
    known = each.where("doc_id is not null")
    originals = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("original").isNull(), 16).otherwise(0)
    return each.join(originals, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def fold_orders(cell: str, orders: str, steps: int) -> str:
    """SQL for an array with one struct of COUNTS per order and step, in order.

    `cell` is a struct of the mask and of the documents, good and toxic ones that have it; `orders`
    an array of arrays of filter numbers.
    """
    fails = f"shiftright({cell}.mask, f) & 1 = 1"
    zero = "0L"
    step = f"""named_struct(
        'kept', if(s.gone or {fails}, {zero}, {cell}.docs),
        'removed', if(not s.gone and {fails}, {cell}.docs, {zero}),
        'redundant', if(s.gone and {fails}, {cell}.docs, {zero}),
        'unique_fails', if({cell}.mask = shiftleft(1, f), {cell}.docs, {zero}),
        'good_lost', if(not s.gone and {fails}, {cell}.good, {zero}),
        'toxic_lost', if(not s.gone and {fails}, {cell}.toxic, {zero}))"""
    empty = f"array_repeat(named_struct({', '.join(f'{c!r}, {zero}' for c in COUNTS)}), 0)"
    fold = f"aggregate(o, named_struct('gone', false, 'steps', {empty}), (s, f) -> named_struct('gone', s.gone or {fails}, 'steps', concat(s.steps, array({step}))), s -> s.steps)"
    return f"flatten(transform({orders}, o -> {fold}))"


def interactions(cells: DataFrame, filters: str) -> DataFrame:
    """One row per `part`, `filter_order` and `step`, with COUNTS and each filter's `shapley`.

    `cells` has `part`, `mask` and the counts `docs`, `good` and `toxic`, in any number of rows.
    `shapley` is what the step's filter removes summed over all orders: its Shapley value times
    their number.
    """
    n = len(filters)
    orders = list(permutations(range(n)))
    numbers = F.array(*[F.array(*map(F.lit, o)) for o in orders])
    names = F.array(*[F.lit("".join(filters[k] for k in o)) for o in orders])
    one = cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    folded = one.withColumn("cell", F.struct("mask", "docs", "good", "toxic")).withColumn("orders", numbers)
    folded = folded.select("part", F.expr(fold_orders("cell", "orders", n)).alias("steps"))
    added = ", ".join(f"{c!r}, a.{c} + b.{c}" for c in COUNTS)
    # a part has at most 2 ** n masks
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("all")).selectExpr("part", f"aggregate(slice(all, 2, size(all)), all[0], (x, y) -> zip_with(x, y, (a, b) -> named_struct({added}))) as steps")
    rows = merged.select("part", "steps", F.posexplode("steps").alias("at", "counts")).withColumn("names", names)
    name, step = F.expr(f"names[at div {n}]"), F.expr(f"cast(at % {n} as int) + 1")
    letter = F.substring(name, step, F.lit(1))
    of_filter = f"aggregate(sequence(0, size(steps) - 1), 0L, (t, k) -> t + if(substring(names[k div {n}], k % {n} + 1, 1) = letter, steps[k].removed, 0L))"
    return rows.withColumn("letter", letter).select("part", name.alias("filter_order"), step.alias("step"), "counts.*", F.expr(of_filter).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What filters A to E remove from each language in all 120 orders; see `interactions`.

    `good_lost` and `toxic_lost` count removed documents with quality 1 and toxic 1 in `labels`; an
    id with several rows there counts if one of them says so. Null texts count as empty ones, and a
    null language as the part with an empty name. Repeated rows count as often as they occur.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(k) for c, k in (("quality", "good"), ("toxic", "toxic"))])
    each = failures(docs).join(marks, "doc_id", "left")
    cells = each.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("docs"), *[F.sum(F.coalesce(k, F.lit(0))).alias(k) for k in ("good", "toxic")])
    return interactions(cells, "ABCDE")
