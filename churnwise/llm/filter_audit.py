"""How quality filters overlap: what each one removes after every choice of earlier filters.

A set of filters is judged once per document; documents that fail the same
filters fall into one cell. The report then needs only the cells. A recursive
query starts from no filter, extends each order by every filter not yet in it,
joins the cells, and gives the figures of that step. It carries the filters
applied so far as bits, so a step costs the same however long the order is.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import materialize

#: One row per part and order of distinct filters, of any length; ``cells`` holds a part's counts by failed filters.
FILTER_ORDERS = """
WITH RECURSIVE steps (part, filter_order, step, applied, figures) AS (
  SELECT part, '', 0, 0,
         CAST(NULL AS STRUCT<kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT,
                             good_lost: BIGINT, toxic_lost: BIGINT>)
  FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.filter_order, f.letter), s.step + 1, s.applied | f.bit,
         aggregate(c.cells, CAST(named_struct('kept', 0, 'removed', 0, 'redundant', 0, 'unique_fails', 0,
                                              'good_lost', 0, 'toxic_lost', 0)
                                 AS STRUCT<kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT,
                                           good_lost: BIGINT, toxic_lost: BIGINT>),
           (sums, cell) -> named_struct(
             'kept', sums.kept + IF(cell.failed & (s.applied | f.bit) = 0, cell.documents, 0),
             'removed', sums.removed + IF(cell.failed & s.applied = 0 AND cell.failed & f.bit != 0, cell.documents, 0),
             'redundant', sums.redundant + IF(cell.failed & s.applied != 0 AND cell.failed & f.bit != 0, cell.documents, 0),
             'unique_fails', sums.unique_fails + IF(cell.failed = f.bit, cell.documents, 0),
             'good_lost', sums.good_lost + IF(cell.failed & s.applied = 0 AND cell.failed & f.bit != 0, cell.good, 0),
             'toxic_lost', sums.toxic_lost + IF(cell.failed & s.applied = 0 AND cell.failed & f.bit != 0, cell.toxic, 0)))
  FROM steps s
  JOIN {filters} f ON s.applied & f.bit = 0
  JOIN {cells} c ON s.part = c.part
)
SELECT part, filter_order, step, figures.* FROM steps WHERE step > 0
"""

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before) if before is not None else spark.conf.unset(key)


def failed_bits(conditions: Mapping[str, Column]) -> Column:
    """A number with the n-th bit set if the n-th failure condition holds; a null condition does not."""
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions.values())]
    total = F.lit(0)
    for b in bits:
        total = total.bitwiseOR(b)
    return total


def audit_filters(cells: DataFrame, letters: str) -> DataFrame:
    """Figures of each step of every order of the filters, for each part.

    ``cells`` has ``part``, ``failed`` (bit n: fails the n-th of ``letters``),
    and the counts ``documents``, ``good`` and ``toxic``; several rows may share
    a part and ``failed``. Returns one row per part, full order and step:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the filter
    but went earlier), ``unique_fails`` (fails no other filter), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``, the filter's removals
    summed over all orders. A null part counts as the empty string. No rows in,
    no rows out.
    """
    spark = cells.sparkSession
    sums = (cells.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed")
            .agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")]))
    # A part has one cell per set of filters at most. Kept, as each level of the recursion reads them.
    by_part = materialize(sums.groupBy("part").agg(
        F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells")))
    filters = spark.createDataFrame([(c, 1 << i) for i, c in enumerate(letters)], "letter string, bit int")
    # Spark stops a recursion at a million rows unless told otherwise; here their number is that of parts times orders.
    with _setting(spark, "spark.sql.cteRecursionRowLimit", "-1"):
        steps = materialize(spark.sql(FILTER_ORDERS, cells=by_part, filters=filters))
    letter = F.substring("filter_order", -1, 1).alias("letter")
    # A step belongs to as many full orders as its remaining filters can be arranged in.
    orders = F.element_at(F.array(*[F.lit(factorial(len(letters) - k)) for k in range(1, len(letters) + 1)]), F.col("step"))
    shapley = steps.groupBy("part", letter).agg(F.sum(F.col("removed") * orders).alias("shapley"))
    full = steps.where(F.col("step") == len(letters)).select("part", F.col("filter_order").alias("full_order"))
    starts = full.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))).withColumn(
        "filter_order", F.expr("left(full_order, step)"))
    return (starts.join(steps, ["part", "filter_order", "step"]).withColumn("letter", F.substring("filter_order", -1, 1))
            .join(shapley, ["part", "letter"])
            .select("part", F.col("full_order").alias("filter_order"), "step", *FIGURES, "shapley"))


def document_failures(text: Column) -> dict[str, Column]:
    """The text filters: too few words, too repetitive, too many capitals, markup characters."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def cells_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by language and failed filters; the fifth filter removes repeated texts.

    A text is repeated if a document with a smaller id has the same one; null
    ids come last, null texts are empty. Rows of one id and text count as
    repeats of the first. Labels may repeat an id: one that is set anywhere counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                         failed_bits(document_failures(text)).alias("failed"), F.unhex(F.md5(text)).alias("content"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies shrink to a row per text and kind before they meet, so a text that very many documents share is no burden.
    kinds = marked.groupBy("content", "failed", "part", "good", "toxic").agg(
        F.count(F.lit(1)).alias("documents"), F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id")).alias("first"))
    kind = F.struct("first", "part", "good", "toxic")
    texts = kinds.groupBy("content", "failed").agg(F.min(kind).alias("original"))
    repeated = 1 << 4
    # All documents count as repeats; the first of each text is then moved to the cell of those that are not.
    every = kinds.select("part", F.col("failed").bitwiseOR(repeated).alias("failed"), "documents", "good", "toxic")
    one = texts.select("original.part", "failed", F.explode(F.array(F.lit(1), F.lit(-1))).alias("documents"),
                       "original.good", "original.toxic")
    moved = one.withColumn("failed", F.when(F.col("documents") > 0, F.col("failed")).otherwise(F.col("failed").bitwiseOR(repeated)))
    return every.unionByName(moved).select(
        "part", "failed", "documents", *[(F.col(c) * F.col("documents")).alias(c) for c in ("good", "toxic")])


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit length, repetition, capitals, markup and repeated texts as filters of all documents, by language."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(cells_of(docs, labels), "ABCDE")
