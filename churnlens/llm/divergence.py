"""How the vocabulary of every source differs from that of the other sources of its language.

Each group (a source within a language) has a distribution over the language's terms.  Comparing
all groups term by term is a cube of group, group and term.  It is cut into cells: a block of
groups, another block of groups and a block of terms.  Each cell is one task with its own copy of
the two slices it needs; it computes the divergence of its pairs over its terms, and the partial
divergences are added up along the terms.  No task holds a whole group or a whole vocabulary.

All arithmetic is in whole numbers: probabilities are counted in billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.llm.frames import join_lookup, saved

SCALE = 1_000_000_000
GROUP_BLOCK, TERM_BLOCK = 64, 4_096
FLUSH_TERMS = 500_000

# Bytes of a term stay, A-Z as a-z; all others become spaces.  Bytes above 0x7F belong to characters above U+007F.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of a term in a group and documents that have it.

    Terms are runs of letters and of characters above U+007F, with A-Z lower-cased.  A row with a
    null ``term`` says that the group exists.  Null columns count as empty text, and a repeated
    row is one more document.  Each task adds up its own documents first.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, having) in counts.items():
                terms = list(n)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * (len(terms) + 1), pa.string()), pa.array([source] * (len(terms) + 1), pa.string()),
                    pa.array([*(t.decode() for t in terms), None], pa.string()),
                    pa.array([*n.values(), 0], pa.int64()), pa.array([*(having[t] for t in terms), 0], pa.int64())], schema=schema)
            counts.clear()

        for batch in batches:
            langs, sources = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for text, lang, source in zip(batch.column(0), langs, sources):
                terms = text.as_py().translate(TERM_BYTES).split()
                n, having = counts[lang, source]
                n.update(terms)
                having.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > FLUSH_TERMS:
                yield from flush()
        yield from flush()

    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    columns = docs.select(text("text").cast("binary").alias("text"), text("lang").alias("lang"), text("source").alias("source"))
    partial = columns.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed probability in billionths, from 1; exact for counts of any size."""
    return F.expr(f"""1 + coalesce(cast((cast({n} AS decimal(19,0)) + 2) * 1000000000 AS decimal(38,0))
        div nullif(cast(cast({total} AS decimal(19,0)) + 2 * cast({terms} AS decimal(19,0)) AS decimal(38,0)), 0), 0)""")


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``(p - q)**2 / (p + q)`` rounded down, for whole numbers from 1 to a billion and one."""
    apart = p - q
    return apart * apart // (p + q)


def cell_sums(slices: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the pairs of one cell over its block of terms.

    Each slice holds a group's probabilities of the terms that occur in it, by position in the
    block, and ``absent``, that of all others.  A cell on the diagonal has each of its pairs once, the
    smaller source first, so that a pair has the same name in every block of terms.
    """
    slices = slices.sort_values("source")
    first, second, width = slices["first"].iat[0], slices["second"].iat[0], slices["width"].iat[0]
    dense = np.repeat(slices["absent"].to_numpy(np.int64)[:, None], width, axis=1)
    for row, places, shares in zip(dense, slices["places"], slices["shares"]):
        if places is not None:
            row[np.asarray(places, dtype=np.int64)] = shares
    sources, block = slices["source"].to_numpy(), slices["block"].to_numpy()
    right = np.flatnonzero(block == second)
    out = []
    for i in np.flatnonzero(block == first):
        others = right if first != second else right[right > i]
        out.append(pd.DataFrame({"a": sources[i], "b": sources[others], "value": distances(dense[i], dense[others]).sum(axis=1)}))
    if not out:  # no source fell into the first block
        return pd.DataFrame()
    return pd.concat(out).assign(lang=slices["lang"].iat[0])[["lang", "a", "b", "value"]]


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10,
                      group_block: int = GROUP_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language in ``docs``.

    Part ``pair`` has every other source of the language, by divergence.  Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does, by their share of the
    divergence.  Only terms in at least ``least_docs`` documents of a language count; where there
    are none, pairs have the value 0.  Equal values are ranked by item.  Null columns are read as
    empty text, a repeated row is one more document, and an empty table gives no rows.
    """
    counts = saved(count_terms(docs))
    over = Window.partitionBy("lang", "term")
    kept = (counts.where("term IS NOT NULL")
            .withColumns({"lang_n": F.sum("n").over(over), "lang_docs": F.sum("docs").over(over), "first_source": F.min("source").over(over)})
            .where(F.col("lang_docs") >= least_docs))
    kept = saved(kept)
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = kept.where("source = first_source")
    vocabulary = known.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counts.where("term IS NULL").select("lang", "source")
    langs = saved(groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(vocabulary, "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
        F.ceil(F.col("sources") / group_block).alias("blocks"), F.greatest(F.lit(1), F.ceil(F.col("terms") / term_block)).alias("term_blocks")))
    groups = saved(join_lookup(groups.join(own, ["lang", "source"], "left").fillna(0, ["total"]), langs, ["lang"], "source")
                   .withColumn("absent", _share("0", "total", "terms"))
                   .withColumn("block", F.expr("pmod(xxhash64(source), blocks)")))

    # Terms get a block by hash and a place in it; every group's counts follow them there.
    in_block = Window.partitionBy("lang", "term_block")
    placed = saved(join_lookup(known.select("lang", "term", "lang_n"), langs, ["lang"], "term")
                   .withColumn("term_block", F.expr("pmod(xxhash64(term), term_blocks)"))
                   .withColumns({"place": F.row_number().over(in_block.orderBy("term")) - 1, "width": F.count(F.lit(1)).over(in_block)})
                   .select("lang", "term", "term_block", "place", "width", _share("lang_n", "lang_total", "terms").alias("lang_share")))
    shares = saved(join_lookup(kept.select("lang", "source", "term", "n").join(placed, ["lang", "term"]),
                               groups.select("lang", "source", "total", "terms"), ["lang", "source"], "term")
                   .select("lang", "source", "term", "term_block", "place", "lang_share", _share("n", "total", "terms").alias("share")))

    widths = placed.groupBy("lang", "term_block").agg(F.max("width").alias("width"))
    filled = shares.groupBy("lang", "source", "term_block").agg(F.collect_list(F.struct("place", "share")).alias("found"))
    cells = (groups.withColumn("term_block", F.explode(F.expr("sequence(0, term_blocks - 1)")))
             .join(widths, ["lang", "term_block"], "left").join(filled, ["lang", "source", "term_block"], "left")
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("lang", "source", "absent", "block", "term_block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     F.coalesce("width", F.lit(0)).alias("width"), F.col("found.place").alias("places"), F.col("found.share").alias("shares")))
    partial = cells.groupBy("lang", "first", "second", "term_block").applyInPandas(cell_sums, "lang string, a string, b string, value long")
    pairs = partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                 F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    named = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return named(both.withColumn("rank", F.row_number().over(ranked)), "pair").unionByName(named(telling, "term"))
