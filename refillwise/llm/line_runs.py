"""Removal of repeated line runs, in DataFrame operations only.

Lines are numbered by hash, and prefix doubling ranks every suffix of a
document's line sequence: the rank of 2n lines joins the ranks of n lines and
of the n lines after them. Suffixes that share their first lines, at least
``min_words`` words of them, are one longest-common-prefix interval. All but
the first in the corpus are later copies, and so are the lines they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.storage import stored

SALTS = 8
_WORD = r"[^\\x20\\x09-\\x0D]+"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _runs(min_words: int) -> str:
    """SQL for the shortest runs of at least ``min_words`` words from each line of a text on, and up to each line.

    Level k holds rank and number of words of the 2**k lines from each line on.
    Halving steps over the levels find where a run ends or begins; two ranks
    that overlap identify it.
    """
    top = min_words.bit_length()
    steps = f"sequence({top}, 0, -1)"
    on = (
        f"aggregate({steps}, struct(i as at, 0L as n), (a, k) -> if(a.at + shiftleft(1, k) <= size(filled) "
        f"and a.n + levels[k][a.at].n < {min_words}, struct(a.at + shiftleft(1, k) as at, a.n + levels[k][a.at].n as n), a)).at + 1"
    )
    back = (
        f"aggregate({steps}, struct(i + 1 as at, 0L as n), (a, k) -> if(a.at >= shiftleft(1, k) "
        f"and a.n + levels[k][a.at - shiftleft(1, k)].n < {min_words}, "
        f"struct(a.at - shiftleft(1, k) as at, a.n + levels[k][a.at - shiftleft(1, k)].n as n), a)).at - 1"
    )
    # A window's ends are coded as one number: Spark finds equal numbers by hash, but compares structs in pairs.
    coded = (
        f"array_distinct(concat(transform(filled, (x, i) -> shiftleft(cast(i as long), 32) + {on}), "
        f"transform(filled, (x, i) -> shiftleft(cast({back} as long), 32) + i + 1)))"
    )
    ends = f"transform({coded}, w -> struct(cast(shiftright(w, 32) as int) as first, cast(w & 4294967295 as int) as stop))"
    windows = f"filter({ends}, w -> w.first >= 0 and w.stop <= size(filled))"
    level = "cast(floor(log2(w.stop - w.first)) as int)"
    rank = _let("k", level, "xxhash64(w.stop - w.first, levels[k][w.first].rank, levels[k][w.stop - shiftleft(1, k)].rank)")
    places = "transform(slice(filled, w.first + 1, w.stop - w.first), x -> x.place)"
    body = f"transform({windows}, w -> struct({rank} as rank, w.first as first, w.stop as stop, {places} as places))"
    body = _let("levels", f"array({', '.join(f'level{k}' for k in range(top + 1))})", body)
    for k in reversed(range(top)):
        double = f"struct(xxhash64(x.rank, get(level{k}, i + {2**k}).rank) as rank, x.n + coalesce(get(level{k}, i + {2**k}).n, 0L) as n)"
        body = _let(f"level{k + 1}", f"transform(level{k}, (x, i) -> {double})", body)
    body = _let("level0", "transform(filled, x -> struct(xxhash64(x.line) as rank, x.n as n))", body)
    lines = f"transform(split(text, '\\n'), (x, i) -> struct(x as line, i as place, cast(regexp_count(x, '{_WORD}') as long) as n))"
    return _let("filled", f"filter({lines}, x -> x.n > 0)", body)


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines to delete, per doc_id and text_hash: ``gone``, their places among the text's lines from 0."""
    runs = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.expr(_runs(min_words))).alias("run"))
    runs = runs.select("doc_id", "text_hash", "run.*")
    runs = stored(runs, "line-runs")

    # Only intervals with two suffixes or more matter; each is repeated per salt,
    # so that the copies of one passage spread over tasks.
    origin = F.struct("doc_id", "text_hash", "first")
    first = runs.groupBy("rank").agg(F.min(origin).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    first = first.select("rank", "origin", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    later = runs.withColumn("salt", F.pmod(F.xxhash64("doc_id", "first"), F.lit(SALTS)).cast("int")).join(first, ["rank", "salt"])
    # Within the document of the first copy, a run that overlaps it is part of it.
    same_text = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_hash") == F.col("origin.text_hash"))
    later = later.where(~same_text | (F.expr("first - origin.first") >= F.expr("stop - first")))
    return later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("gone"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of repeated line runs from every text; adds n_lines and n_deleted.

    A run is a sequence of consecutive lines, blank ones left out, with at least
    ``min_words`` words. Every line of a run that also occurs earlier, in a
    document with a smaller doc_id or further up, is deleted; the first copy and
    all other lines stay as they are. All rows and columns are returned. A null
    text stays null with 0 lines, and a text that loses all lines becomes empty.
    Rows that repeat both doc_id and text count as one document and lose the
    same lines; rows without a doc_id come first.
    """
    gone = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("gone").alias("_gone"))
    joined = docs.join(gone, docs.doc_id.eqNullSafe(gone._id) & (F.xxhash64(docs.text) == gone._hash), "left")
    kept = "transform(array_except(sequence(0, size(lines) - 1), _gone), i -> lines[i])"
    text = F.expr(f"if(_gone is null, text, {_let('lines', "split(text, '\\n')", f"array_join({kept}, '\\n')")})")
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_deleted")]
    n_lines = F.expr("if(text is null, 0, size(split(text, '\\n')))")
    return joined.select(*columns, n_lines.alias("n_lines"), F.expr("if(_gone is null, 0, size(_gone))").alias("n_deleted"))
