"""Finding benchmark items in documents, by a prefix-filtered set join.

A window of an item is the set of its shingles, short runs of words.  A
document can only hold a window if it holds all of them, so the one that is
rarest over all documents is a sufficient prefix: documents and windows are
joined on it alone.  The rest of the window must then fit into the document
around that shingle, and is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm.quality import let
from ingestry.llm.tables import saved

WINDOW_WORDS = 10
#: Words of a shingle.  Longer ones are rarer, so fewer places are compared.
SHINGLE_WORDS = 5
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words in lower case (A-Z only): runs of digits, letters and characters
    beyond ASCII."""
    text = F.coalesce(text, F.lit(""))
    # For text in ASCII alone, `lower` does the same in less time.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(lowered, _BREAKS), "")


def shingles(own: Column, length: int) -> Column:
    """`at` and `shingle` (a hash) of each run of `length` words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(own) - length), lambda i: F.struct(
        i.alias("at"), F.xxhash64(*[F.get(own, i + k) for k in range(length)]).alias("shingle")))
    return F.when(F.size(own) >= length, runs).otherwise(F.slice(runs, 1, 0))


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """item_id and each `window` of an item, an array of words.  An item with
    fewer words, but any, is one window; one without words has none."""
    own = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("own")).filter(F.size("own") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("own") - window + 1))
    return own.select("item_id", "own", F.explode(starts).alias("start")).select(
        "item_id", F.slice("own", F.col("start"), window).alias("window")).distinct()


def _text_key(text_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))


def _with_held(docs: DataFrame, items: DataFrame, window: int, id_col: str, text_col: str,
               item_id_col: str, item_text_col: str) -> DataFrame:
    """`docs` with `_words`: n_words and `held`, the start, window and item_id
    of each occurrence of a window, or null."""
    windows = saved(item_windows(items, window, item_id_col, item_text_col)
                    .withColumn("length", F.least(F.size("window"), F.lit(SHINGLE_WORDS))), "item-windows")
    # At most SHINGLE_WORDS values; below it only for items of so few words.
    lengths = [r.length for r in windows.select("length").distinct().collect()] or [SHINGLE_WORDS]
    parts = saved(windows.select(F.monotonically_increasing_id().alias("window_no"), "item_id", "window", F.coalesce(
        *[F.when(F.col("length") == n, shingles(F.col("window"), n)) for n in lengths]).alias("parts")), "item-shingles")
    each = parts.select("window_no", F.inline("parts").alias("offset", "shingle"))
    # A text is known by its id and digest: equal rows have equal results.
    texts = docs.select(F.col(id_col).alias("id"), _text_key(text_col).alias("key"), words(F.col(text_col)).alias("own"))
    places = texts.select("id", "key", F.size("own").alias("size"), F.inline(F.concat(*[shingles(F.col("own"), n) for n in lengths])))
    seen = saved(places.join(each.select("shingle").distinct(), "shingle"), "seen-shingles")
    # Shingles that no document has are in no row here: their windows can't occur.
    rarest = each.join(seen.groupBy("shingle").count(), "shingle").groupBy("window_no").agg(
        F.count(F.lit(1)).alias("found"), F.min(F.struct("count", "shingle", "offset")).alias("prefix"))
    prefixes = saved(parts.join(rarest, "window_no").filter(F.col("found") == F.size("parts")).select(
        "item_id", "window", "prefix.shingle", "prefix.offset"), "prefixes")
    # Length and position: the whole window must lie in the text.
    start = F.col("at") - F.col("offset")
    tries = saved(seen.join(prefixes, "shingle").filter((start >= 0) & (start + F.size("window") <= F.col("size")))
                  .groupBy(F.col("id").alias("_tried_id"), F.col("key").alias("_tried_key"))
                  .agg(F.collect_set(F.struct(start.alias("start"), "window", "item_id")).alias("_tries")), "tries")
    # Split once for each text: a plain column could be split again for every try.
    judged = let(words(F.col(text_col)), lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"),
        F.filter("_tries", lambda t: F.slice(own, t["start"] + 1, F.size(t["window"])) == t["window"]).alias("held")))
    same = F.equal_null(F.col(id_col), F.col("_tried_id")) & (_text_key(text_col) == F.col("_tried_key"))
    return docs.join(tries, same, "left").withColumn("_words", judged).drop("_tried_id", "_tried_key", "_tries")


def find_benchmark_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                         text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each row's id, `n_words`, `n_hit` and `item_ids`.

    n_hit: words inside any occurrence of a window of `window` item words.
    item_ids: items with a window in the text, sorted as strings; items with a
    null id are left out of it.  Null texts have no words.  Rows that repeat an
    id or a text each get their own result.  Other columns are not read.
    """
    judged = _with_held(docs.select(id_col, text_col), items, window, id_col, text_col, item_id_col, item_text_col)
    found = judged.select(id_col, "_words.n_words", F.coalesce("_words.held", F.array()).alias("held"))
    spans = F.sort_array(F.array_distinct(F.transform("held", lambda t: F.struct(t["start"].alias("a"), (t["start"] + F.size(t["window"])).alias("b")))))
    # Sorted spans add what reaches beyond the ones before them.
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(done["end"], s["a"]))).alias("n"),
        F.greatest(done["end"], s["b"]).alias("end")), lambda done: done["n"])
    names = F.sort_array(F.array_distinct(F.filter(F.transform("held", lambda t: t["item_id"].cast("string")), lambda x: x.isNotNull())))
    return found.withColumn("spans", spans).select(id_col, "n_words", covered.cast("long").alias("n_hit"), names.alias("item_ids"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages of benchmark items, and
    which items these are."""
    found = find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text holds a window of a benchmark item."""
    judged = _with_held(docs, items, window, id_col, text_col, "item_id", "text")
    return judged.filter(F.coalesce(F.size("_words.held"), F.lit(0)) <= 0).drop("_words")
