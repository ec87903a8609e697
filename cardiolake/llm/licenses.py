"""License notices in texts, found by diagonal voting.

All rolling two-word hashes of a text are joined to the places they have in known notices. A
match votes for its diagonal: place in the text less place in the notice. A notice that stands
in the text word for word puts all its votes on one diagonal; changed or missing words move
votes to neighbouring diagonals, which are merged. The merged span is then verified: only distinct
places of the notice count, and only if they stand about as close together as in the notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from cardiolake.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count wherever their words stand consecutively.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# Longer notices, which may be slightly changed.
NOTICES = (
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2"),
)
MAX_SHIFT = 3
MIN_COVERAGE = 0.75


def _templates(spark: SparkSession) -> DataFrame:
    """One row per two-word gram of each notice, and a row that every text matches once."""
    rows = [(-1, "", 0, 1, True, "", "")]
    for number, (text, label) in enumerate(PHRASES + NOTICES):
        words = text.split()
        rows += [(number, label, i, len(words) - 1, number < len(PHRASES), a, b) for i, (a, b) in enumerate(zip(words, words[1:]))]
    df = spark.createDataFrame(rows, "template int, label string, place int, grams int, exact boolean, first string, second string")
    return df.withColumn("gram", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of every row: counts and places of exact phrases, labels and a score.

    ``score`` is the largest share of a notice that the text holds, 1 for an exact phrase and 0
    where nothing is found. Null texts count as empty. Rows that share an id stay apart. Texts may have any
    length. Of several equal spans each exact phrase counts. Other columns are ignored.
    """
    # The Kelvin sign is the one letter whose lower case would turn into a plain a-z letter.
    text = F.lower(F.replace(F.coalesce(docs[text_col], F.lit("")), F.lit("K"), F.lit("å")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("doc_id"), F.array_remove(F.split(text, SEPARATORS), "").alias("words"))
    # Each pair brings its own words along, so that no row repeats the whole text.
    pair = F.transform("words", lambda w, i: F.struct(w.alias("one"), F.coalesce(F.get("words", i + 1), F.lit("")).alias("two")))
    none = F.array(F.struct(F.lit("").alias("one"), F.lit("").alias("two")))
    pairs = rows.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode(F.concat(pair, none)).alias("at", "pair"))
    grams = pairs.withColumn("gram", F.xxhash64("pair.one", "pair.two"))
    templates = F.broadcast(_templates(docs.sparkSession))  # a fixed list of notices
    hits = grams.join(templates, "gram").where((F.col("pair.one") == F.col("first")) & (F.col("pair.two") == F.col("second")))
    keys = ["row", "doc_id", "n_words"]
    diagonals = hits.groupBy(*keys, "template", "label", "grams", "exact", (F.when(F.col("template") >= 0, F.col("at") - F.col("place")).otherwise(0)).alias("diagonal")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("places"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    diagonals = diagonals.withColumn("votes", F.bit_count("places"))
    in_order = W.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT).cast("int"), F.lit(0))
    # A chain of diagonals that reaches further than a notice counts by its best diagonal alone.
    close = F.max("last_at") - F.min("first_at") < F.max("grams") + 2 * MAX_SHIFT
    spans = (
        diagonals.where("exact and votes = grams or not exact")
        .withColumn("apart", F.when(F.col("exact"), F.lit(1)).otherwise(apart))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy(*keys, "template", "label", "grams", "exact", "span")
        .agg(F.min("diagonal").alias("start"), F.when(close, F.bit_count(F.bit_or("places"))).otherwise(F.max("votes")).alias("votes"))
        .withColumn("coverage", F.col("votes") / F.col("grams"))
        .where(F.col("coverage") >= MIN_COVERAGE)
    )
    found, base = F.col("template") >= 0, (F.col("template") >= 0) & F.col("exact")
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(*keys).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every row of ``documents``."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
