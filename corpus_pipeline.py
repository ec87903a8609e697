"""From raw documents to token ids, in stages that each read what the one before has kept.

Every stage is written as Parquet before the next one starts, so a stage that fails is run
again alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardiolake.llm import decontamination, pieces, quality, repeats, simhash
from cardiolake.llm.common import stored
from cardiolake.tables import read_table

MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches ``MIN_QUALITY``."""
    model = quality.fit_quality(quality.training_rows(docs, read_table(spark, sf_dir, "labels")))
    return quality.score_quality(docs, model).where(F.col("score") >= MIN_QUALITY).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def _whole_characters(text: Column, spans: Column) -> Column:
    """The text without ``spans`` of its bytes; what a cut leaves of a character goes too."""
    data = F.hex(F.coalesce(text, F.lit("")))
    begin = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    end = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    part = lambda a, i: F.substring(data, (2 * a + 1).cast("int"), (2 * (F.get(end, i) - a)).cast("int"))
    # In hexadecimal UTF-8, bytes 80 to BF continue a character; C, D, E and F begin one of 2, 2, 3 and 4 bytes.
    whole = lambda p: F.regexp_replace(p, r"^([89AB].)+|([CDEF].|[EF].[89AB].|F.[89AB].[89AB].)$", "")
    return F.unhex(F.array_join(F.transform(begin, lambda a, i: whole(part(a, i))), "")).cast("string")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    cut = repeats.remove_repeats(docs)
    text = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(_whole_characters(F.col("document.text"), F.col("spans")))
    changed = F.col("document").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return cut.where((F.octet_length("kept") > 0) | (F.size("spans") == 0)).select(changed.alias("document")).select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    encoded = pieces.encode_pieces(docs, pieces.default_model())
    return encoded.select("document.doc_id", "document.lang", "document.source", "pieces")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
