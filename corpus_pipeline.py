"""From raw documents to token ids for training: five stages, each written before the next reads it.

Every stage takes (spark, docs, sf_dir), where sf_dir holds the labels, and returns a DataFrame. All
but the last return the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.mixing import WORD, cyclic_weights, mix_sources, word_count
from ledgerline.llm.quality import THRESHOLD, score_quality
from ledgerline.llm.secret_scan import mask_secrets
from ledgerline.llm.sentence_pieces import encode_texts, model_file
from ledgerline.llm.similar_texts import similar_classes
from ledgerline.plans.storage import Scratch


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    good = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where(F.col("score") >= THRESHOLD)
    return docs.join(good.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles overlap by 80 % or more, and repeated rows once."""
    first = similar_classes(docs, width=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials inside the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document comes as often as the mix takes it; the one that a target ends in is rounded.
    Rows that share a doc_id and source are one document: each comes equally often.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mix_sources(sizes, cyclic_weights(docs)).where("size > 0")
    times = taken.groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source")).agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
    same = (F.col("doc_id") == F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    repeated = docs.where(F.col("text").rlike(WORD)).join(times.where("_times > 0"), same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into SentencePiece ids."""
    return encode_texts(docs.select("doc_id", "source", "text"), model_file()).drop("text")


STAGES = [
    ("quality classifier", keep_quality),
    ("near copies", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
