"""The corpus operators over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import byte_bpe, collocations, contamination, language_model, line_dedup, near_duplicates, packing, quality, secret_scan, surrogates, token_files, top_products
from runscope.llm.components import with_row_keys
from runscope.session import scratch_folder

# Documents whose hash has this remainder never train the quality classifier.
QUALITY_FOLDS, QUALITY_THRESHOLD = 5, 0.3
# Documents in one fold of seven are held out from the language model.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 7, 2


def fold(folds: int) -> F.Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 words. Near copies
    from different sources never share one."""
    docs = with_row_keys(read(spark, folder, "documents").select("doc_id", "text", "source"))
    groups = near_duplicates.near_duplicate_groups(docs, id_column="row").select("row.key", F.col("component_id.key").alias("group"))
    return packing.pack_documents(docs.withColumn("key", F.col("row.key")).join(groups, "key"), cluster=F.when(F.col("text") != "", F.col("group")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 13-word passages of the benchmark."""
    found = contamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), contamination.items_digest().alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without lines that are repeated elsewhere."""
    return line_dedup.remove_repeated_lines(read(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality.ByteConvNet:
    """The quality classifier, trained on the labelled documents outside the
    held-out fold."""
    return quality.train_quality_model(read(spark, folder, "documents"), read(spark, folder, "labels").where(fold(QUALITY_FOLDS) != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text."""
    score = quality.quality_score(quality_model(spark, folder), F.col("text"))
    scored = read(spark, folder, "documents").select("doc_id", (fold(QUALITY_FOLDS) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and how many of them only its owner has."""
    found = secret_scan.scan_secrets(read(spark, folder, "documents"))
    names = [k.name for k in secret_scan.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, names), F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"), "n_examples", "n_owner_specific")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data. The key comes
    from the setting `spark.runscope.surrogateKey`; with another key, the same
    entities get other surrogates."""
    key = spark.conf.get("spark.runscope.surrogateKey", "no key set")
    return surrogates.replace_personal_data(read(spark, folder, "documents"), key)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products."""
    return top_products.top_products(read(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as a token folder under the checkpoint folder and
    returns where each document's tokens lie, as read back from its files."""
    path = scratch_folder(spark, "tokens")
    token_files.write_tokens(read(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.token_index(spark, path)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, given the documents outside the held-out fold."""
    held_out = fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scored = language_model.score_texts(read(spark, folder, "documents"), ~held_out, ranks, end_id=50256)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of byte-level BPE tokens, and digests of its ids
    and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = read(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in each language."""
    return collocations.collocations(read(spark, folder, "documents"))
