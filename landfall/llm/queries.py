"""The corpus operators applied to the tables of a folder, with the settings
used in production. Each function takes the session and the folder that holds
``documents.parquet`` and the other tables."""

from __future__ import annotations

import hashlib
import os
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    bpe, centroid_clusters, decontaminate, language, language_scores, personal_data, repeated_passages, sharding, similar_documents,
    token_alignment, token_counts, toxicity, vector_search)
from landfall.session import cut_lineage

SHARDS = 24
NEIGHBOURS = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends on the key's text only."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def _whole_numbers(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector with a component that
    is null or not finite. One beyond 64 bits stops the job."""
    components = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(components, lambda x: F.when(F.abs(x * scale) < 2.0 ** 63, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit("a component of a vector is too large for 64 bits")).cast("long"))))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document. Models learn from three quarters of the
    labelled documents; the others are marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(_fold("doc_id", 4) != 2), "doc_id")
    return language.identify_language(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each document that stands in benchmark items, and which items."""
    found = decontaminate.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model that learns from
    six sevenths of the documents; the others are marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    scores = language_scores.score_texts(docs, _fold("doc_id", 7) != 2, "doc_id")
    return scores.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty embeddings with the highest inner product for every twentieth
    one, over vectors rounded down to 1/64."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", _whole_numbers("embedding", 64).alias("vector"))
    return vector_search.nearest_by_inner_product(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in certain],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*certain))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document by its id, its place there, and the shard it would
    have if one more were added."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    def digest(tokenizer: bpe.Tokenizer, texts: list[str]) -> list[list]:
        numerals = [str(i) for i in range(len(tokenizer.vocabulary.token_bytes))]
        sizes, ids_digests, text_digests = [], [], []
        for ids in map(np.ndarray.tolist, tokenizer.encode_all(texts)):
            sizes.append(len(ids))
            ids_digests.append(hashlib.sha256(",".join(map(numerals.__getitem__, ids)).encode()).hexdigest())
            text_digests.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
        return [sizes, ids_digests, text_digests]

    return bpe.tokenize(_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), digest,
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. The model learns from four fifths of the
    labels; documents of the last fifth are marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(docs, labels, "doc_id")
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of BPE tokens in every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                     _tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_documents.group_similar(_table(spark, tables_dir, "documents"), "doc_id", shingle=3,
                                           similarity=Fraction(9, 10))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, rounded down to 1/1024,
    with the squared distances summed over each cluster and over all."""
    vectors = (_table(spark, tables_dir, "embeddings").where(F.size("embedding") == 64)
               .select("vec_id", _whole_numbers("embedding", 1024).alias("vector")).where("vector is not null"))
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found, centroids = centroid_clusters.cluster_vectors(vectors, order)
    found = cut_lineage(found, "embedding_clusters")
    digests = [(number, hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
               for number, centroid in enumerate(centroids)]
    # One row for each cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sums, "cluster")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia",
        found.select(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    aligned = token_alignment.align_tokens(
        _table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"),
        _tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"], render=lambda groups: hashlib.sha256(groups).hexdigest())
    return aligned.select(F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                          "count_sum", F.col("groups").alias("groups_sha256"), "n_shared")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, in passages of 200 bytes or more,
    and a digest of what is left without them."""
    removed = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    n_removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return removed.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                          F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
