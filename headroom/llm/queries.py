"""Queries that run each corpus operator over its full input table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from headroom.llm import bpe, html_text, language_id, lm_scoring, secret_scan, simhash
from headroom.llm.decontamination import find_contamination
from headroom.llm.neighbours import SearchConfig, find_nearest_neighbours
from headroom.llm.quality_classifier import fit_quality, score_quality
from headroom.llm.token_counts import count_tokens
from headroom.llm.training import in_fold
from headroom.llm.vocabulary import tokenizer_path
from headroom.sources.dataset import load

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
N_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
QUALITY_THRESHOLD = 0.3
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and compute how much of it fits in the model's context window."""
    return count_tokens(
        load(spark, data_dir, "documents"),
        tokenizer_path(WORD_TOKENIZER),
        CONTEXT_TOKENS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-likelihood with a recurrent language model trained on six of seven folds."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(7, 2).alias("held_out")
    )
    model = lm_scoring.fit_language_model(docs.filter("not held_out"))
    scores = lm_scoring.score_documents(docs, model, keep=["doc_id", "held_out"])
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests to verify the token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    encoded_df = bpe.encode_texts(
        docs, tokenizer_path(BYTE_TOKENIZER), packed=True, decode=True
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content, using weights trained on pages whose markup identifies it."""
    pages = load(spark, data_dir, "pages")
    return html_text.extract_main_text(pages, html_text.fit_weights(pages))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the plaintext spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    plaintext_spans = F.filter("spans", lambda span: size(span["layers"]) == 0)
    counts = [
        (size(plaintext_spans) - size(array_remove(plaintext_spans["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in secret_scan.DETECTORS
    ]
    return secret_scan.scan_secrets(
        load(spark, data_dir, "documents"), whole_match=True
    ).select(
        "doc_id",
        *counts,
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors,
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        SearchConfig(N_NEIGHBOURS),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels of four of five folds."""
    held_out = in_fold(5, 0).alias("held_out")
    docs = load(spark, data_dir, "documents").select("doc_id", "text", held_out)
    weights = fit_quality(docs, load(spark, data_dir, "labels").filter(~held_out))
    scores = score_quality(docs, weights, keep=["doc_id", "held_out"])
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's contamination: the words covered by benchmark 10-grams, and the matching items."""
    matches_df = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        BENCHMARK_WINDOW,
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
        coalesce("longest_match.length", lit(0)).alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on four of five folds."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(5, 0).alias("held_out")
    )
    pieces = language_id.read_pieces(tokenizer_path(MULTILINGUAL_PIECES))
    models = language_id.fit_languages(docs.filter("not held_out"), pieces)
    return language_id.identify_languages(docs, models, keep=["doc_id", "held_out"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
