"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns,
including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from headroom.llm import bpe, decontamination, language_id, secret_scan, simhash
from headroom.llm.batches import apply_preserving_columns
from headroom.llm.queries import (
    BENCHMARK_WINDOW,
    BYTE_TOKENIZER,
    MAX_BIT_DISTANCE,
    MULTILINGUAL_PIECES,
    SHINGLE_WORDS,
)
from headroom.llm.vocabulary import tokenizer_path
from headroom.runtime import write_scratch_table
from headroom.sources.dataset import load

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language models are fitted on the input's ``lang`` labels. Documents with a null ``lang`` are
    scored like any other. If there are no labels to fit on, every document containing a letter is kept.
    """
    models = language_id.fit_languages(
        docs, language_id.read_pieces(tokenizer_path(MULTILINGUAL_PIECES))
    )
    if not models.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    def filter_by_language_score(df: DataFrame, keep: list[str]) -> DataFrame:
        return language_id.identify_languages(df, models, keep=keep).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        )

    return apply_preserving_columns(docs, filter_by_language_score)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each cluster.

    Identical rows count as duplicates, and all texts that are null or have no words form one cluster.
    """
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain passages from the dataset's benchmark. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, load(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Rows without secrets are unchanged."""

    def apply_redaction(df: DataFrame, keep: list[str]) -> DataFrame:
        n_chars_col = keep[docs.columns.index("n_chars")]
        updates = {
            "text": coalesce("redacted", "text"),
            n_chars_col: coalesce(length("redacted"), n_chars_col),
        }
        return secret_scan.redact_secrets(df, keep=keep).withColumns(updates)

    return apply_preserving_columns(docs, apply_redaction)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, lang, source, n_tokens, ids, round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Null or empty text yields no tokens.
    """
    keep = ["doc_id", "lang", "source", "text"]
    encoded = bpe.encode_texts(
        docs, tokenizer_path(BYTE_TOKENIZER), decode=True, keep=keep
    )
    return encoded.withColumn(
        "round_trip", col("decoded") == coalesce("text", lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
