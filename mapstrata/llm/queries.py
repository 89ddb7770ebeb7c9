"""Predefined jobs that each apply one operator, with its production settings, to a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.llm.corpus import TEXT, read_corpus_table
from mapstrata.llm.jaccard import JaccardSimilarityJoin
from mapstrata.llm.language import identify_languages, train_language_model
from mapstrata.llm.mixing import CorpusMix, repeating_weights
from mapstrata.llm.neighbours import NeighbourIndex
from mapstrata.llm.sharding import assign_shards
from mapstrata.llm.substrings import remove_repeated_passages

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# The DuckDB SQL equivalent of `repeated_passages`.
REPEATED_PASSAGES_SQL = (
    files(__package__)
    .joinpath("sql", "repeated_passages.sql")
    .read_text(encoding="utf-8")
)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document, with sources weighted 5, 2, 1, 5 and so on in name order."""
    return CorpusMix(
        read_corpus_table(spark, sf_dir, "documents"), repeating_weights(SOURCE_WEIGHTS)
    ).report()


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` of training for evaluation."""
    is_held_out = "crc32(binary(string(doc_id))) % 3 <=> 1"
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({is_held_out})"))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardSimilarityJoin(
        read_corpus_table(spark, sf_dir, "documents")
    ).classes()


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages repeated from earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = rf"trim(regexp_replace({TEXT}, '\\s\\s+|[\\t-\\r]', ' '))"
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256=f"sha2({normalized_text}, 256)"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all other vectors, of every vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards.

    `law` names the balancing criterion: shards are nearly equal in bytes. The assignment doesn't depend on the id
    alone, so `grown_shard`, the shard a document would move to if a ninth were added, is null.
    """
    manifest = assign_shards(read_corpus_table(spark, sf_dir, "documents"), n_shards=8)
    criterion_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        criterion_expr,
        "shard",
        "slot",
        grown_shard_expr,
        "tokens",
    )
