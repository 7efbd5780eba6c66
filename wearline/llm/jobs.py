"""Jobs that apply each corpus operator to a full table in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.errors import MissingInputError
from wearline.llm.conversation_repair import repair_conversations
from wearline.llm.decontamination import measure_contamination
from wearline.llm.jaccard_join import SimilarityRule, assign_near_duplicate_groups
from wearline.llm.language_id import (
    identify_language,
    fit_language_profiles,
    get_rejected_texts,
)
from wearline.llm.lattice_scoring import PieceModel, score_documents
from wearline.llm.licenses import KEY_PHRASES, NOTICES, scan_licenses
from wearline.llm.mixing import mix_sources, cyclic_weights
from wearline.llm.packing import (
    DEFAULT_CAPACITY,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from wearline.llm.periodic_runs import collapse_runs
from wearline.llm.span_dedup import remove_duplicate_spans
from wearline.llm.url_filter import UrlRule, fit_url_model, classify_urls
from wearline.llm.url_labels import generate_seed_labels
from wearline.llm.vector_search import top_k
from wearline.llm.warc import read_warc, write_warc
from wearline.operators.columns import require_columns
from wearline.sources.storage import escape_glob, exists, resolve_output_folder

__all__ = [
    "benchmark_contamination",
    "document_likelihoods",
    "license_findings",
    "archive_round_trip",
    "language_predictions",
    "unrecognised_texts",
    "texts_without_repeats",
    "nearest_embeddings",
    "source_mix_usage",
    "url_verdicts",
    "near_duplicate_components",
    "texts_without_loops",
    "repaired_conversations",
    "piece_placements",
    "packed_sequences",
]

# Required columns for each input table.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Static allow/block rules for the crawl, by host and path prefix.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` and validate that it has the required columns."""
    path = f"{data_dir}/{table}.parquet"
    if not exists(spark, path):
        raise MissingInputError(f"Table '{table}' is not in {data_dir}")
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[table], table)
    return df


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% coverage."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a subword model and a word-count baseline, with 10% held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"),
        PieceModel.load(tokenizer_file),
        _is_held_out(10),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of exact key phrase matches and the labels of all matching notices for each document."""
    scanned_docs = scan_licenses(
        read_table(spark, data_dir, "documents"), (*KEY_PHRASES, *NOTICES)
    )
    key_phrase_matches = F.expr(
        f"filter(matches, match -> match.exact AND match.template < {len(KEY_PHRASES)})"
    )
    return scanned_docs.withColumn("base", key_phrase_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``<output_dir>/warc``, then read back and list the records."""
    warc_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, escape_glob(warc_dir)).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, using profiles fitted with 20% held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(5)
    )
    profiles = fit_language_profiles(docs.where("NOT held_out"), with_floors=False)
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def unrecognised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that match none of the labelled languages, with their score and the threshold it fell below."""
    docs = read_table(spark, data_dir, "documents")
    return get_rejected_texts(docs, fit_language_profiles(docs))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document, and report how much was removed."""
    deduplicated = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_spans)) AS n_removed_spans",
        "removed_bytes",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix weighted by SOURCE_WEIGHTS."""
    usage = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to a model when no rule matches.

    The model is trained on the Parquet table (url, blocked) at `labelled_urls`, or on `generate_seed_labels` by default.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    training_df = (
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else generate_seed_labels(spark)
    )
    classified_pages = classify_urls(pages, fit_url_model(training_df), URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    groups = assign_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityRule(width=3, threshold=0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def texts_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs, and its text with every run collapsed to one period."""
    return collapse_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "runs"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after a minimum-cost repair of its role order."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).messages


def piece_placements(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file, capacity
    )
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), capacity
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences, and return each sequence's token ids and pieces."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file, capacity
    )
    return assemble_sequences(pack_pieces(pieces, capacity))


def _is_held_out(num_buckets: int) -> Column:
    """Flag about one in `num_buckets` documents as held out, by doc_id hash. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_buckets == 0, F.lit(True)
    )
