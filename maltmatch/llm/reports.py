"""Jobs that run each operator on a full table from a data directory, with production settings.

Results contain counts and digests instead of large texts, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.llm import chat
from maltmatch.llm.centroids import cluster_vectors, quantize_embeddings
from maltmatch.llm.decontamination import find_contamination
from maltmatch.llm.digests import digest_parts
from maltmatch.llm.documents import read_corpus_table
from maltmatch.llm.html_examples import generate_example_pages
from maltmatch.llm.html_text import MainTextExtractor
from maltmatch.llm.language import LanguageIdentifier
from maltmatch.llm.language_model import InterpolatedModel
from maltmatch.llm.license_scan import LicenseIndex
from maltmatch.llm.license_templates import MENTION
from maltmatch.llm.packing import pack_documents
from maltmatch.llm.quality import score_quality
from maltmatch.llm.resampling import SamplingConfig, ImportanceModel
from maltmatch.llm.secret_scan import SECRET_PATTERNS, find_secrets
from maltmatch.llm.simhash import near_duplicate_groups
from maltmatch.llm.suffix_dedup import remove_duplicate_substrings
from maltmatch.llm.tokenizing import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and quality score. Short or repetitive ones always fail."""
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("accepted")).alias("kept"),
        "quality",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def chat_round_trip(
    turns: DataFrame, turns_per_part: int = chat.MAX_TURNS_PER_PART
) -> DataFrame:
    """Format linear conversations, then hash the turns and loss text parsed from the output."""
    parsed = chat.format_conversations(turns, part_turns=turns_per_part).select(
        F.col("tree_id").alias("conv_id"),
        *("part", "parts"),
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = parsed.select(
        *("conv_id", "part", "parts"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(serialized_turns, "").alias("turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        *("loss", "formatted_chars"),
    )
    digests = digest_parts(parts, "conv_id")
    return digests.withColumnsRenamed({"turns": "turns_sha256", "loss": "loss_sha256"})


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% held out of training. The score is the margin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    score = F.col("margin").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate substring counts and a digest of its deduplicated text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with 20% held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return InterpolatedModel.fit(docs, training=~in_fold(1, 5)).scores()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extractor = MainTextExtractor.fit(generate_example_pages(spark))
    pages = extractor.extract(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the production tokenizer into chunks with token ids and a checksum."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, tokenizer_dir, wordwise=True)
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT_ID).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "curve_key", "ids"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the sampled 10%."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked = SamplingConfig().rank(docs, ImportanceModel.fit(docs, benchmark))
    return ranked.select("doc.doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with distance, inertia and a centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = quantize_embeddings(embeddings, dimensions=64, scale=256)
    clustering = cluster_vectors(vectors, n_clusters=40, passes=5, seed=2)
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.expr(
            "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    return clustering.members.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", *clusters.columns[1:], "fetched"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, all matched labels and the best score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    matches = F.col("licenses")
    mentions = F.filter(matches, lambda match: match.kind == MENTION)
    scanned = LicenseIndex.build(docs).scan(docs)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.place).cast("long").alias("first_word"),
        F.array_max(mentions.place).cast("long").alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
    )
