"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents`` and ``benchmark`` tables, and processes the full output of the previous stage. Every
stage but the last preserves its input columns, including extra columns of any name. All stages
process texts of any length without truncation, treat a null ``doc_id`` like any other ID, and
return an empty result for empty input.
"""

import argparse
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.llm.decontamination import drop_contaminated
from maltmatch.llm.documents import read_corpus_table
from maltmatch.llm.language import LanguageIdentifier, filter_with_letters
from maltmatch.llm.reports import pack_for_training
from maltmatch.llm.secret_scan import redact_secrets
from maltmatch.llm.simhash import drop_near_duplicates
from maltmatch.session import create_session
from maltmatch.workspace import materialize_result, release_tables

log = logging.getLogger(__name__)


def filter_by_language_confidence(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear winner in compression-based language detection.

    Null texts, empty texts and ties between languages are dropped. Duplicate rows are kept or
    dropped together. Rows with a null ``lang`` are classified but excluded from training. If no
    language can be learned, a warning is logged and every document containing a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if identifier.dictionaries:
        return identifier.drop_rejected(docs)
    log.warning("no language could be learned, so every document with a letter is kept")
    return filter_with_letters(docs)


def deduplicate_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates.

    Null IDs sort first, and a hash of the text breaks ties between equal IDs. Duplicate rows are
    reduced to one. Null, empty and blank texts are all treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Each row is checked by its own text, so duplicate rows are kept
    or dropped together, while rows that only share an ID are handled independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and set ``n_chars`` to the length of the redacted text.

    All rows are kept, including duplicates. A null text stays null and has a null length, and an
    empty text stays empty.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its position in a packed sequence.

    A null or empty text produces only the end token, and a long text is split across sequences.
    Duplicate rows are packed separately. Other columns are ignored.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", filter_by_language_confidence),
    ("simhash_near_dedup", deduplicate_near_duplicates),
    ("benchmark_decontamination", decontaminate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the shared checkpoint directory.

    Only the latest result is retained; a stage's temporary tables are released once its result is
    written. The output is empty if the input is empty or every document is filtered out. A corpus
    with text but no language labels raises ``ValueError`` before any stage runs, since it would
    pass through unfiltered.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    materialized_dfs = []
    docs_with_letters = filter_with_letters(docs)
    if (
        docs_with_letters.filter("lang IS NOT NULL").isEmpty()
        and not docs_with_letters.isEmpty()
    ):
        raise ValueError(
            "no document has both a text and a lang to learn the languages from"
        )
    for _, stage in STAGES:
        docs = materialize_result(spark, functools.partial(stage, spark, docs, sf_dir))
        release_tables(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
