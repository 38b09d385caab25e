"""Clean raw documents and tokenize them for model training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``. Every stage returns an empty result for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wicketlake.llm import bpe, decontamination, language_id, line_dedup, near_dedup
from wicketlake.llm.queries import default_tokenizer
from wicketlake.session import build_session
from wicketlake.sources.tables import table_path
from wicketlake.storage.scratch import materialize, working_copy


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no dominant language the model knows."""
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and update ``n_chars``. Rows are kept even if their text is emptied."""
    cleaned = line_dedup.remove_repeated_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate cluster. Blank texts are not clustered."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose own text contains a passage from a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.drop_contaminated(
        docs, decontamination.find_overlaps(docs, benchmark)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, the token ids as ``token_bytes``, and the ``decoded`` text to every row."""
    return bpe.round_trip(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order. Each one's Parquet output is deleted once the next is written."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *filter_stages, (final_name, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(working_copy(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
