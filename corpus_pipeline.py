"""Clean and tokenize raw documents for language model training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the full output of the
previous one, and all but the last preserve the input columns, including any extra ones. Null text
is treated as empty, null ids sort last, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import pieces
from dewline.llm.decontamination import find_leaks
from dewline.llm.jaccard import drop_near_duplicates
from dewline.llm.line_dedup import remove_repeated_lines
from dewline.llm.quality import score_quality
from dewline.llm.queries import MIN_QUALITY, train_quality_model, read_table
from dewline.llm.staging import materialize_to_parquet
from dewline.sources.scratch import discarding_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    scored_df = score_quality(_nest_document(docs), train_quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    Updates ``n_chars`` if present. All rows are retained, even if their text becomes empty.
    """
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    cleaned_df = remove_repeated_lines(_nest_document(docs))
    return cleaned_df.select(document.alias("document")).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    checked_df = find_leaks(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return checked_df.filter("size(leaks) = 0").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text)."""
    decoded_df = pieces.round_trip(docs, pieces.Vocabulary.load())
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.expr("decoded = coalesce(text, '')"),
    }
    return decoded_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back."""
    return _materialize_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from a shell or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with discarding_materialized(spark):
        run(spark, options.tables).write.parquet(options.output)


def _materialize_stages(
    stages: Sequence, spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Materialize each stage in order and return the final output.

    Each intermediate result is deleted once the next stage has been written.
    """
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, stage) = stages
    with discarding_materialized(spark, keep_last=True):
        return materialize_to_parquet(
            stage(spark, _materialize_stages(upstream, spark, sf_dir), sf_dir)
        )


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``document`` struct.

    Nesting keeps the input columns from colliding with columns that an operator adds.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
